"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own pseudo-random order of preference over the slots of a
table whose size is prime.  Shards take turns, each claiming its most preferred
free slot, until the table is full, so shards own equal numbers of slots (give
or take one).  A row's key hashes to a slot and the slot names the shard.  When
a shard is added or removed, only about its share of the rows moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, so that any step size visits every slot.
SLOTS = 16_381


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot the index of the shard that owns it.

    The table has ``slots`` entries whatever the data.  ``slots`` must be prime
    and should be at least 100 times the number of shards.
    """
    if not 0 < len(shards) <= slots:
        raise ValueError("the table needs at least one shard and a slot for each")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: the number of slots must be prime")
    next_slot, step = [], []
    for shard in shards:
        digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
        next_slot.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[next_slot[shard]] >= 0:
            next_slot[shard] = (next_slot[shard] + step[shard]) % slots
        owner[next_slot[shard]] = shard
    return owner


def place(
    df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS, spread_nulls_by: Sequence[str] = ()
) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` (its name), replacing columns of those names.

    Equal keys share a shard.  Rows with a null key have no key to keep together:
    they are spread by the hash of ``spread_nulls_by``, or share one slot when no
    columns are given.  The lookup table holds ``slots`` rows, so it is broadcast
    and placement takes no shuffle.
    """
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    table = df.sparkSession.range(slots).select(
        F.col("id").alias("__slot"), F.get(names, F.get(owners, F.col("id").cast("int")).cast("int")).alias("__shard")
    )
    hashed = F.xxhash64(key)
    if spread_nulls_by:
        hashed = F.when(F.col(key).isNull(), F.xxhash64(*spread_nulls_by)).otherwise(hashed)
    kept = [c for c in df.columns if c not in ("slot", "shard")]
    return (
        df.withColumn("__slot", F.pmod(hashed, F.lit(slots)))
        .join(F.broadcast(table), "__slot")
        .select(*kept, F.col("__slot").alias("slot"), F.col("__shard").alias("shard"))
    )
