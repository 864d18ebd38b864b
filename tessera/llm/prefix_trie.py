"""The trie of conversation prefixes, from sorted conversations.

Conversations that begin with the same turns lie side by side once they are sorted by
their turns.  With the number of turns that each shares with the one before it (its
LCP), the members of a prefix of ``d`` turns are the stretch around them in which no
LCP is below ``d``.  A sparse table, the minima of all runs of 1, 2, 4, … LCPs, finds
both ends of that stretch by binary search, for all prefixes at once and each on its
own.  Sums and minima over stretches give the facts of every node.

The sorted conversations are cut into blocks that are worked on side by side.  From
outside a block only its record lows matter to a search: the entries whose LCP is below
all others between them and one end of the block.  Each task adds those few entries of
all other blocks, with the sums of what lies between them, to its own block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved

#: Distinct conversations in a block.
BLOCK = 1 << 17
#: Ids that are joined to one text before their digest is taken.
IDS_TOGETHER = 1 << 16

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_leaves long, saved_tokens long, "
    "ends string, place long, parent_place long, top boolean, bottom boolean"
)
#: What is known of an entry: of its own sequence, and summed up to the next entry.
OWN = ("place", "lcp", "turns", "bytes", "new", "starts")
SUMMED = ("convs", "all_bytes", "all_new", "all_starts")
ENTRY = ", ".join(f"{name} long" for name in (*OWN, *SUMMED, "first")) + ", ends string"


class RangeMinimum:
    """Minima of stretches of an array, from a sparse table."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of every ``[start, end)``; none may be empty."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp(end - start)[1] - 1
        for k, values in enumerate(self.levels):
            at = level == k
            out[at] = np.minimum(values[start[at]], values[end[at] - (1 << k)])
        return out

    def last_below(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to ``at`` with a value below ``bound``; -1 if there is none."""
        end = at + 1
        for k in reversed(range(len(self.levels))):
            begin = end - (1 << k)
            clear = (begin >= 0) & (self.levels[k][np.clip(begin, 0, len(self.levels[k]) - 1)] >= bound)
            end = np.where(clear, begin, end)
        return end - 1

    def next_below(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place after ``at`` with a value below ``bound``; the array's length if there is none."""
        begin, size = at + 1, len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            clear = (begin + (1 << k) <= size) & (self.levels[k][np.minimum(begin, len(self.levels[k]) - 1)] >= bound)
            begin = np.where(clear, begin + (1 << k), begin)
        return begin


def _entries(block: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """A sorted block as entries, with its running byte counts and each sequence's first place in them."""
    column = lambda name: block.column(name).to_numpy().astype("i8")
    sizes = block.column("sizes").combine_chunks()
    counts = np.asarray(sizes.value_lengths()).astype("i8")
    begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
    running = np.concatenate([[0], np.cumsum(np.asarray(sizes.flatten()).astype("i8"))])
    found = {name: column(name) for name in ("place", "lcp", "convs", "first", "starts")}
    found["turns"], found["bytes"] = counts, running[begin + counts] - running[begin]
    found["new"] = running[begin + counts] - running[begin + np.maximum(found["lcp"], 0)]
    found["all_bytes"] = found["convs"] * found["bytes"]
    found |= {"all_new": found["new"], "all_starts": found["starts"], "ends": np.array(block.column("ends").to_pylist(), "U64")}
    return found, running, begin


def _record_lows(block: pa.Table) -> pa.Table:
    """The entries of a block that searches from outside can end at, with sums up to the next."""
    found, _, _ = _entries(block.sort_by("place"))
    lcp = found["lcp"]
    from_left = np.concatenate([[True], lcp[1:] < np.minimum.accumulate(lcp)[:-1]])
    from_right = np.concatenate([lcp[:-1] < np.minimum.accumulate(lcp[::-1])[::-1][1:], [True]])
    kept = np.flatnonzero(from_left | from_right)
    out = {name: found[name][kept] for name in (*OWN, "ends")}
    out |= {name: np.add.reduceat(found[name], kept) for name in SUMMED}
    out["first"] = np.minimum.reduceat(found["first"], kept)
    return pa.table({name: out[name] for name in (*OWN, *SUMMED, "first", "ends")})


def _nodes(block: pa.Table, lows: dict[str, np.ndarray]) -> pa.Table:
    """The nodes of a block: those whose first branching, or whose only sequence, lies in it."""
    own, running, begin = _entries(block.sort_by("place"))
    before, after = lows["place"] < own["place"][0], lows["place"] > own["place"][-1]
    every = {name: np.concatenate([lows[name][before], own[name], lows[name][after]]) for name in own}
    size, shift = len(every["lcp"]), int(before.sum())
    lcp, edge = RangeMinimum(every["lcp"]), np.append(every["lcp"], -1)
    total = {name: np.concatenate([[0], np.cumsum(every[name])]) for name in SUMMED}
    first = RangeMinimum(every["first"])

    # Candidates: each sequence in full, unless the next one continues it, and the prefix that it shares with the one before.
    at = np.arange(shift, shift + len(own["lcp"]))
    whole = at[every["turns"][at] > edge[at + 1]]
    shared = at[every["lcp"][at] >= 0]
    at, depth = np.concatenate([whole, shared]), np.concatenate([every["turns"][whole], every["lcp"][shared]])
    is_whole = np.arange(len(at)) < len(whole)
    left = np.where(is_whole, at, lcp.last_below(at, depth))
    right = np.where(is_whole, at + 1, lcp.next_below(at, depth))
    # Of candidates for one node the first counts: no LCP of the same depth lies between it and the left end.
    kept = is_whole | (lcp.last_below(at - 1, depth + 1) == left)
    at, depth, left, right = at[kept], depth[kept], left[kept], right[kept]

    above = np.maximum(edge[left], edge[right])  # the depth of the next branching above
    convs = total["convs"][right] - total["convs"][left]
    up_left, up_right = lcp.last_below(at, above), lcp.next_below(at, above)
    has_parent = above >= 0
    smallest = first.minimum(left, right)
    up_smallest = np.where(has_parent, first.minimum(np.maximum(up_left, 0), np.maximum(up_right, 1)), 0)

    # Every depth below that branching is a node with the same members.
    times = depth - above
    of = np.repeat(np.arange(len(at)), times)
    step = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    depths = above[of] + 1 + step
    start = begin[at[of] - shift]
    passed = running[start + np.maximum(depths - 1, 0)] - running[start]  # bytes of the turns before the node's own
    members = (total["all_bytes"][right] - total["all_bytes"][left])[of] - convs[of] * passed
    others = total["all_new"][right] - total["all_new"][left] - every["new"][left]
    distinct = others[of] + every["bytes"][left][of] - passed
    leaves = total["all_starts"][right] - total["all_starts"][left] - every["starts"][left] + 1
    top, bottom = step == 0, depths == depth[of]
    ends = np.where(bottom & (every["turns"][left][of] == depths), every["ends"][left][of], hashlib.sha256().hexdigest())
    no_parent = top & ~has_parent[of]
    return pa.table({
        "conv_id": smallest[of],
        "depth": depths,
        "parent_conv_id": pa.array(np.where(top, up_smallest[of], smallest[of]), mask=no_parent),
        "n_convs": convs[of],
        "n_leaves": leaves[of],
        "saved_tokens": members - distinct,
        "ends": ends,
        "place": every["place"][left][of],
        "parent_place": pa.array(np.where(top, every["place"][np.maximum(up_left, 0)][of], every["place"][left][of]), mask=no_parent),
        "top": top,
        "bottom": bottom,
    })


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts joined by commas; rows come sorted by key and place."""
    now, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != now:
                if now is not None:
                    keys.append(now)
                    found.append(digest.hexdigest())
                now, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.string())], ["key", "ends"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["key", "ends"])


def _shared_turns(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from the start; -1 where ``b`` is null."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(b.isNull(), -1).when(differ > 0, differ - 1).otherwise(F.least(F.size(a), F.size(b))).cast("long")


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct turn sequences: ``path, sizes, convs`` (how many), ``first`` (smallest id), ``ends`` (digest of the ids)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    light = turns.select("conv_id", F.struct("turn", turn.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("one"))
    if conversations is not None:
        light = light.unionByName(conversations.select("conv_id", F.lit(None).cast(light.schema["one"].dataType).alias("one")))
    in_order = F.array_sort(F.collect_list("one"))
    members = light.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.col("turns.id").alias("path"), F.col("turns.size").alias("sizes")
    )
    members = saved(members.withColumn("key", F.md5(F.array_join("path", ""))), "trie-members")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ids = members.groupBy("key", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(joined.alias("ids"))
    ends = ids.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(_digests, "key string, ends string")
    distinct = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("first"), F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes")
    )
    return distinct.join(ends, "key").drop("key")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct conversation prefix of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first, and equal ones by content.  A null role or
    text counts as empty.  ``conversations`` may name further ids in ``conv_id``:
    conversations without a turn, which are members of the root alone.

    Returns ``conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs,
    n_children, n_leaves``, ``saved_tokens`` (bytes that a shared prefix cache saves in
    the subtree) and ``ends_sha256`` (of the ids that end here).  No conversation gives no
    row.  The turns\' digests of one conversation travel in one row.
    """
    ranged = _sequences(turns, conversations).repartitionByRange("path").withColumn("range", F.spark_partition_id())
    ranged = saved(ranged, "trie-sequences")
    # Each range follows the last path of the range before it.
    ranges = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("held"), F.max("path").alias("last"))
    by_range = Window.orderBy("range")
    ranges = saved(ranges.select(
        "range", F.lag("last").over(by_range).alias("last"), (F.sum("held").over(by_range) - F.col("held")).alias("base")
    ), "trie-ranges")
    by_path = Window.partitionBy("range").orderBy("path")
    previous = F.coalesce(F.lag("path").over(by_path), "last")
    shared = _shared_turns(F.col("path"), F.col("previous"))
    number = (F.row_number().over(by_path) - 1).alias("number")
    ranged = ranged.join(F.broadcast(ranges), "range").select("*", previous.alias("previous"), number)
    sorted_ = ranged.select(
        (F.col("base") + F.col("number")).alias("place"),
        "range",
        F.floor(F.col("number") / block).alias("block"),
        shared.alias("lcp"),
        F.when(shared == F.size("previous"), 0).otherwise(1).cast("long").alias("starts"),
        "convs", "first", "sizes", "ends",
    )
    blocks = saved(sorted_, "trie-sorted").groupBy("range", "block")
    lows = blocks.applyInArrow(_record_lows, ENTRY).toArrow().sort_by("place")
    lows = {name: np.array(lows.column(name).to_pylist(), "U64" if name == "ends" else "i8") for name in lows.column_names}
    nodes = saved(blocks.applyInArrow(lambda table: _nodes(table, lows), NODE), "trie-nodes")
    children = nodes.where("top and parent_place is not null").groupBy(
        F.col("parent_place").alias("place"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count(F.lit(1)).alias("branches"))
    n_children = F.when(F.col("bottom"), F.coalesce("branches", F.lit(0))).otherwise(1).cast("long")
    return nodes.join(children, ["place", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"), "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")
    )
