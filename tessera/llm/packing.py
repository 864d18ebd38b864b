"""Packing token ids into training windows that all have the same mix of sources.

Every source is a queue of documents.  In each round a source earns credit, its share
of a window, and sends the documents that its credit covers; what is left of it, the
deficit, carries over.  A long document is sent in pieces, each as large as its
source's credit or ``piece`` tokens.  The queues' output, laid end to end, is cut into
windows.  So every window holds the sources in proportion, up to the documents that
straddle it.

A queue earns at a steady rate, so the round in which a piece leaves follows from the
tokens before it in its queue.  Rounds, places and windows are thereby running totals
that many tasks compute side by side, and deficits cross windows and partitions alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_within, saved
from tessera.llm.token_files import word_encoder

WINDOW = 4096
#: Documents up to this many tokens stay whole unless a window ends in them.
PIECE = 1024
#: Texts that a task encodes before it hands their ids on.
ENCODED_ROWS = 500
#: Words that a worker remembers.  It keeps them while the tokens are sorted and joined.
CACHED_WORDS = 400_000
#: Small tables, with one row per source or range of rows, are broadcast up to this size.
BROADCAST_ROWS = 100_000


def encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, source, tokens``: every text's ids, closed by ``end_id``, as 32-bit integers."""
    end = end_id.to_bytes(4, "little")

    def encode_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, CACHED_WORDS)
        parts = (batch.slice(at, ENCODED_ROWS) for batch in batches for at in range(0, batch.num_rows, ENCODED_ROWS))
        for batch in parts:
            tokens = [ids + end for ids in encoder.encode([text or "" for text in batch.column(2).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.binary())], ["doc_id", "source", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(encode_part, "doc_id long, source string, tokens binary")


def running_start(rows: DataFrame, order: list[str], size: str, within: list[str], out: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``size`` over the rows before, in ``order`` among equal ``within``.

    Rows are dealt into ranges of ``within`` and ``order``.  Each range is summed on its
    own and starts at the total of the ranges before it, so a large group is shared by
    many tasks.
    """
    dealt = rows.repartitionByRange(*within, *order).withColumn("__range", F.spark_partition_id())
    dealt = saved(dealt, "pack-ranges")
    before = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("__range", *within).agg(F.sum(size).alias("__sum"))
    totals = totals.select(
        F.col("__range").alias("__at"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"),
        *[F.col(name).alias(f"__{name}") for name in within],
    )
    same = F.col("__range") == F.col("__at")
    for name in within:
        same = same & F.col(name).eqNullSafe(F.col(f"__{name}"))
    here = Window.partitionBy("__range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("__here", F.coalesce(F.sum(size).over(here), F.lit(0)))
    based = summed.join(broadcast_within(saved(totals, "pack-totals"), BROADCAST_ROWS), same)
    return based.select(*rows.columns, (F.col("__base") + F.col("__here")).alias(out))


def _cuts(first: Column, size: Column, every: Column) -> Column:
    """Offsets in ``[0, size)`` at which a run that starts at ``first`` is cut: 0 and each multiple of ``every``."""
    ahead = every - F.pmod(first, every)
    more = F.when(ahead < size, F.sequence(ahead, size - 1, every))
    return F.concat(F.array(F.lit(0).cast("long")), F.coalesce(more, F.array().cast("array<long>")))


def _parts(cuts: Column, size: Column) -> Column:
    """``start, length`` of the parts between sorted ``cuts`` of a run of ``size``."""
    return F.transform(
        cuts, lambda at, i: F.struct(at.alias("start"), (F.coalesce(F.get(cuts, i + 1), size) - at).alias("length"))
    )


def last_windows(total: int, window: int) -> list[tuple[int, int]]:
    """``(start, size)`` of the sequences after the last full window.

    The rest is dealt into powers of two, largest first, which need no padding.
    """
    at, found = total - total % window, []
    while at < total:
        size = 1 << ((total - at).bit_length() - 1)
        found.append((at, size))
        at += size
    return found


def pack(encoded: DataFrame, weights: dict[str | None, float] | None = None, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """Place every token of ``doc_id, source, tokens`` in exactly one sequence.

    ``weights`` gives the sources' shares of a window; without it each window mirrors
    all documents.  A source that runs out leaves its share to the others, and one
    without a weight comes last.  A null source is a queue of its own.  Queues are in
    the order of ``doc_id``, null first, and equal rows follow each other.

    Returns the pieces: ``doc_id, source, start`` (the document's tokens before the
    piece), ``length, tokens, doc_tokens, sequence_id, offset``.  Sequences are full but
    for the last ones, whose sizes are powers of two.  No row gives no piece, and
    neither does a document without tokens.
    """
    spark = encoded.sparkSession
    size = (F.octet_length("tokens") / 4).cast("long")
    encoded = encoded.select("doc_id", "source", "tokens", size.alias("doc_tokens"), F.monotonically_increasing_id().alias("row"))
    encoded = saved(encoded.where("doc_tokens > 0"), "pack-tokens")
    sources = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("held"))
    if weights is None:
        sources = sources.withColumn("weight", F.col("held").cast("double"))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items() if w > 0], "name string, weight double")
        sources = sources.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    every = Window.partitionBy()
    share = F.col("weight") / F.sum("weight").over(every)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    queues = saved(sources.select(F.col("source").alias("queue"), "held", (share * window).alias("credit"), turn.alias("turn")), "pack-queues")
    total = queues.agg(F.sum("held")).first()[0] or 0

    light = encoded.select("row", "source", "doc_id", "doc_tokens", F.crc32("tokens").alias("content"))
    queued = running_start(light, ["doc_id", "content", "row"], "doc_tokens", ["source"], "queued")
    queued = queued.join(broadcast_within(queues.drop("held"), BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("queue")))
    # A long document is cut where the credit of so many rounds ends.
    credit = F.greatest(F.coalesce("credit", F.lit(float(window))), F.lit(1e-9))
    step = F.greatest(F.floor(credit * F.ceil(F.lit(float(piece)) / credit)), F.lit(1)).cast("long")
    cuts = F.when(F.col("doc_tokens") > piece, _cuts(F.col("queued"), F.col("doc_tokens"), step)).otherwise(F.array(F.lit(0).cast("long")))
    sent = queued.select("row", "turn", "queued", "credit", F.explode(_parts(cuts, F.col("doc_tokens"))).alias("part"))
    covered = F.ceil((F.col("queued") + F.col("part.start") + F.col("part.length")) / F.col("credit"))
    sent = sent.select(
        "row", "turn", F.coalesce(covered, F.lit((1 << 63) - 1)).alias("round"), (F.col("queued") + F.col("part.start")).alias("place"), "part.start", "part.length"
    )
    placed = running_start(sent, ["round", "turn", "place"], "length", [], "at")

    # A window's end cuts the piece that straddles it; so do the ends of the last, smaller sequences.
    tail = last_windows(total, window)
    ends = F.array(*[F.lit(at) for at, _ in tail]).cast("array<long>")
    inside = F.filter(ends, lambda end: (end > F.col("at")) & (end < F.col("at") + F.col("length")))
    cuts = F.array_sort(F.array_distinct(F.concat(_cuts(F.col("at"), F.col("length"), F.lit(window).cast("long")), F.transform(inside, lambda end: end - F.col("at")))))
    final = placed.select("row", "start", "at", F.explode(_parts(cuts, F.col("length"))).alias("part")).select(
        "row", (F.col("start") + F.col("part.start")).alias("start"), F.col("part.length").alias("length"), (F.col("at") + F.col("part.start")).alias("at")
    )
    full = F.lit(total // window)
    begun = F.size(F.filter(ends, lambda end: end <= F.col("at")))
    sequence = F.when(begun > 0, full + begun - 1).otherwise(F.floor(F.col("at") / window))
    offset = F.col("at") - F.when(begun > 0, F.get(ends, begun - 1)).otherwise(F.floor(F.col("at") / window) * window)
    places = F.struct("start", "length", sequence.alias("sequence_id"), offset.alias("offset"))
    by_row = final.groupBy("row").agg(F.collect_list(places).alias("places"))
    tokens = lambda p: F.substring("tokens", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))
    cut = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), tokens(p).alias("tokens"), p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset")))
    packed = encoded.join(by_row, "row").select("doc_id", "source", "doc_tokens", F.explode(cut).alias("p"))
    return packed.select("doc_id", "source", "p.start", "p.length", "p.tokens", "doc_tokens", "p.sequence_id", "p.offset")


def sequences(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """``sequence_id, n_tokens, tokens``: every packed sequence as 32-bit integers.

    A sequence is padded to ``window`` unless its size is a power of two.
    """
    in_order = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(in_order, F.lit(b""), lambda all_, p: F.concat(all_, p["tokens"]))
    n = F.col("n_tokens")
    missing = F.when(F.bit_count(n) == 1, 0).otherwise(window - n).cast("int")
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing))
    found = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("tokens"))
    return found.select("sequence_id", "n_tokens", F.concat("tokens", pad).alias("tokens"))
