"""Benchmark items that documents contain, whole or nearly whole.

Texts are compared by their five-word shingles.  A document window of an item's size
is worth a look where a shingle of some item lines up with it.  Each such window gets
a SimHash fingerprint.  Fingerprints within the radius agree in at least one block of
bits, because there are more blocks than differing bits, so joining on blocks finds
every item of that size within the radius.  The exact similarity of the two weighted
shingle sets (a shingle weighs as often as it occurs) decides.

Scripts written without spaces count a word per character.  Items of three or four words
are too short for such shingles: they match where all their words follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bind, broadcast_within, saved

SHINGLE = 5
#: Items of fewer words match nothing: too many clean texts contain them by chance.
SHORTEST = 3
WORD = r"[\p{L}\p{N}]+"
#: Characters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
#: A quick test for texts that may hold some.
BEYOND = r"[\u0E00-\x{3FFFF}]"
SIMILARITY = 0.8
#: Differing bits up to which fingerprints are compared.  Sets as alike as SIMILARITY
#: differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = 20
#: Narrow tables are broadcast up to this many rows (about 10 MB), else shuffled.
BROADCAST_ROWS = 200_000
LANES = (1 << 32) | 1


def words(text: Column) -> Column:
    """The lower-case words of a text; none for null."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(BEYOND), F.regexp_replace(lower, UNSPACED, " $1 ")).otherwise(lower)
    return F.regexp_extract_all(spaced, F.lit(WORD), F.lit(0))


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """Hashes of a text's shingles of ``size`` words in order; none for a text of fewer words."""

    def hashed(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[words[i + k] for k in range(size)]))
        return F.when(F.size(words) >= size, each).otherwise(F.array().cast("array<bigint>"))

    return bind(words(text), hashed)


def simhash(hashes: Column) -> Column:
    """One bit per majority of the hashes' bits.

    Two bits are counted at a time, in the halves of a long.
    """
    more = F.floor(F.size(hashes) / 2).cast("long") + 1
    zero = F.lit(0).cast("long")

    def votes(j: int) -> Column:
        return F.aggregate(hashes, zero, lambda total, h: total + F.shiftrightunsigned(h, j).bitwiseAND(F.lit(LANES)))

    print_ = zero
    for j in range(32):
        reached = F.shiftrightunsigned(votes(j) + (F.lit(1 << 30) - more) * LANES, 30).bitwiseAND(F.lit(LANES))
        print_ = print_.bitwiseOR(F.shiftleft(reached, j))
    return print_


def blocks(print_: Column) -> Column:
    """The fingerprint's blocks of three or four bits, each with its number."""
    edges = [round(n * 64 / (RADIUS + 1)) for n in range(RADIUS + 2)]
    return F.array(
        *[
            F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * 64 + n
            for n, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
        ]
    )


def similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight of two shingle lists."""

    def times(items: Column, x: Column) -> Column:
        return F.size(F.filter(items, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, start, similarity`` of the best window of each item in each document.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  ``start`` counts
    words.  Items of fewer than three words and null texts match nothing.  Rows that
    share id and text count as one document.
    """
    items = saved(items.select("item_id", "text", F.size(words(F.col("text"))).alias("words")), "items")
    found = _long_matches(docs, items.where(F.col("words") >= SHINGLE))
    for size in range(SHORTEST, SHINGLE):
        short = items.where(F.col("words") == size)
        if short.head(1):
            found = found.unionByName(_short_matches(docs, short, size))
    return found


def _short_matches(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """:func:`matches` for items of exactly ``size`` words, which are one shingle."""
    index = saved(items.select("item_id", shingles(F.col("text"), size)[0].alias("shingle")), "short-items")
    places = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(shingles(F.col("text"), size)).alias("start", "shingle"))
    near = places.join(broadcast_within(index, BROADCAST_ROWS), "shingle")
    return near.groupBy("doc_id", "text_hash", "item_id").agg(F.min("start").alias("start"), F.lit(1.0).alias("similarity"))


def _long_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`matches` for items of at least one shingle of the usual length."""
    items = saved(items.select("item_id", shingles(F.col("text")).alias("shingles")), "item-shingles")
    items = items.withColumn("size", F.size("shingles"))
    anchors = items.select(F.posexplode("shingles").alias("at", "shingle"), "size").distinct()
    key = ["doc_id", F.xxhash64("text").alias("text_hash")]
    hashed = docs.select(*key, shingles(F.col("text")).alias("shingles"))
    places = hashed.select("doc_id", "text_hash", F.size("shingles").alias("length"), F.posexplode("shingles").alias("place", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("length") - F.col("size")))
    windows = places.join(broadcast_within(saved(anchors, "anchors"), BROADCAST_ROWS), "shingle")
    windows = saved(windows.select("doc_id", "text_hash", start.alias("start"), "size").distinct(), "windows")
    wanted = windows.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "start", "size")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    texts = docs.select(*key, "text").join(broadcast_within(wanted, BROADCAST_ROWS), same)
    cut = bind(shingles(F.col("text")), lambda s: F.slice(s, F.col("start") + 1, F.col("size")))
    texts = texts.select("doc_id", "text_hash", "start", "size", cut.alias("window"))
    texts = texts.withColumn("print", simhash(F.col("window"))).withColumn("block", F.explode(blocks(F.col("print"))))
    index = items.select("item_id", "size", "shingles", simhash(F.col("shingles")).alias("item_print"))
    index = saved(index.withColumn("block", F.explode(blocks(F.col("item_print")))), "item-index")
    near = texts.join(broadcast_within(index, BROADCAST_ROWS // 10), ["size", "block"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    # A pair that agrees in several blocks is compared at the first of them.
    first = F.array_min(F.array_intersect(blocks(F.col("print")), blocks(F.col("item_print"))))
    exact = near.where(F.col("block") == first).withColumn("similarity", similarity(F.col("window"), F.col("shingles")))
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    found = exact.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "text_hash", "item_id", "best.start", "best.similarity")


def drop_matching(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    bad = saved(matches(docs.select("doc_id", "text"), items).select("doc_id", "text_hash").distinct(), "contaminated")
    bad = bad.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    packed = docs.select(F.struct(*docs.columns).alias("__row"), F.col("doc_id").alias("__key"), F.xxhash64("text").alias("__text"))
    same = F.col("__key").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash"))
    return packed.join(broadcast_within(bad, BROADCAST_ROWS), same, "left_anti").select("__row.*")
