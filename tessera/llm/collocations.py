"""Collocations: phrases whose words occur together far more often than apart.

The corpus is a weighted de Bruijn graph.  Its nodes are pairs of adjacent words, its
edges runs of three, which join the pair they begin with to the pair they end with.
Only edges are counted.  Each word of the corpus begins exactly one: where its piece of
text ends sooner, the edge leads to an end mark.  A pair therefore occurs as often as
edges leave it, end marks included, and a word as often as the pairs that it begins.

Where frequent edges follow each other without a branch, as in passages that many
documents repeat, they are compacted into one path, which looks up each word once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_within, saved

#: A piece ends at these characters; words end there and at blanks and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for the end of a piece: a byte that UTF-8 never uses.
END = b"\xff"
TO_END = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))
#: Bytes of text that are counted at once, and that give a bucket of edges its size.
TOGETHER, BUCKET_BYTES = 3 << 20, 8 << 20
#: Bytes that are sampled for pairs so common that their edges are spread over all buckets.
SAMPLE_BYTES, COMMON_SHARE = 16 << 20, 0.002
#: Words whose hash a Python worker remembers.
KNOWN_WORDS = 250_000
#: Rounds in which neighbouring paths are joined; longer paths stay in several rows.
ROUNDS = 4
BROADCAST_ROWS = 250_000
#: Groups in which a language's phrases are ranked first.
HEATS = 16

COUNTED = "kind string, lang string, a long, b long, c long, n long, word binary"


class _Hashes(dict):
    """64-bit hash of every word asked for; the end mark is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word) or 1
        return value


def _mixed(*parts: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit number for each row of ``parts``."""
    out = np.zeros(len(parts[0]), "u8")
    for part in parts:
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _texts_by_lang(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """``(lang, text)`` with the texts of one language joined up to about ``TOGETHER`` bytes."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = text.encode()
            waiting.setdefault(lang, []).append(data)
            size += len(data)
            if size >= TOGETHER:
                yield from ((lang, END.join(texts)) for lang, texts in waiting.items())
                waiting, size = {}, 0
    yield from ((lang, END.join(texts)) for lang, texts in waiting.items())


def _edges(text: bytes, hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct edges of a text and their counts: ``a, b, c, n``."""
    words = text.lower().translate(TO_END).replace(END, b" \xff ").split()
    words = np.array([*map(hashes.__getitem__, words), 0, 0], "u8")
    a, b = words[:-2], words[1:-1]
    c = np.where(b == 0, np.uint64(0), words[2:])
    begins = a != 0
    a, b, c = a[begins], b[begins], c[begins]
    _, first, n = np.unique(_mixed(a, b, c), return_index=True, return_counts=True)
    return a[first], b[first], c[first], n


def _common_pairs(texts: DataFrame, share: float) -> np.ndarray:
    """Pairs, as mixed hashes, that begin at least ``COMMON_SHARE`` of the edges in a sample.

    They decide only where edges are counted, never what is counted.
    """

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes({END: 0})
        for _, text in _texts_by_lang(batches):
            a, b, _, n = _edges(text, hashes)
            pair, at = np.unique(_mixed(a, b), return_inverse=True)
            n = np.bincount(at, n).astype("i8")
            often = n >= COMMON_SHARE / 2 * n.sum()
            rest = int(n[~often].sum())
            yield pa.RecordBatch.from_arrays([pa.array([*pair[often].view("i8").tolist(), None], pa.int64()), pa.array([*n[often].tolist(), rest], pa.int64())], ["pair", "n"])

    counted = texts.sample(share, seed=7).mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    common = counted.withColumn("all", F.sum("n").over(Window.partitionBy())).where(
        F.col("pair").isNotNull() & (F.col("n") >= COMMON_SHARE * F.col("all"))
    )
    return np.array([row["pair"] for row in common.collect()], "i8").view("u8")


def _count(texts: DataFrame, min_count: int) -> DataFrame:
    """Edges and pairs of at least ``min_count``, parts of the words' counts, and all words.

    ``kind`` tells them apart: ``edge`` (a, b, c, n), ``pair`` (a, b, n; to be summed),
    ``part`` (a, n; to be summed) and ``word`` (a, word).
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = size // BUCKET_BYTES + 1
    common = _common_pairs(texts, min(1.0, SAMPLE_BYTES / max(size, 1)))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, told = _Hashes({END: 0}), 1
        for lang, text in _texts_by_lang(batches):
            a, b, c, n = _edges(text, hashes)
            pair = _mixed(a, b)
            spread = np.isin(pair, common)
            bucket = (np.where(spread, _mixed(a, b, c), pair) >> np.uint64(32)) % np.uint64(n_buckets)
            order = np.lexsort((a, bucket))  # neighbours with the same first word pack well
            parts = np.searchsorted(bucket[order], np.arange(n_buckets + 1, dtype="u8"))
            rows = []
            for at in range(n_buckets):
                mine = order[parts[at] : parts[at + 1]]
                if len(mine):
                    rows.append((at, lang, *(x[mine].tobytes() for x in (a, b, c)), n[mine].astype("u4").tobytes(), None))
            new = [*hashes][told:]
            told = len(hashes)
            by_bucket: dict[int, list[bytes]] = {}
            for word in new:
                by_bucket.setdefault(hashes[word] % n_buckets, []).append(word)
            rows += [(at, None, None, None, None, None, b"\n".join(words)) for at, words in by_bucket.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), *[pa.binary()] * 5), strict=True)],
                ["bucket", "lang", "a", "b", "c", "n", "words"],
            ) if rows else pa.RecordBatch.from_pylist([], pa.schema([("bucket", pa.int64()), ("lang", pa.string()), *[(x, pa.binary()) for x in ("a", "b", "c", "n", "words")]]))
            if len(hashes) > KNOWN_WORDS:
                hashes, told = _Hashes({END: 0}), 1

    def settle(bucket: pa.Table) -> pa.Table:
        lang = bucket.column("lang")[0].as_py()
        if lang is None:
            words = list(set().union(*(text.split(b"\n") for text in bucket.column("words").to_pylist())))
            return _table("word", None, np.array([xxhash.xxh64_intdigest(w) or 1 for w in words], "u8"), words=words)
        a, b, c = (np.frombuffer(b"".join(bucket.column(x).to_pylist()), "u8") for x in "abc")
        n = np.frombuffer(b"".join(bucket.column("n").to_pylist()), "u4")
        _, first, at = np.unique(_mixed(a, b, c), return_index=True, return_inverse=True)
        a, b, c, n = a[first], b[first], c[first], np.bincount(at, n).astype("i8")
        pair, first, at = np.unique(_mixed(a, b), return_index=True, return_inverse=True)
        flow = np.bincount(at, n).astype("i8")
        often = (b[first] != 0) & ((flow >= min_count) | np.isin(pair, common))
        word, at = np.unique(a, return_inverse=True)
        edge = (c != 0) & (n >= min_count)
        return pa.concat_tables([
            _table("edge", lang, a[edge], b[edge], c[edge], n[edge]),
            _table("pair", lang, a[first][often], b[first][often], None, flow[often]),
            _table("part", lang, word, None, None, np.bincount(at, n).astype("i8")),
        ])

    dealt = texts.mapInArrow(deal, "bucket long, lang string, a binary, b binary, c binary, n binary, words binary")
    return saved(dealt.groupBy("bucket", "lang").applyInArrow(settle, COUNTED), "phrase-counts")


def _table(kind, lang, a, b=None, c=None, n=None, words=None) -> pa.Table:
    size = len(a)
    number = lambda x: pa.nulls(size, pa.int64()) if x is None else pa.array(x.view("i8"))
    spelled = pa.nulls(size, pa.binary()) if words is None else pa.array(words, pa.binary())
    return pa.table({
        "kind": pa.array([kind] * size, pa.string()), "lang": pa.array([lang] * size, pa.string()),
        "a": number(a), "b": number(b), "c": number(c), "n": number(n), "word": spelled,
    })


def _compact(paths: DataFrame) -> DataFrame:
    """Join paths that meet in a pair without a branch, for ``ROUNDS`` rounds.

    In each round a path looks either ahead or back, by a coin.  Where one that looks
    ahead meets one that looks back, the two become one.
    """
    fields = ["lang", "words", "pairs", "edges"]
    for turn in range(ROUNDS):
        ahead = F.pmod(F.xxhash64(F.lit(turn), "lang", "words"), F.lit(2)) == 1
        end = F.when(ahead, F.slice("words", -2, 2)).otherwise(F.slice("words", 1, 2))
        open_ = F.when(ahead, F.element_at("pairs", -1)["unary"]).otherwise(F.element_at("pairs", 1)["unary"])
        looking = paths.select(*fields, ahead.alias("ahead"), end.alias("end"), open_.alias("open"))
        one = F.struct("words", "pairs", "edges")
        met = looking.where("open").groupBy("lang", "end").agg(
            F.first(F.when(F.col("ahead"), one), ignorenulls=True).alias("x"),
            F.first(F.when(~F.col("ahead"), one), ignorenulls=True).alias("y"),
        )
        rest = lambda column, skip: F.slice(column, F.lit(skip + 1), F.greatest(F.size(column) - skip, F.lit(0)))
        joined = lambda name, skip: F.when(
            F.col("x").isNotNull() & F.col("y").isNotNull(), F.concat(F.col("x")[name], rest(F.col("y")[name], skip))
        ).otherwise(F.coalesce(F.col("x")[name], F.col("y")[name])).alias(name)
        met = met.select("lang", joined("words", 2), joined("pairs", 1), joined("edges", 0))
        paths = saved(met.unionByName(looking.where("not open").select(*fields)), "phrase-paths")
    return paths


def _score(a: Column, parts: Column) -> Column:
    """``floor(1000000 a² / (l r))`` in exact decimals, from a struct with ``l`` and ``r``."""
    exact = lambda x: x.cast("decimal(18,0)")
    return F.call_function("div", exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)"), exact(parts["l"]) * exact(parts["r"]))


def collocations(docs: DataFrame, min_count: int = 10, inside: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language in ``text, lang``.

    Letters A-Z are lower-cased.  Words lie between blanks, tabs and the characters that
    end a piece; phrases never cross the end of a piece.  A null text counts as empty, a
    null language as ``und``.  Phrases of at least ``min_count`` occurrences compete.
    Each is cut in two where that scores lowest, ``a² / (l r)`` in millionths, with the
    counts of the phrase and of both parts; the earlier cut wins ties.  A phrase inside a
    longer one that has at least ``inside`` of its occurrences is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the language's words.
    Ties go to the more frequent phrase, then to the one whose bytes come first.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = _count(texts, min_count)
    words = saved(counted.where("kind = 'part'").groupBy("lang", "a").agg(F.sum("n").alias("n")), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    edges = counted.where("kind = 'edge'").select("lang", "a", "b", "c", "n")
    around = edges.select("lang", "a", "b", "n", F.lit(1).alias("leaves"), F.lit(0).alias("enters")).unionAll(
        edges.select("lang", "b", "c", "n", F.lit(0), F.lit(1))
    ).groupBy("lang", "a", "b").agg(F.max("n").alias("most"), F.sum("leaves").alias("leaves"), F.sum("enters").alias("enters"))
    pairs = counted.where("kind = 'pair'").groupBy("lang", "a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    unary = F.coalesce((F.col("leaves") == 1) & (F.col("enters") == 1), F.lit(False))
    pairs = pairs.join(around, ["lang", "a", "b"], "left").select(
        "lang", "a", "b", F.struct("n", F.coalesce("most", F.lit(0)).alias("most"), unary.alias("unary")).alias("pair")
    )
    pairs = saved(pairs, "phrase-pairs")
    side = broadcast_within(pairs, BROADCAST_ROWS)
    ends = side.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("pair").alias("next"))
    paths = edges.join(side, ["lang", "a", "b"]).join(ends, ["lang", "b", "c"]).select(
        "lang", F.array("a", "b", "c").alias("words"), F.array("pair", "next").alias("pairs"), F.array("n").alias("edges")
    )
    # Pairs where paths begin, end or branch stand alone; the others belong to the path that leaves them.
    alone = pairs.where("not pair.unary").select(
        "lang", F.array("a", "b").alias("words"), F.array("pair").alias("pairs"), F.array().cast("array<bigint>").alias("edges")
    )
    paths = saved(_compact(paths).unionByName(alone).withColumn("id", F.monotonically_increasing_id()), "phrase-paths")

    spelled = counted.where("kind = 'word'").select("a", F.col("word").cast("string").alias("word")).distinct()
    known = words.where(F.col("n") >= min_count).join(spelled, "a").select("lang", F.col("a").alias("hash"), "word", F.col("n").alias("count"))
    known = broadcast_within(saved(known, "phrase-known"), BROADCAST_ROWS)
    looked_up = paths.select("id", "lang", F.posexplode("words").alias("at", "hash")).join(known, ["lang", "hash"])
    looked_up = looked_up.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "word", "count"))).alias("w"))
    paths = paths.drop("words").join(looked_up, "id")

    cut = lambda a, k, l, r: F.struct(_score(a, {"l": l, "r": r}).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))
    w = lambda i: F.get("w", i)
    pair = lambda i: F.get("pairs", i)

    def of_three(n: Column, i: Column) -> Column:
        best = F.least(cut(n, 1, w(i)["count"], pair(i + 1)["n"]), cut(n, 2, pair(i)["n"], w(i + 2)["count"]))
        return F.struct(F.concat_ws(" ", w(i)["word"], w(i + 1)["word"], w(i + 2)["word"]).alias("phrase"), n.alias("a"), best.alias("cut"), F.lit(True).alias("kept"))

    def of_two(p: Column, i: Column) -> Column:
        mine = (F.size("edges") == 0) | (p["unary"] & (i < F.size("edges")))
        covered = p["most"] >= F.lit(float(inside)) * p["n"]
        best = cut(p["n"], 1, w(i)["count"], w(i + 1)["count"])
        return F.struct(F.concat_ws(" ", w(i)["word"], w(i + 1)["word"]).alias("phrase"), p["n"].alias("a"), best.alias("cut"), (mine & ~covered).alias("kept"))

    found = paths.select("lang", F.explode(F.concat(F.transform("edges", of_three), F.transform("pairs", of_two))).alias("p")).where("p.kept")
    order = (F.col("p.cut.score").desc(), F.col("p.a").desc(), F.col("p.phrase"))
    # The best of each of a fixed number of heats meet in the final, so its size does not grow with the corpus.
    heat = Window.partitionBy("lang", "heat").orderBy(*order)
    found = found.withColumn("heat", F.pmod(F.xxhash64("p.phrase"), F.lit(HEATS)))
    found = found.withColumn("rank", F.row_number().over(heat)).where(F.col("rank") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "p.phrase", "p.a", "p.cut.l", "p.cut.r", "n", F.col("p.cut.score").alias("score")
    )
