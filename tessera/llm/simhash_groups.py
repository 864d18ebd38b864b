"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has one bit per majority vote of its shingles' hashes.
Fingerprints that differ in few bits are linked.  Two fingerprints within the
radius agree on at least two of six blocks of bits, so distinct fingerprints are
dealt into shards by every pair of blocks, and a BK-tree finds the links inside
each shard: the children of a node are keyed by their distance to it, and by the
triangle inequality a search follows only the keys within the radius of its own
distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.components import components

#: Widths of the blocks, 64 bits in all.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Shingles hashed at a time in one document.
CHUNK = 100_000
#: Pairs of a fingerprint and a tree node compared at a time.
FRONTIER = 2_000_000


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of fewer
    words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


class BKTree:
    """Distinct 64-bit fingerprints by Hamming distance, searched many at a time."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints = prints.view(np.uint64)
        n = len(prints)
        self.children: list[np.ndarray] = [np.empty(0, np.int64)] * n
        self.keys: list[np.ndarray] = [np.empty(0, np.int64)] * n
        waiting = [np.arange(n)] if n else []
        while waiting:
            members = waiting.pop()
            root, rest = members[0], members[1:]
            if not len(rest):
                continue
            distance = np.bitwise_count(prints[rest] ^ prints[root])
            order = np.argsort(distance, kind="stable")
            rest, distance = rest[order], distance[order]
            cuts = np.flatnonzero(np.diff(distance)) + 1
            parts = np.split(rest, cuts)
            self.children[root] = np.array([p[0] for p in parts])
            self.keys[root] = distance[np.concatenate([[0], cuts])].astype(np.int64)
            waiting += parts
        # Children of all nodes in one array, for searches over many fingerprints.
        counts = np.array([len(c) for c in self.children], np.int64)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.child = np.concatenate([*self.children, np.empty(0, np.int64)]).astype(np.int64)
        self.key = np.concatenate([*self.keys, np.empty(0, np.int64)]).astype(np.int64)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions within ``radius`` bits, each pair once, in pieces."""
        n = len(self.prints)
        pending = [(np.arange(n), np.zeros(n, np.int64))] if n > 1 else []
        while pending:
            query, node = pending.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (query > node)
            if near.any():
                yield query[near], node[near]
            width = self.first[node + 1] - self.first[node]
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            edge = np.repeat(self.first[node], width) + step
            follow = np.abs(self.key[edge] - np.repeat(distance, width)) <= radius
            if follow.any():
                pending.append((np.repeat(query, width)[follow], self.child[edge[follow]]))


def _roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one it reaches inside the shard."""
    root = np.arange(len(prints))
    for a, b in BKTree(prints).links(radius):
        while True:
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            if (high == low).all():
                break
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return root


def _shard_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside every shard of a partition that is sorted by shard."""

    def found(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        a, b = [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi - lo > 1:
                group = prints[lo:hi]
                root = _roots(group, radius)
                linked = root != np.arange(len(group))
                a.append(group[linked])
                b.append(group[root[linked]])
        if a:
            yield pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b)], ["a", "b"])

    held = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        keys, prints = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True))
        if not len(keys):
            continue
        last = np.searchsorted(keys, keys[-1])  # the last shard may go on in the next batch
        yield from found(keys[:last], prints[:last])
        held = keys[last:], prints[last:]
    yield from found(*held)


def link(prints: DataFrame, radius: int) -> DataFrame:
    """Components of distinct fingerprints: ``node, root`` for those with a link.

    ``prints`` has a long column ``print``.  The blocks find every link within a
    radius of 4.
    """
    if radius > len(BLOCKS) - 2:
        raise ValueError(f"the blocks find links within {len(BLOCKS) - 2} bits, not {radius}")
    offsets = np.concatenate([[0], np.cumsum(BLOCKS)]).tolist()
    block = [
        F.shiftrightunsigned("print", offsets[i]).bitwiseAND(F.lit((1 << BLOCKS[i]) - 1)) for i in range(len(BLOCKS))
    ]
    keys = [
        F.shiftleft((F.shiftleft(block[i], 11)).bitwiseOR(block[j]), 4).bitwiseOR(F.lit(n))
        for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ]
    dealt = prints.select(F.explode(F.array(*keys)).alias("shard"), "print")
    edges = (
        dealt.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long")
    )
    return components(edges)


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` reduced to ``doc_id, text_hash, print``, written to the shared folder."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of_text("text").alias("print")), "simhash")


def group(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Group of every distinct fingerprint: ``print, component_id, keeper``.

    ``component_id`` is the smallest ``doc_id`` of the group (null ids count last and
    a group of only null ids has a null component).  ``keeper`` is the ``doc_id,
    text_hash`` of the first document in that order.  ``prints`` comes from
    ``fingerprints``; equal fingerprints are merged before anything is compared.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = saved(prints.groupBy("print").agg(F.min(order).alias("least")), "prints")
    roots = link(distinct, radius).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), "least"
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("keeper"))
    return saved(
        rooted.join(least, "root").select("print", F.col("keeper.doc_id").alias("component_id"), "keeper"), "groups"
    )


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The first document of every group, with all columns of ``docs``.

    Needs ``doc_id`` and ``text``.  Of fully repeated rows one stays.
    """
    keepers = group(fingerprints(docs, shingle), radius).select("keeper.doc_id", "keeper.text_hash").distinct()
    keepers = keepers.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    packed = docs.select(F.struct(*docs.columns).alias("__row"), F.col("doc_id").alias("__id"), F.xxhash64("text").alias("__hash"))
    same = packed["__id"].eqNullSafe(keepers["__id"]) & (packed["__hash"] == keepers["__hash"])
    kept = packed.join(keepers, same, "left_semi").dropDuplicates(["__id", "__hash"])
    return kept.select("__row.*")
