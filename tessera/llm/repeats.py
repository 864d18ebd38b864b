"""Removal of byte strings that occur earlier in the corpus.

Every string of ``WIDTH`` bytes is a suffix cut off at that depth, and two are equal
exactly when a radix sort that stops there leaves them in one group.  The sort takes
the most significant digit first and drops a suffix as soon as it is alone:

1. The first digit is the string's marker: of its substrings of ``MARKER`` bytes, the
   one with the smallest hash.  Neighbouring strings mostly share a marker, so a run of
   them travels as one row.  A marker that occurs once ends the matter.
2. Runs that are equal as a whole are settled at once: all but the first are repeats.
3. Only runs that share a marker but differ are sorted string by string, in passes of
   eight bytes, inside the group of their marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved

WIDTH, MARKER = 100, 32
STEPS = WIDTH - MARKER + 1
#: Strings whose markers are found at a time in one text.
CHUNK = 1 << 20
#: Strings sorted at a time, unless one marker has more.
SORTED = 1_000_000
NO_ID = -(1 << 63)

_rng = np.random.default_rng(7)
_LETTERS = _rng.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """1, base, base^2 and so on, modulo 2^64."""
    factors = np.full(CHUNK + WIDTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def marker_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every substring of ``MARKER`` bytes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * _POWER[: len(data)])])
    count = len(data) - MARKER + 1
    found = (sums[MARKER:] - sums[:-MARKER]) * _INVERSE[:count]
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Markers, starts and lengths (in strings) of all runs of strings that share one marker."""
    low = np.uint64((1 << 24) - 1)
    for at in range(0, len(data) - WIDTH + 1, CHUNK):
        hashes = marker_hashes(np.frombuffer(data[at : at + CHUNK + WIDTH - 1], np.uint8))
        count = len(hashes) - STEPS + 1
        # Smallest hash of each window of STEPS, the leftmost of equal ones: the least of
        # a block's tail and the next block's head.
        key = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(key) // STEPS) * STEPS, ~np.uint64(0))
        blocks[: len(key)] = key
        blocks = blocks.reshape(-1, STEPS)
        head = np.minimum.accumulate(blocks, axis=1).ravel()
        tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(tail[:count], head[STEPS - 1 : STEPS - 1 + count]) & low).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        yield hashes[place[starts]].view(np.int64), at + starts, np.diff(np.append(starts, count))


def _settled(marker: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which runs equal an earlier one among those given."""
    ranked = np.lexsort((start, doc, whole, marker))
    m, w, d, s = marker[ranked], whole[ranked], doc[ranked], start[ranked]
    new = np.concatenate([[True], (m[1:] != m[:-1]) | (w[1:] != w[:-1])])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.zeros(len(marker), bool)
    found[ranked] = (d != d[first]) | (s != s[first])
    return found


def _all_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts.  Runs that equal an earlier one of the same batch are settled here.

    A settled run takes its text's hash in place of its marker, so that a string which
    occurs everywhere does not gather in one task.
    """
    for batch in batches:
        parts: list[list[np.ndarray]] = []
        ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for doc, text, data in zip(ids, texts, batch.column(2).to_pylist(), strict=True):
            for marker, start, length in runs(data):
                whole = [xxhash.xxh3_64_intdigest(data[a : a + n + WIDTH - 1]) for a, n in zip(start.tolist(), length.tolist(), strict=True)]
                size = len(start)
                parts.append([marker, np.array(whole, np.uint64).view(np.int64), np.full(size, doc), np.full(size, text), start, length])
        if parts:
            marker, whole, doc, text, start, length = (np.concatenate(c) for c in zip(*parts, strict=True))
            settled = _settled(marker, whole, doc, start)
            columns = [settled, np.where(settled, text, marker), whole, doc, text, start, length]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["settled", "marker", "whole", "doc", "text", "start", "length"])


def repeated(data: np.ndarray, at: np.ndarray, group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings of ``WIDTH`` bytes equal one of their group that comes earlier.

    ``at`` holds the strings' places in ``data``.  Passes over eight bytes each refine
    the groups, most significant digit first; strings alone in their group leave.
    """
    digits = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    left = np.arange(len(at))
    for depth in [*range(0, WIDTH - 7, 8), WIDTH - 8]:
        digit = digits[at[left] + depth].astype(np.uint64)
        ranked = np.lexsort((digit, group))
        digit, group, left = digit[ranked], group[ranked], left[ranked]
        new = np.concatenate([[True], (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new) - 1
        many = np.bincount(group)[group] > 1
        group, left = group[many], left[many]
        if not len(left):
            break
    found = np.zeros(len(at), bool)
    if len(left):
        _, group = np.unique(group, return_inverse=True)
        first = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, group, order[left])
        found[left] = order[left] > first[group]
    return found


def _sort_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among runs sorted by marker: ``doc, text, start, length`` of the strings."""

    def sort(table: pa.Table) -> Iterator[pa.RecordBatch]:
        marker, doc, text, start, length = (table[c].to_numpy() for c in ("marker", "doc", "text", "start", "length"))
        pieces = table["data"].to_pylist()
        data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
        offset = np.cumsum([0, *map(len, pieces[:-1])])
        row = np.repeat(np.arange(len(start)), length)
        step = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        place = start[row] + step
        rank = np.unique(doc, return_inverse=True)[1]
        found = repeated(data, offset[row] + step, np.unique(marker, return_inverse=True)[1][row], (rank[row] << 32) + place)
        hit = np.flatnonzero(found)
        if len(hit):
            new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)])
            first, size = hit[new], np.diff(np.append(np.flatnonzero(new), len(hit)))
            of = row[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[of]), pa.array(text[of]), pa.array(place[first]), pa.array(size)], ["doc", "text", "start", "length"]
            )

    held: list[pa.RecordBatch] = []
    strings = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        strings += sum(batch.column("length").to_pylist())
        if strings >= SORTED:
            table = pa.Table.from_batches(held).combine_chunks()
            marker = table["marker"].to_numpy()
            cut = int(np.searchsorted(marker, marker[-1]))  # the last group may go on
            if cut:
                yield from sort(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                strings = sum(table["length"].to_numpy()[cut:])
    if held:
        yield from sort(pa.Table.from_batches(held))


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs' bytes for every text: one row per run."""
    for batch in batches:
        rows = []
        for doc, text, data, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows += [
                {"marker": r["marker"], "doc": doc, "text": text, "start": r["start"], "length": r["length"], "data": data[r["start"] : r["start"] + r["length"] + WIDTH - 1]}
                for r in wanted
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated strings cover."""
    for batch in batches:
        rows = []
        for doc_id, data, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            kept, spans, end = [], 0, 0
            for start, stop in sorted((c["start"], c["start"] + c["length"] + WIDTH - 1) for c in cuts or []):
                if spans == 0 or start > end:
                    kept.append(data[end:start] if spans else data[:start])
                    spans += 1
                    end = stop
                else:
                    end = max(end, stop)
            kept.append(data[end:])
            left = b"".join(kept)
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_spans": spans, "kept": left})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept``: every text without its repeated strings.

    ``docs`` has ``doc_id, text``.  A string of ``WIDTH`` bytes is a repeat if it also
    starts in a document with a smaller id, or earlier in the same one; strings are
    judged on the texts as they come in.  ``kept`` holds the remaining UTF-8 bytes.
    Null texts count as empty, null ids as smaller than all others.  Rows with one id
    count as one document each; at equal starts neither is earlier.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)).alias("text"),
        data.alias("data"),
    )
    found = texts.where(F.octet_length("data") >= WIDTH).select("doc", "text", "data")
    found = found.mapInArrow(_all_runs, "settled boolean, marker long, whole long, doc long, text long, start long, length long")
    found = found.select("settled", "marker", "whole", "doc", "text", F.col("start").cast("int"), F.col("length").cast("int"))
    earlier = F.rank().over(Window.partitionBy("settled", "marker", "whole").orderBy("doc", "start")) > 1
    earlier = F.col("settled") | earlier
    group = Window.partitionBy("settled", "marker")
    mixed = ~F.col("settled") & (F.min("whole").over(group) != F.max("whole").over(group))
    found = found.select("*", earlier.alias("repeat")).select("*", mixed.alias("mixed")).where("repeat or mixed")
    run = F.struct("start", "length")
    marks = found.groupBy("doc", "text").agg(
        F.collect_list(F.when(F.col("repeat"), run)).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.struct("marker", "start", "length"))).alias("open"),
    )
    marks = saved(marks, "repeat-marks")
    pending = texts.join(marks.where(F.size("open") > 0), ["doc", "text"]).select("doc", "text", "data", "open")
    pending = pending.mapInArrow(_cut_out, "marker long, doc long, text long, start long, length long, data binary")
    late = pending.repartition("marker").sortWithinPartitions("marker")
    late = late.mapInArrow(_sort_groups, "doc long, text long, start long, length long")
    run = F.struct(F.col("start").cast("int").alias("start"), F.col("length").cast("int").alias("length"))
    late = late.groupBy("doc", "text").agg(F.collect_list(run).alias("late"))
    cuts = marks.select("doc", "text", "repeats").join(saved(late, "repeat-late"), ["doc", "text"], "left")
    none = F.array().cast("array<struct<start:int,length:int>>")
    cuts = cuts.select("doc", "text", F.concat("repeats", F.coalesce("late", none)).alias("cuts"))
    cut = texts.join(cuts, ["doc", "text"], "left").select(F.col("doc_id").cast("long"), "data", "cuts")
    return cut.mapInArrow(_remove, "doc_id long, n_bytes long, n_spans long, kept binary")
