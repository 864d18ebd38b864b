"""Language identification by character language models with Kneser-Ney smoothing.

Texts become sequences of 64 symbols: word boundary, a to z, and classes of all other
letters.  The corpus's four-symbol sequences are counted per language, and each
language gets an interpolated Kneser-Ney model.  The models are stored together: the
sequences seen in any language as one sorted array of keys with a row of
log-probabilities each, and shorter contexts as full tables.  A text goes to the
language whose model gives it the lowest cross-entropy per symbol.  How sure that is
follows from the lead over the second language, calibrated on labelled texts that the
models did not see; texts below a least confidence are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS, BITS, ORDER = 64, 6, 4
#: Symbols handled at a time in one text.
CHUNK = 1_000_000
#: One in so many labelled texts is kept from the models for calibration, up to a number of rows.
CALIBRATION_SHARE, CALIBRATION_ROWS = 10, 20_000
CALIBRATION_BINS = 20
UNKNOWN = "und"


@cache
def symbol_table() -> np.ndarray:
    """The symbol of every code point; 0 for anything but letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % 37
    return table


def symbols(text: str) -> np.ndarray:
    """A text's symbols with one boundary between words, before the first and after the last."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.concatenate([[0], symbol_table()[codes], [0]]).astype(np.uint32)
    return found[(found > 0) | np.concatenate([[True], found[:-1] > 0])]


def grams(found: np.ndarray) -> np.ndarray:
    """Keys of all four-symbol sequences, the first of which starts at the leading boundary."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint32), found])
    key = padded[: len(padded) - ORDER + 1].copy()
    for k in range(1, ORDER):
        key = key << BITS | padded[k : len(padded) - ORDER + 1 + k]
    return key


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four-symbol sequences of each batch by language: ``lang, gram, n``."""
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = symbols(text)
            if found.any():
                texts.setdefault(lang, []).append(grams(found))
        for lang, keys in texts.items():
            gram, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"]
            )


@dataclass
class LanguageModels:
    """Log-probabilities of all languages; column ``i`` belongs to ``langs[i]``."""

    langs: list[str]
    keys: np.ndarray
    seen: np.ndarray
    unseen: np.ndarray
    shorter: np.ndarray
    leads: np.ndarray
    accuracy: np.ndarray

    def entropy(self, text: str) -> np.ndarray | None:
        """Cross-entropy per symbol in each language; None for a text without letters."""
        found = symbols(text)
        if not found.any():
            return None
        total = np.zeros(len(self.langs))
        keys = grams(found)
        for at in range(0, len(keys), CHUNK):
            key = keys[at : at + CHUNK]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            total += self.seen[place[hit]].sum(axis=0, dtype=np.float64)
            rest = key[~hit]
            total += self.unseen[rest >> BITS].sum(axis=0, dtype=np.float64)
            total += self.shorter[rest & (SYMBOLS ** (ORDER - 1) - 1)].sum(axis=0, dtype=np.float64)
        return -total / len(keys)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The best language and the lead over the second; the unknown language without letters."""
        entropy = self.entropy(text) if text and self.langs else None
        if entropy is None:
            return UNKNOWN, 0.0
        order = np.argsort(entropy, kind="stable")
        lead = entropy[order[1]] - entropy[order[0]] if len(order) > 1 else np.inf
        return self.langs[order[0]], float(min(lead, 100.0))

    def confidence(self, lead: np.ndarray) -> np.ndarray:
        """Share of calibration texts with such a lead that were judged right."""
        return np.interp(lead, self.leads, self.accuracy)


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probabilities of a full table of counts, and the weight of the lower order per context."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    table = counts.reshape(-1, SYMBOLS)
    total = table.sum(axis=1)
    share = np.where(total > 0, discount * (table > 0).sum(axis=1) / np.maximum(total, 1), 1.0)
    # The lower order repeats for every symbol that can precede it.
    below = np.tile(lower.reshape(-1, SYMBOLS), (max(1, len(table) * SYMBOLS // lower.size), 1))
    p = np.maximum(table - discount, 0) / np.maximum(total, 1)[:, None] + share[:, None] * below
    return p.ravel(), share


def _language(gram: np.ndarray, n: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of ``keys``, of the step down per context, and of shorter sequences."""
    # Below the highest order a sequence counts once for each different symbol before it.
    continued, distinct = [], gram
    for order in range(ORDER - 1, 0, -1):
        size = SYMBOLS**order
        suffix = distinct % size
        continued.append(np.bincount(suffix, minlength=size).astype(np.float64))
        distinct = np.unique(suffix)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in reversed(continued):
        p, _ = _smoothed(counts, p)
    once, twice = (n == 1).sum(), (n == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    context, contexts = gram >> BITS, SYMBOLS ** (ORDER - 1)
    total = np.bincount(context, n, minlength=contexts)
    share = np.where(total > 0, discount * np.bincount(context, minlength=contexts) / np.maximum(total, 1), 1.0)
    count = np.zeros(len(keys))
    count[np.searchsorted(keys, gram)] = n
    of = keys >> BITS
    full = np.maximum(count - discount, 0) / np.maximum(total[of], 1) + share[of] * p[keys % contexts]
    return np.log(full), np.log(share), np.log(p)


def fit(docs: DataFrame) -> LanguageModels:
    """Train on all rows of ``docs`` (``doc_id, text, lang``) that have a text and a language.

    There are at most 2^24 different sequences, whatever the corpus, so the counts fit
    the driver and the models a broadcast.  When no row has a language and a letter
    there are no models, and every text is of unknown language.
    """
    known = docs.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(1_000_000)).alias("draw")
    )
    calibrating = 1_000_000 // CALIBRATION_SHARE
    counts = (
        known.where(F.col("draw") >= calibrating)
        .select("text", "lang")
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if not len(counts):
        none = np.empty(0)
        return LanguageModels([], none, none, none, none, np.array([0.0]), np.array([0.0]))
    keys = np.unique(counts.gram.to_numpy())
    langs = sorted(counts.lang.unique())
    parts = []
    for lang in langs:
        own = counts[counts.lang == lang].sort_values("gram")
        parts.append(_language(own.gram.to_numpy(), own.n.to_numpy(), keys))
    seen, unseen, shorter = (np.stack(p, axis=1).astype(np.float32) for p in zip(*parts, strict=True))
    models = LanguageModels(langs, keys.astype(np.uint32), seen, unseen, shorter, np.array([0.0]), np.array([1.0]))
    rows = known.where(F.col("draw") < calibrating)
    share = min(1.0, CALIBRATION_ROWS / max(1, rows.count()))
    judged = _judge(rows.where(F.col("draw") < calibrating * share).select("text", "lang"), models)
    judged = judged.where(F.col("guess") != UNKNOWN).select("lead", (F.col("guess") == F.col("lang")).alias("right")).toPandas()
    if len(judged):
        judged = judged.sort_values("lead")
        bins = np.array_split(np.arange(len(judged)), min(CALIBRATION_BINS, len(judged)))
        lead, right = judged.lead.to_numpy(), judged.right.to_numpy(float)
        models.leads = np.array([lead[b].mean() for b in bins])
        models.accuracy = np.maximum.accumulate([(right[b].sum() + 0.5) / (len(b) + 1) for b in bins])
    return models


def _judge(df: DataFrame, models: LanguageModels) -> DataFrame:
    """``df``, whose first column is a text, with ``guess``, ``lead`` and ``confidence``."""
    shared = df.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [shared.value.judge(text) for text in batch.column(0).to_pylist()]
            lead = np.array([x for _, x in judged], np.float64)
            found = [pa.array([g for g, _ in judged], pa.string()), pa.array(lead), pa.array(shared.value.confidence(lead))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *found], [*batch.schema.names[1:], "guess", "lead", "confidence"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes[1:])
    return df.mapInArrow(judge, f"{kept}, guess string, lead double, confidence double")


def predict(docs: DataFrame, models: LanguageModels, least: float = 0.5) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs`` (``doc_id, text``).

    ``score`` estimates how likely the prediction is right; predictions below ``least``
    are not accepted.  A null text and one without letters get ``und`` and score 0.
    """
    judged = _judge(docs.select("text", "doc_id"), models)
    score = F.when(F.col("guess") == UNKNOWN, F.lit(0.0)).otherwise(F.col("confidence"))
    return judged.select("doc_id", F.col("guess").alias("lang_pred"), score.alias("score"), (score >= least).alias("accepted"))
