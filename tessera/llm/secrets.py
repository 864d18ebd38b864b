"""Secrets in texts: known forms by pattern, others by character Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal strings.
Other secrets are strings that look random.  Two character models, one of random
strings and one of ordinary identifiers, give each long token a log-likelihood
ratio; the token is a secret when the first model explains it better.  Both are
trained on labelled samples that the corpus itself gives: values that the patterns
found, and identifiers that no pattern touches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bind

#: Spans whose places gather in one array.
BLOCK = 256
#: Kind, pattern, group whose length counts, and its least length.  A run of hexadecimal
#: digits or of key characters always ends at the same place, so the least length of those
#: two stands in the pattern.  A match of the first that is too short hides what lies in it.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
#: Tokens that the models judge: 16 characters or more, with a letter.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
RANDOM = "random"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{7,}"
#: Labelled strings that each model learns from at most.
SAMPLE = 20_000
#: Mean log-likelihood ratio per pair of characters from which a token is a secret.
THRESHOLD = 0.3


def pattern_spans(text: Column, kind: str, pattern: str, counted: int, least: int) -> Column:
    """Matches of a pattern as ``(start, order, end, kind, value)``, in code points, end exclusive.

    Matches are leftmost and do not overlap.  The text between matches gives their
    positions, as a running sum of lengths.
    """
    order = [k for k, *_ in PATTERNS].index(kind) if kind != RANDOM else len(PATTERNS)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counts = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(counted)), F.length)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), counts.alias("counts"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def spans(found: Column) -> Column:
        """The matches with their places, from the matches with the end of each."""
        placed = F.transform(found, lambda f: F.struct(
            (f["end"] - F.length(f["part"]["hit"])).alias("start"), F.lit(order).alias("order"), f["end"].alias("end"),
            F.lit(kind).alias("kind"), f["part"]["hit"].alias("value"),
        ))
        return F.coalesce(placed, none)

    ends = lambda parts: running(parts, 0, lambda at, part: at + F.length(part["gap"]) + F.coalesce(F.length(part["hit"]), F.lit(0)))
    counted_only = lambda parts: F.filter(F.arrays_zip(parts.alias("part"), ends(parts).alias("end")), lambda f: f["part"]["counts"] >= least)
    return F.when(text.rlike(pattern), bind(parts, lambda parts: spans(counted_only(parts)))).otherwise(none)


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """``step(before, item)`` of every item, an integer, in time linear in their number.

    Values gather in one short array for each ``BLOCK`` items, as appending copies the
    array that it extends.
    """
    none = F.array().cast("array<int>")

    def add(state: Column, item: Column) -> Column:
        value = step(state["at"], item)
        return F.struct(value.alias("at"), F.array_append(state["out"], value).alias("out"))

    def block(state: Column, first: Column) -> Column:
        inside = F.aggregate(F.slice(items, first, BLOCK), F.struct(state["at"].alias("at"), none.alias("out")), add)
        return bind(inside, lambda i: F.struct(i["at"].alias("at"), F.array_append(state["out"], i["out"]).alias("out")))

    begun = F.struct(F.lit(start).alias("at"), F.array().cast("array<array<int>>").alias("out"))
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)))
    return F.coalesce(F.aggregate(firsts, begun, block, lambda state: F.flatten(state["out"])), none)


def apart(tokens: Column, base: Column) -> Column:
    """The spans of ``tokens`` that overlap none of ``base``.

    In order of their starts, a span overlaps one before it if that reaches past its
    start, and one after it if that starts before its end.
    """
    flagged = lambda spans, own: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span")))

    def chosen(every: Column) -> Column:
        reach = running(every, 0, lambda most, e: F.when(e["own"] == 0, F.greatest(most, e["span"]["end"])).otherwise(most))
        following = F.reverse(running(F.reverse(every), (1 << 31) - 1, lambda least, e: F.when(e["own"] == 0, e["start"]).otherwise(least)))
        seen = F.arrays_zip(every.alias("e"), reach.alias("reach"), following.alias("next"))
        free = F.filter(seen, lambda x: (x["e"]["own"] == 1) & (x["reach"] <= x["e"]["start"]) & (x["next"] >= x["e"]["span"]["end"]))
        return F.transform(free, lambda x: x["e"]["span"])

    every = F.array_sort(F.concat(flagged(base, 0), flagged(tokens, 1)))
    return F.when((F.size(base) > 0) & (F.size(tokens) > 0), bind(every, chosen)).otherwise(tokens)


def _pairs(value: Column) -> Column:
    """The pairs of neighbouring characters of a string."""
    return F.when(
        F.length(value) > 1, F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substring(value, i, F.lit(2)))
    ).otherwise(F.array().cast("array<string>"))


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of characters of ``ALPHABET``.

    The random sample joins the values that the patterns find in ``docs`` with as many
    digests in base 64, which cover the letters that known forms lack.  The ordinary
    sample holds distinct identifiers that the models will not judge.  Both are chosen by hash, up to ``SAMPLE`` each.
    """

    def sample(strings: DataFrame) -> DataFrame:
        return strings.where("value is not null").distinct().orderBy(F.xxhash64("value"), "value").limit(SAMPLE)

    text = F.coalesce("text", F.lit(""))
    known = F.flatten(F.array(*[F.when(text.rlike(p), F.regexp_extract_all(text, F.lit(p), F.lit(g))).otherwise(F.array().cast("array<string>")) for _, p, g, _ in PATTERNS]))
    found = sample(docs.select(F.explode(known).alias("value")))
    digests = docs.sparkSession.range(SAMPLE // 4).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"))
    plain = docs.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    plain = sample(plain.where(~F.col("value").rlike(TOKEN)))
    labelled = found.union(digests).withColumn("random", F.lit(1)).union(plain.withColumn("random", F.lit(0)))
    counts = labelled.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    n, place = len(ALPHABET), {c: i for i, c in enumerate(ALPHABET)}
    seen = [[[0.0] * n for _ in range(n)] for _ in range(2)]
    for row in counts.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect():
        seen[row.random][place[row.pair[0]]][place[row.pair[1]]] += row["count"]
    ordinary, random = (_transitions(table) for table in seen)
    return [math.log(random[a][b] / ordinary[a][b]) for a in range(n) for b in range(n)]


def _transitions(seen: list[list[float]]) -> list[list[float]]:
    """Probability of each character after each other one; rare pairs lean on the single character's share."""
    share = [sum(row[b] for row in seen) + 0.1 for b in range(len(seen))]
    total = sum(share)
    return [[(n + 2 * share[b] / total) / (sum(row) + 2) for b, n in enumerate(row)] for row in seen]


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def ratio(pair: Column) -> Column:
        first = F.instr(F.lit(ALPHABET), F.substring(pair, 1, 1)) - 1
        second = F.instr(F.lit(ALPHABET), F.substring(pair, 2, 1)) - 1
        return F.get(table, first * len(ALPHABET) + second)

    total = F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.coalesce(ratio(pair), F.lit(0.0)))
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def find(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with array columns ``base`` and ``added`` of spans, each sorted by start, then kind.

    ``base`` has the matches of the patterns; ``added`` the tokens outside them that the
    models take for random.  A null text has no spans.  Columns of those names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.sort_array(F.flatten(F.array(*[pattern_spans(text, *p) for p in PATTERNS])))
    kept = [c for c in docs.columns if c not in ("base", "added")]
    marked = docs.select(*kept, base.alias("base"), pattern_spans(text, RANDOM, TOKEN, 0, 16).alias("added"))

    random = lambda span: likelihood_ratio(span["value"], ratios) >= threshold
    return marked.withColumn("added", F.filter(apart(F.col("added"), F.col("base")), random))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
