"""Dictionary segmentation by the likeliest path, and words that the dictionary lacks.

Greedy matching cannot undo a bad first cut.  Here every Han run is cut into the words
that are likeliest together: a word costs ``ln(T / freq)``, with ``T`` the sum of all
frequencies, and the cut with the least total cost counts.  The best cut of every suffix
of a run follows from those of the shorter ones, so a run takes time linear in its length.

Costs are whole millionths, so that equal sums are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_tags
from tessera.operators.segment import HAN_WORD, MAX_INLINE_WORDS, RUN_PATTERN

MILLION = 1_000_000
#: Words up to this many characters are looked for outside the dictionary.
LONGEST_NEW_WORD = 4
#: Texts whose words a task holds before it hands them on.
CUT_TEXTS = 250


def text_runs(text: Column) -> Column:
    """The Han runs and letter-digit runs of a text without its tags, lower-cased; none for null."""
    return F.regexp_extract_all(F.lower(strip_tags(F.coalesce(text, F.lit("")))), F.lit(RUN_PATTERN), 1)


def cheapest_cut(run: str, options: Callable[[int], Iterable[tuple[int, int]]]) -> list[str]:
    """Cut ``run`` at least cost; ``options(i)`` gives length and cost of each word that may start at ``i``.

    Ties go to fewer words, then to the longer word at the first difference.
    """
    best = [(0, 0, 0)] * (len(run) + 1)
    for i in range(len(run) - 1, -1, -1):
        best[i] = min((best[i + size][0] + cost, best[i + size][1] + 1, -size) for size, cost in options(i))
    words, at = [], 0
    while at < len(run):
        words.append(run[at : at - best[at][2]])
        at -= best[at][2]
    return words


def word_costs(normalized: DataFrame) -> tuple[DataFrame, int]:
    """``word, cost`` of the dictionary's Han words, and the cost of a character that it lacks.

    A frequency that is null or below 1 counts as 1.
    """
    freq = F.greatest(F.coalesce("freq", F.lit(1)), F.lit(1))
    total = normalized.agg(F.sum(freq)).first()[0] or 1
    cost = lambda f: F.round(F.round(F.log(F.lit(float(total)) / f), 6) * MILLION).cast("long")
    words = normalized.where(F.col("word").rlike(HAN_WORD)).select("word", cost(freq).alias("cost"))
    return words, normalized.sparkSession.range(1).select(cost(F.lit(1.0))).first()[0]


def add_best_words(df: DataFrame, text_col: str, out_col: str, normalized: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> DataFrame:
    """``df`` plus ``out_col``: the likeliest words of ``text_col``, tags removed; a letter-digit run is one word.

    Up to ``max_inline`` Han words of the ``normalized`` dictionary travel to the tasks.
    A larger dictionary is joined with the distinct runs' candidate words instead.
    """
    words, unknown = word_costs(normalized)
    runs = df.withColumn("_runs", text_runs(F.col(text_col)))
    if words.count() > max_inline:
        return _join_best_words(runs, out_col, words, unknown)
    costs = {row["word"]: row["cost"] for row in words.collect()}
    longest = max(map(len, costs), default=1)

    def cut(run: str) -> list[str]:
        if run[0].isascii():
            return [run]

        def options(i: int) -> Iterable[tuple[int, int]]:
            yield 1, costs.get(run[i], unknown)
            for size in range(2, min(longest, len(run) - i) + 1):
                cost = costs.get(run[i : i + size])
                if cost is not None:
                    yield size, cost

        return cheapest_cut(run, options)

    @F.pandas_udf("array<string>")
    def cut_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for at in range(0, len(texts), CUT_TEXTS):
                yield texts.iloc[at : at + CUT_TEXTS].map(lambda found: [word for run in found for word in cut(run)])

    return runs.withColumn(out_col, cut_all("_runs")).drop("_runs")


def _join_best_words(rows: DataFrame, out_col: str, words: DataFrame, unknown: int) -> DataFrame:
    """:func:`add_best_words` for a dictionary too large for one task, by joins."""

    @F.pandas_udf("array<string>")
    def cut(runs: pd.Series, found: pd.Series) -> pd.Series:
        def one(run: str, options: Iterable[dict]) -> list[str]:
            at: list[dict[int, int]] = [{1: unknown} for _ in run]
            for option in options:
                at[option["p"]][option["size"]] = option["cost"]
            return cheapest_cut(run, lambda i: at[i].items())

        return pd.Series([one(run, options) for run, options in zip(runs, found, strict=True)])

    longest = words.agg(F.max(F.length("word"))).first()[0] or 1
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    runs = rows.select("_row", F.posexplode("_runs").alias("_at", "run"))
    han = runs.where(F.col("run").rlike(HAN_WORD)).select("run").distinct()
    # An array of characters makes every substring cheap, wherever it starts.
    chars = han.select("run", F.regexp_extract_all("run", F.lit("."), 0).alias("chars"))
    starts = chars.select("run", F.explode(substrings(F.col("chars"), longest)).alias("s")).select("run", "s.p", "s.size", "s.word")
    options = starts.join(words, "word").groupBy("run").agg(F.collect_list(F.struct("p", "size", "cost")).alias("options"))
    none = F.array().cast(options.schema["options"].dataType)
    cuts = han.join(options, "run", "left").select("run", cut("run", F.coalesce("options", none)).alias("words"))
    parts = runs.join(cuts, "run", "left").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("_at", F.coalesce("words", F.array("run")).alias("words")))).alias("_parts")
    )
    flat = F.coalesce(F.flatten(F.transform("_parts", lambda x: x["words"])), F.array().cast("array<string>"))
    return rows.join(parts, "_row", "left").withColumn(out_col, flat).drop("_row", "_parts", "_runs")


def substrings(chars: Column, longest: int) -> Column:
    """``p, size, word, before, after`` of all substrings up to ``longest`` characters; the neighbours are null at the ends."""
    one = lambda p, size: F.struct(
        p.alias("p"), size.alias("size"), F.array_join(F.slice(chars, p + 1, size), "").alias("word"),
        F.when(p > 0, F.get(chars, p - 1)).alias("before"), F.get(chars, p + size).alias("after"),
    )
    starts = F.sequence(F.lit(0), F.size(chars) - 1)
    sizes = lambda p: F.sequence(F.lit(1), F.least(F.lit(longest), F.size(chars) - p))
    return F.flatten(F.transform(starts, lambda p: F.transform(sizes(p), lambda size: one(p, size))))


def overlapping(text: Column, size: int) -> Column:
    """All substrings of ``size`` characters, one from every place; the text has no line breaks."""
    return F.regexp_extract_all(text, F.lit(f"(?=(.{{{size}}}))."), F.lit(1))


def new_words(
    texts: DataFrame, text_col: str, normalized: DataFrame, min_count: int = 10, min_cohesion: float = 2.0, min_freedom: float = 1.0
) -> DataFrame:
    """Han words of 2 to 4 characters that texts use and the dictionary lacks: ``word, n, cohesion, freedom``.

    ``cohesion`` tells how much likelier the characters are together than apart, at the
    weakest place to cut the word.  ``freedom`` is the entropy of the characters next to
    the word, on the side where it is lower; a run's edge counts as one more character.
    Neighbours are counted only for words that are frequent and firm enough.
    """
    runs = texts.select(F.explode(text_runs(F.col(text_col))).alias("run")).where(F.col("run").rlike(HAN_WORD))
    # Three passes need the runs, and stripping and cutting the texts costs more than reading them again.
    runs = runs.checkpoint()
    every = F.concat(*[overlapping(F.col("run"), size) for size in range(1, LONGEST_NEW_WORD + 1)])
    found = runs.select(F.explode(every).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = found.where(F.col("n") >= min_count).withColumn("size", F.length("word")).checkpoint()
    total = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    unknown = counts.where("size > 1").join(normalized.select("word"), "word", "left_anti")
    # Parts of a frequent word are at least as frequent, so all of their counts are there.
    parts = unknown.select("word", "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "word", "n", F.substring("word", F.lit(1), F.col("k")).alias("left"), F.substring("word", F.col("k") + 1, F.col("size")).alias("right")
    )
    sized = lambda name: counts.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"))
    bound = F.log(F.col("n").cast("double") * total / (F.col("n_left").cast("double") * F.col("n_right")))
    firm = parts.join(sized("left"), "left").join(sized("right"), "right").groupBy("word", "n").agg(F.round(F.min(bound), 6).alias("cohesion"))
    firm = firm.where(F.col("cohesion") >= min_cohesion).checkpoint()
    # Each word with the characters next to it; a space stands for a run's edge.
    edged = F.concat(F.lit(" "), F.col("run"), F.lit(" "))
    around = runs.select(F.explode(F.concat(*[overlapping(edged, size + 2) for size in range(2, LONGEST_NEW_WORD + 1)])).alias("around"))
    used = around.select(F.substring("around", F.lit(2), F.length("around") - 2).alias("word"), "around")
    char = lambda side, at: F.struct(F.lit(side).alias("side"), F.substring("around", at, 1).alias("char"))
    sides = F.explode(F.array(char(0, 1), char(1, -1)))
    beside = used.join(firm.select("word"), "word", "left_semi").select("word", sides.alias("b")).groupBy("word", "b.side", "b.char").agg(F.count(F.lit(1)).alias("c"))
    share = F.col("c") / F.sum("c").over(Window.partitionBy("word", "side"))
    entropy = beside.withColumn("p", share).groupBy("word", "side").agg((-F.sum(F.col("p") * F.log("p"))).alias("entropy"))
    freedom = entropy.groupBy("word").agg(F.round(F.min("entropy"), 6).alias("freedom"))
    return firm.join(freedom.where(F.col("freedom") >= min_freedom), "word").select("word", "n", "cohesion", "freedom")
