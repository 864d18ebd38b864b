"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Its documents share the target by
weight: a document is expected as often as its weight says, up to a limit.  The
whole part of that number is given for certain.  The rest is the document's chance
of inclusion in a draw without replacement: each document gets a random number
``u``, fixed by its content, and documents are ranked by the odds of ``u`` divided
by the odds of inclusion.  The best-ranked documents are taken until their words
reach the target.  Where long documents leave a source short of its target or over
it, further passes add or return documents that fit into what is missing or too much.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, broadcast_within, saved

#: Ranks fall into this many bins per source, so that only one bin needs an exact order.
BINS = 4096
#: Share of its target that a source may miss before its documents are passed over again.
MISS = 0.001
#: Weights are rounded to steps of this size, so that a source has few different ones.
WEIGHT_STEP = 0.01
#: A table with one narrow row per source is broadcast up to this many rows.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_copies: float) -> DataFrame:
    """Target words of every source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  In code-point order,
    null last, sources take the weights in turn and share ``total_share`` of all words
    by weight.  A target stops at ``max_copies`` times its source's size and the other
    sources share the excess by weight.  Filling stops at a common level of words per
    weight; the sources that reach their limit below that level are found by one
    ordered pass over the source table.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limit = F.col("source_size") * F.lit(float(max_copies))
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "limit", limit
    )
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    to_here = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) * F.lit(float(total_share))
    limits = F.sum("limit").over(to_here)
    free = F.sum("weight").over(every) - F.sum("weight").over(to_here)
    level = F.col("limit") / F.col("weight")
    filled = ranked.withColumn("budget", budget).withColumn("full", limits + level * free <= F.col("budget"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    share = F.try_divide(F.col("weight"), F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(left * share, F.col("limit")))
    return filled.select("source", "source_size", target.alias("target"))


def length_weight(text: Column, full: int) -> Column:
    """A weight that grows with the words of a text and is 1 from ``full`` words on."""
    return F.least(word_count(text) / F.lit(full), F.lit(1.0))


def _levels(words: DataFrame, max_copies: float) -> DataFrame:
    """``source, level``: copies that a source expects of a document, per unit of its weight.

    ``words`` has a row for each source and weight (``source, target, weight, words``).
    A document stops at ``max_copies``; those of less weight share what it leaves over.
    """
    heaviest_first = Window.partitionBy("source").orderBy(F.desc("weight"))
    every = heaviest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit, share = F.col("words") * F.lit(float(max_copies)), F.col("words") * F.col("weight")
    lighter = F.sum(share).over(every) - F.sum(share).over(heaviest_first)
    full = F.sum(limit).over(heaviest_first) + F.lit(float(max_copies)) / F.col("weight") * lighter <= F.col("target")
    filled = words.withColumn("full", full)
    left = F.first("target").over(every) - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(every), F.lit(0.0))
    level = F.try_divide(left, F.sum(F.when(~F.col("full"), share)).over(every))
    return filled.select("source", F.coalesce(level, F.lit(float("inf"))).alias("level")).distinct()


def _with_chances(table: DataFrame, max_copies: float) -> DataFrame:
    """``table`` (``weight, level``) with its rows' certain copies and chance of one more."""
    expected = F.round(F.least(F.col("level") * F.col("weight"), F.lit(float(max_copies))), 9)
    return table.withColumn("whole", F.floor(expected)).withColumn("inclusion", expected - F.floor(expected))


def _rank(u: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds, mapped from (0, inf) to (0, 1)."""
    ratio = F.try_divide(u * (1 - inclusion), (1 - u) * inclusion)
    return ratio / (1 + ratio)


def _planned(table: DataFrame, plan: DataFrame) -> DataFrame:
    """``table`` with the columns that ``plan`` has for each source."""
    plan = broadcast_within(plan.withColumnRenamed("source", "__source"), BROADCAST_SOURCES)
    return table.join(plan, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def _drawn(passes: Column) -> Column:
    """Whether the draw holds a document of ``size, u, inclusion`` after ``passes``.

    A pass with a gap above 0 adds documents, one with a gap below 0 returns some.
    """
    rank = _rank(F.col("u"), F.col("inclusion"))

    def after(drawn: Column, one: Column) -> Column:
        surplus = one["gap"] < 0
        upto_cut = (F.col("size") <= F.abs(one["gap"])) & (F.when(surplus, -rank).otherwise(rank) <= one["cut"])
        moved = upto_cut | F.coalesce(F.col("u") == one["closing"], F.lit(False))
        return F.when((drawn == surplus) & moved, ~drawn).otherwise(drawn)

    return F.aggregate(passes, F.lit(False), after)


def _pass_over(light: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` after one more pass over the documents of its open sources.

    Documents longer than the gap are passed over.  The others move in order of rank, up
    to the first that would pass the target; then one more document, the nearest in size
    to what is left, moves if that brings the source closer.  A source stays open while
    it misses its target by more than ``MISS`` and the last pass brought it closer.
    """
    surplus = F.col("gap") < 0
    rank = _rank(F.col("u"), F.col("inclusion"))
    movable = _planned(light, plan.where("open").select("source", "gap", "passes")).where("gap is not null")
    movable = movable.where("inclusion > 0").where(_drawn(F.col("passes")) == surplus).select(
        "source", "u", "size", "words", F.abs("gap").alias("left"), F.when(surplus, -rank).otherwise(rank).alias("rank")
    )
    fitting = movable.where("size <= left").withColumn("bin", F.floor(F.col("rank") * BINS))
    # The bin in which each source's pass ends, and the words moved before it.
    upto = Window.partitionBy("source").orderBy("bin")
    ends = (
        fitting.groupBy("source", "bin", "left")
        .agg(F.sum("words").alias("words"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where("before <= left")
        .groupBy("source")
        .agg(F.max_by(F.struct("bin", "before"), "bin").alias("end"))
        .select("source", F.col("end.bin").alias("end_bin"), F.col("end.before").alias("before"))
    )
    last = _planned(fitting, saved(ends, "mix-ends")).where("bin = end_bin")
    in_order = Window.partitionBy("source").orderBy("rank")
    fits = F.col("reached") <= F.col("left")
    cuts = (
        last.groupBy("source", "rank", "bin", "left", "before")
        .agg(F.sum("words").alias("words"))
        .withColumn("reached", F.col("before") + F.sum("words").over(in_order))
        .groupBy("source")
        .agg(
            F.max(F.when(fits, F.col("rank"))).alias("cut"),
            (F.first("left") - F.max(F.when(fits, F.col("reached")).otherwise(F.col("before")))).alias("rest"),
            (F.first("bin") / BINS).alias("bin_start"),
        )
        .select("source", F.coalesce("cut", F.col("bin_start") - 1e-12).alias("cut"), "rest")
    )
    cuts = saved(cuts, "mix-cuts")
    # Without a document that fits, nothing is up to the cut and all of the gap is left.
    cut, rest = F.coalesce("cut", F.lit(-2.0)), F.coalesce("rest", "left")
    miss = F.abs(F.col("words") - rest)
    closing = _planned(movable, cuts).where(((F.col("size") > F.col("left")) | (F.col("rank") > cut)) & (miss < rest))
    closing = closing.groupBy("source").agg(F.min_by(F.struct("u", "words"), F.struct(miss, "rank")).alias("closing"))
    moved = _planned(_planned(plan, cuts), saved(closing, "mix-closing"))
    one = F.struct("gap", cut.alias("cut"), F.col("closing.u").alias("closing"))
    left = F.coalesce("rest", F.abs("gap")) - F.coalesce("closing.words", F.lit(0))
    closer = (F.abs(left) > MISS * F.col("target")) & (F.abs(left) < F.abs("gap"))
    moved = moved.select(
        *[c for c in plan.columns if c not in ("gap", "passes", "open")],
        F.when(F.col("open"), F.signum("gap") * left).otherwise(F.col("gap")).alias("gap"),
        F.when(F.col("open"), F.array_append("passes", one)).otherwise(F.col("passes")).alias("passes"),
        (F.col("open") & closer).alias("open"),
    )
    return saved(moved, "mix-plan")


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    total_share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 17,
    doc_weight: Column | None = None,
) -> DataFrame:
    """``docs`` with a column ``mix``: ``size, source_size, target, copies`` (longs, target double).

    Needs the columns ``doc_id, text, source``; a column named ``mix`` is replaced.
    ``doc_weight`` says how often a document is taken beside others of its source: one
    of weight 1 is expected twice as often as one of 0.5, unless ``max_copies`` stops it.
    It counts from ``WEIGHT_STEP`` to 1 and in such steps; null, and without it every
    document, is 1.  A null source is a source of its own.  A null or empty text has size 0.  Equal
    rows have equal ranks and are taken together, so reruns agree however the rows
    are partitioned.  Passes over a source's documents go on until its words are
    within ``MISS`` of the target or no document brings them closer.
    """
    step = F.lit(WEIGHT_STEP)
    weight = F.lit(1.0) if doc_weight is None else F.coalesce(doc_weight.cast("double"), F.lit(1.0))
    weight = (F.greatest(F.round(F.least(weight, F.lit(1.0)) / step), F.lit(1.0)) * step).alias("weight")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "text", weight), 11)
    u = ((bits + 0.5) / F.lit(float(2**53))).alias("u")
    size = word_count(F.col("text")).alias("size")
    light = docs.select("source", size, u, weight).groupBy("source", "u", "size", "weight").agg(F.sum("size").alias("words"))
    light = saved(light, "mix-sizes")
    by_weight = saved(light.groupBy("source", "weight").agg(F.sum("words").alias("words")), "mix-weights")
    sizes = by_weight.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = saved(targets(sizes, weights, total_share, max_copies), "mix-targets")
    levels = saved(_levels(_planned(by_weight, plan), max_copies), "mix-levels")
    certain = _with_chances(_planned(by_weight, levels), max_copies).groupBy("source")
    certain = saved(certain.agg(F.sum(F.col("whole") * F.col("words")).alias("certain")), "mix-certain")
    plan = _planned(_planned(plan, levels), certain).withColumn("gap", F.col("target") - F.col("certain")).drop("certain")
    light = _with_chances(_planned(light, levels), max_copies)
    none = F.array().cast("array<struct<gap:double,cut:double,closing:double>>")
    plan = saved(plan.withColumn("passes", none).withColumn("open", F.col("gap") > MISS * F.col("target")), "mix-plan")
    while plan.where("open").head(1):
        plan = _pass_over(light, plan)
    kept = [c for c in docs.columns if c != "mix"]
    packed = _planned(docs.select("source", size, u, weight, F.struct(*kept).alias("__row")), plan.drop("gap", "open"))
    packed = _with_chances(packed, max_copies)
    copies = F.col("whole") + _drawn(F.col("passes")).cast("long")
    facts = F.struct("size", "source_size", "target", copies.alias("copies"))
    # The row is unpacked last: its own columns may have the names that the draw reads.
    return packed.select("__row", facts.alias("mix")).select("__row.*", "mix")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The rows of a mix as often as it takes them, without the column ``mix``."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return mixed.where("mix.copies > 0").withColumn("__copy", copies).drop("mix", "__copy")
