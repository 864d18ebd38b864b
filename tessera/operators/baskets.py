"""Market-basket mining: parsing, frequent itemsets, rules and basket completion.

Itemsets and rules come from Spark ML's FP-Growth, a distributed parallel
FP-growth whose conditional trees are built per item group on the
executors.  Basket completion is done here rather than by the model's own
``transform``, which broadcasts every rule without bound.  Up to 2,000 rules
are shipped in the plan and checked per basket in place.  More rules are
joined to the baskets' items: the baskets are hash-partitioned by id once,
the rules' antecedent items are broadcast while their count is under a
checked bound (and shuffle-joined beyond it), and the per-basket counting,
collecting and joining back all reuse that one partitioning.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules checked inline, per basket, at most.  Each costs a lambda call per basket, which is
# less than the rows, one per basket and rule with an item in common, that a join sorts and spills.
MAX_INLINE_RULES = 2_000

# Antecedent items broadcast to every task, at most.
MAX_BROADCAST_RULE_ITEMS = 2_000_000


def parse_items(line: F.Column) -> F.Column:
    """Items of a space-separated line: empty pieces dropped, first occurrence kept.

    Items are exact text.  A null or empty line gives an empty array.
    """
    pieces = F.split(F.coalesce(line, F.lit("")), " ", -1)
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def parse_baskets(baskets: DataFrame, id_col: str = "basket_id", line_col: str = "items") -> DataFrame:
    """``basket_id, items array<string>`` for every basket row."""
    return baskets.select(F.col(id_col).alias("basket_id"), parse_items(F.col(line_col)).alias("items"))


def fit_fpgrowth(parsed: DataFrame, min_support: float, min_confidence: float) -> FPGrowthModel:
    """FP-Growth over ``items``; every row counts towards the basket total N.

    Rows are never null here (empty baskets are empty arrays), so N is the
    number of basket rows and the support threshold is ``ceil(min_support·N)``.
    """
    return FPGrowth(
        itemsCol="items", minSupport=min_support, minConfidence=min_confidence
    ).fit(parsed.select("items"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``items`` (sorted by code point) and ``freq`` of every frequent itemset."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets of ``items, freq`` that no larger one with the same frequency contains.

    An itemset is never rarer than a larger one, so comparing it with those of one more
    item is enough.  Each itemset names its subsets of one item less, and they meet in
    one join.  Every frequency can be rebuilt: it is the greatest among the closed
    itemsets that contain the items.
    """
    without = F.transform("items", lambda _, i: F.concat(F.slice("items", F.lit(1), i), F.slice("items", i + 2, F.size("items"))))
    larger = itemsets.select(F.explode(without).alias("items"), "freq").groupBy("items").agg(F.max("freq").alias("_larger"))
    return itemsets.join(larger, "items", "left").where(
        F.col("_larger").isNull() | (F.col("_larger") < F.col("freq"))
    ).drop("_larger")


def association_rules(model: FPGrowthModel) -> DataFrame:
    """One-consequent rules: ``antecedent, consequent, confidence, lift, support``."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def complete_baskets(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """``basket_id, prediction``: consequents of matching rules the basket lacks.

    A rule matches when all of its antecedent items are in the basket.  The
    prediction is sorted by code point; empty baskets get an empty array.
    """
    slim = rules.select("antecedent", "consequent")
    n_rules = slim.count()
    if n_rules <= MAX_INLINE_RULES:
        return _complete_inline(parsed, slim.collect())
    return _complete_by_join(parsed, slim)


def _complete_inline(parsed: DataFrame, rule_rows: list) -> DataFrame:
    items = F.col("items")
    literal = F.array(
        *[
            F.struct(
                F.array(*[F.lit(a) for a in r["antecedent"]]).alias("a"),
                F.lit(r["consequent"]).alias("c"),
            )
            for r in rule_rows
        ]
    )
    if not rule_rows:
        literal = F.array().cast("array<struct<a:array<string>,c:string>>")
    matching = F.filter(literal, lambda r: F.forall(r["a"], lambda x: F.array_contains(items, x)))
    implied = F.array_distinct(F.transform(matching, lambda r: r["c"]))
    return parsed.select("basket_id", F.array_sort(F.array_except(implied, items)).alias("prediction"))


def _complete_by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    numbered = rules.withColumn("rule_id", F.monotonically_increasing_id()).withColumn(
        "n_ante", F.size("antecedent")
    ).checkpoint()
    rule_items = numbered.select("rule_id", "n_ante", "consequent", F.explode("antecedent").alias("item"))
    if rule_items.count() <= MAX_BROADCAST_RULE_ITEMS:
        rule_items = F.broadcast(rule_items)
    by_basket = parsed.repartition("basket_id")
    basket_items = by_basket.select("basket_id", F.explode("items").alias("item"))
    implied = (
        basket_items.join(rule_items, "item")
        .groupBy("basket_id", "rule_id", "n_ante", "consequent")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == F.col("n_ante"))
        .groupBy("basket_id")
        .agg(F.collect_set("consequent").alias("implied"))
    )
    return by_basket.join(implied, "basket_id", "left").select(
        "basket_id",
        F.array_sort(
            F.array_except(F.coalesce("implied", F.array().cast("array<string>")), F.col("items"))
        ).alias("prediction"),
    )


def pairs_in_basket(items: F.Column) -> F.Column:
    """All unordered pairs of distinct items of one basket, each as (smaller, larger)."""
    ordered = F.array_sort(items)
    n = F.size(ordered)
    return F.flatten(
        F.transform(
            ordered,
            lambda x, i: F.transform(
                F.slice(ordered, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("item_a"), y.alias("item_b")),
            ),
        )
    )
