"""Basket-mining jobs over the ``baskets`` table.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowthModel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import baskets as B
from tessera.sources.tables import read_table
from tessera.storage import new_dir

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.15

# Thresholds of the strict mining job: items in at least half of all baskets.
STRICT_SUPPORT = 0.5
STRICT_CONFIDENCE = 0.6

_MODELS: dict[tuple[str, str, float, float], FPGrowthModel] = {}


def parsed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.parse_baskets(read_table(spark, data_dir, "baskets").select("basket_id", "items"))


def fitted(spark: SparkSession, data_dir: str, support: float, confidence: float) -> FPGrowthModel:
    """The FP-Growth model of ``data_dir`` at these thresholds, fitted once per session."""
    key = (spark.sparkContext.applicationId, data_dir, support, confidence)
    if key not in _MODELS:
        _MODELS[key] = B.fit_fpgrowth(parsed_baskets(spark, data_dir), support, confidence)
    return _MODELS[key]


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item arrays without empty or repeated items, one row per basket."""
    return parsed_baskets(spark, data_dir)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 2% of all baskets, of any size."""
    return B.frequent_itemsets(fitted(spark, data_dir, MIN_SUPPORT, MIN_CONFIDENCE))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent itemsets that no larger itemset explains."""
    return B.closed_itemsets(frequent_itemsets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent rules of the 2% itemsets with confidence at least 0.15."""
    return B.association_rules(fitted(spark, data_dir, MIN_SUPPORT, MIN_CONFIDENCE))


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket, the items the rules imply that it lacks."""
    rules = association_rules(spark, data_dir)
    return B.complete_baskets(parsed_baskets(spark, data_dir), rules)


def mine_basket_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mine at support 0.5 and confidence 0.6; write itemsets, rules and completions.

    Returns the rules.
    """
    model = fitted(spark, data_dir, STRICT_SUPPORT, STRICT_CONFIDENCE)
    target = out_dir or new_dir(spark, "basket-rules")
    itemsets = B.frequent_itemsets(model)
    rules = B.association_rules(model)
    itemsets.write.parquet(f"{target}/itemsets")
    rules.write.parquet(f"{target}/rules")
    saved_rules = spark.read.parquet(f"{target}/rules")
    B.complete_baskets(parsed_baskets(spark, data_dir), saved_rules).write.parquet(f"{target}/predictions")
    return saved_rules


# -- reference SQL (DuckDB, tables registered as views by name) -------------

PARSE_BASKETS_SQL = """
WITH s AS (
  SELECT basket_id, list_filter(string_split(coalesce(items, ''), ' '), lambda x: x <> '') AS l
  FROM baskets)
SELECT basket_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS items FROM s
"""


def _itemsets_sql(support: float) -> str:
    """Itemsets of at least ``ceil(support * N)`` baskets, by enumerating each
    basket's subsets of frequent items (fine for small reference data)."""
    threshold = f"(SELECT ceil(CAST({support} AS DOUBLE) * n) FROM n)"
    return f"""
WITH RECURSIVE
b AS ({PARSE_BASKETS_SQL}),
n AS (SELECT count(*) AS n FROM baskets),
bi AS (SELECT basket_id, unnest(items) AS item FROM b),
f1 AS (SELECT item FROM bi GROUP BY item HAVING count(*) >= {threshold}),
fb AS (SELECT bi.basket_id, bi.item FROM bi JOIN f1 USING (item)),
sets(basket_id, items, last) AS (
  SELECT basket_id, [item], item FROM fb
  UNION ALL
  SELECT s.basket_id, list_append(s.items, f.item), f.item
  FROM sets s JOIN fb f ON f.basket_id = s.basket_id AND f.item > s.last),
itemsets AS (SELECT items, count(*) AS freq FROM sets GROUP BY items HAVING count(*) >= {threshold})
"""


def _rules_sql(support: float, confidence: float) -> str:
    return _itemsets_sql(support) + f""",
rules AS (
  SELECT list_sort(list_filter(z.items, lambda x: x <> y.item)) AS antecedent, y.item AS consequent,
         z.freq / x.freq AS confidence,
         (z.freq / x.freq) / (s.freq / (SELECT n FROM n)) AS lift,
         z.freq / (SELECT n FROM n) AS support
  FROM itemsets z
  CROSS JOIN LATERAL (SELECT unnest(z.items) AS item) y
  JOIN itemsets x ON x.items = list_sort(list_filter(z.items, lambda t: t <> y.item))
  JOIN itemsets s ON s.items = [y.item]
  WHERE len(z.items) >= 2 AND z.freq / x.freq >= {confidence})
"""


FREQUENT_ITEMSETS_SQL = _itemsets_sql(MIN_SUPPORT) + "SELECT items, freq FROM itemsets"

ASSOCIATION_RULES_SQL = _rules_sql(MIN_SUPPORT, MIN_CONFIDENCE) + (
    "SELECT antecedent, consequent, confidence, lift, support FROM rules"
)

MINE_BASKET_RULES_SQL = _rules_sql(STRICT_SUPPORT, STRICT_CONFIDENCE) + (
    "SELECT antecedent, consequent, confidence, lift, support FROM rules"
)

BASKET_COMPLETION_SQL = _rules_sql(MIN_SUPPORT, MIN_CONFIDENCE) + """
SELECT b.basket_id,
       list_sort(list_filter(coalesce(list_distinct(list(r.consequent) FILTER (WHERE r.consequent IS NOT NULL)), []),
                             lambda c: NOT list_contains(b.items, c))) AS prediction
FROM b LEFT JOIN rules r ON list_has_all(b.items, r.antecedent)
GROUP BY b.basket_id, b.items
"""
