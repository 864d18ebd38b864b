"""Held-out evaluation of (category, prediction) rows.

Every metric is one global or per-class aggregation with partial aggregation
on the map side, so the rows are never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(rows: DataFrame, truth: str = "category", predicted: str = "prediction") -> DataFrame:
    """One row: ``n, correct, accuracy`` (null when there are no rows)."""
    hit = F.coalesce(F.col(truth) == F.col(predicted), F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(hit).alias("correct"),
    ).select("n", "correct", F.try_divide(F.col("correct"), F.col("n")).cast("double").alias("accuracy"))


def confusion_matrix(rows: DataFrame, truth: str = "category", predicted: str = "prediction") -> DataFrame:
    """``category, prediction, n`` for each pair that occurs."""
    return rows.groupBy(F.col(truth).alias("category"), F.col(predicted).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class_metrics(rows: DataFrame, truth: str = "category", predicted: str = "prediction") -> DataFrame:
    """``category, tp, fp, fn, precision, recall, f1`` for every class seen on either side."""
    pairs = rows.select(F.col(truth).alias("t"), F.col(predicted).alias("p"))
    # Each row votes for its true class and, when different, for its predicted class.
    votes = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("t").alias("category"), F.lit("truth").alias("side"), (F.col("t") == F.col("p")).alias("hit")),
                F.struct(F.col("p").alias("category"), F.lit("pred").alias("side"), (F.col("t") == F.col("p")).alias("hit")),
            )
        ).alias("v")
    ).select("v.*")
    counts = votes.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if((F.col("side") == "truth") & F.col("hit")).alias("tp"),
        F.count_if((F.col("side") == "pred") & ~F.col("hit")).alias("fp"),
        F.count_if((F.col("side") == "truth") & ~F.col("hit")).alias("fn"),
    )
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    with_pr = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")
    ).cast("double")
    return with_pr.withColumn("f1", f1)
