"""Delimited text inputs: tab-separated ratings, pipe-separated titles, corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.corpus import parse_labeled_lines

RATINGS_TSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, rating`` from headerless tab-separated lines.

    Only the first three fields are read; later fields are dropped by the CSV
    reader, and an empty field is null.
    """
    return (
        spark.read.option("sep", "\t")
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .schema(RATINGS_TSV_SCHEMA)
        .csv(path)
    )


def read_pipe_titles(spark: SparkSession, path: str) -> DataFrame:
    """``item_id, title`` from pipe-separated lines with no quoting or escaping.

    The title is the text between the first and second pipe, exactly as
    written (quotes, commas and padding kept); an empty field is null.
    """
    fields = F.split(F.col("value"), r"\|", -1)
    title = F.get(fields, 1)
    return spark.read.option("encoding", "UTF-8").text(path).select(
        F.get(fields, 0).cast("bigint").alias("item_id"),
        F.when(title == "", F.lit(None)).otherwise(title).alias("title"),
    )


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """``valid, category, text`` for each line of a labeled corpus text folder."""
    lines = spark.read.text(path).select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    return parse_labeled_lines(lines).drop("line_id")


def write_labeled_text(rows: DataFrame, path: str, label_col: str = "category", tokens_col: str = "tokens") -> None:
    """Write ``label,token token`` lines (no trailing space) as a text folder."""
    line = F.concat(F.col(label_col).cast("string"), F.lit(","), F.array_join(tokens_col, " "))
    rows.select(line.alias("value")).write.mode("errorifexists").text(path)
