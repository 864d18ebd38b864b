"""Hashed term buckets.

A token's bucket is the signed 32-bit MurmurHash3 (x86) of its UTF-8 bytes
with seed 42, modulo the bucket count and made non-negative.  Spark ML's
``HashingTF`` computes exactly this inside the JVM, so both helpers delegate to
it rather than hashing in Python.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 500_000


def term_counts(
    df: DataFrame, tokens_col: str, keep: list[str], num_features: int = NUM_FEATURES, count_rows: bool = False
) -> DataFrame:
    """One row per kept key and bucket: ``bucket int``, ``tf double``.

    Different tokens that share a bucket add up.  A row whose token array is
    empty yields one row with null ``bucket`` and ``tf`` so that later
    per-document aggregations still see the document.  With ``count_rows`` every
    row has one more bucket, -1, so that a count by bucket also counts the rows.
    """
    hashed = HashingTF(
        inputCol=tokens_col, outputCol="_tf_vector", numFeatures=num_features
    ).transform(df.select(*keep, tokens_col))
    vector = F.unwrap_udt("_tf_vector")
    buckets, counts = vector.indices, vector.values
    if count_rows:
        buckets, counts = F.array_append(buckets, F.lit(-1)), F.array_append(counts, F.lit(1.0))
    pairs = F.arrays_zip(buckets.alias("bucket"), counts.alias("tf"))
    return hashed.select(*keep, F.explode_outer(pairs).alias("_pair")).select(
        *keep, F.col("_pair.bucket").alias("bucket"), F.col("_pair.tf").alias("tf")
    )


def token_buckets(
    df: DataFrame, token_col: str, num_features: int = NUM_FEATURES
) -> DataFrame:
    """``df`` with ``bucket int``, the hash bucket of its single token column."""
    one = df.withColumn("_one_token", F.array(F.col(token_col)))
    hashed = HashingTF(
        inputCol="_one_token", outputCol="_one_vector", numFeatures=num_features
    ).transform(one)
    return hashed.withColumn(
        "bucket", F.unwrap_udt("_one_vector").indices[0]
    ).drop("_one_token", "_one_vector")
