"""Labeled text corpus: parsing, splitting, tokens and TF-IDF rows.

A corpus line is ``<category>,<text>``.  The category is the part before the
first ASCII comma with surrounding white space removed; the text is
everything after it, unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import NUM_FEATURES, term_counts
from tessera.functions.text import non_empty, tokenize

SPLIT_SEED = 42


def parse_labeled_lines(
    lines: DataFrame, line_col: str = "line", id_col: str = "line_id", truncate: bool = False
) -> DataFrame:
    """One row per line: ``id, valid, category, text``.

    A line is malformed (``valid`` false, category and text null) when it
    has no ASCII comma or when its category or text is empty.  With
    ``truncate`` the text stops at its next comma, as older jobs did.
    """
    line = F.col(line_col)
    comma = F.instr(line, ",")
    category = F.regexp_replace(
        F.substr(line, F.lit(1), comma - 1), r"^\s+|\s+$", ""
    )
    text = F.substr(line, comma + 1, F.length(line))
    if truncate:
        text = F.substring_index(text, ",", 1)
    valid = (comma > 0) & (category != "") & (text != "")
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        F.col(id_col),
        valid.alias("valid"),
        F.when(valid, category).alias("category"),
        F.when(valid, text).alias("text"),
    )


def malformed_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Quarantine: ``id, line, reason`` for every line that does not parse."""
    line = F.col(line_col)
    comma = F.instr(line, ",")
    category = F.regexp_replace(F.substr(line, F.lit(1), comma - 1), r"^\s+|\s+$", "")
    text = F.substr(line, comma + 1, F.length(line))
    reason = (
        F.when(line.isNull(), "null line")
        .when(comma == 0, "no comma")
        .when(category == "", "empty category")
        .when(text == "", "empty text")
    )
    return lines.select(F.col(id_col), line.alias("line"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """``line_id, category, text`` of the lines that parse."""
    return parse_labeled_lines(lines).where("valid").drop("valid")


def hash_number(id_col: str | Column, seed: int = SPLIT_SEED) -> Column:
    """A seeded whole number from an id: the first 8 hex digits of the MD5 of ``'<seed>:<id>'``."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column.cast("string")))
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def split_label(id_col: str | Column, seed: int = SPLIT_SEED, test_from: int = 90) -> Column:
    """'test' or 'train' from a seeded hash of an id.

    'test' when :func:`hash_number` modulo 100 is at least ``test_from``.
    The split depends only on the id and the seed, never on partitioning.
    """
    return F.when(hash_number(id_col, seed) % 100 >= test_from, F.lit("test")).otherwise(F.lit("train"))


def with_split(df: DataFrame, id_col: str = "line_id", seed: int = SPLIT_SEED, test_from: int = 90) -> DataFrame:
    return df.withColumn("split", split_label(id_col, seed, test_from))


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``: lower-cased pieces between single white-space characters."""
    return df.withColumn("tokens", tokenize(text_col))


def token_rows(docs: DataFrame, id_col: str = "line_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per token: ``id, pos, token`` (0-based position)."""
    return docs.select(F.col(id_col), F.posexplode(tokens_col).alias("pos", "token"))


def category_token_rows(docs: DataFrame) -> DataFrame:
    """``category, token`` per non-empty token occurrence."""
    return docs.select("category", F.explode(non_empty("tokens")).alias("token"))


def bucket_counts(docs: DataFrame, keep: list[str], num_features: int = NUM_FEATURES) -> DataFrame:
    """``keep…, bucket, tf`` for the ``tokens`` column; see :func:`term_counts`."""
    return term_counts(docs, "tokens", keep, num_features)
