"""Crawled news articles: latest crawl per article, per-site counts, merging.

Rows equal in ``newsid`` and ``crawled_at`` are copies of one crawl.  The
latest crawl of an article is its row with the greatest ``crawled_at``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.operators.segment import is_han_word
from tessera.storage import new_dir, path_exists

ARTICLE_COLUMNS = ["newsid", "site", "url", "title", "text", "category", "crawled_at", "ingested_at"]


def latest_crawls(articles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``newsid``: its crawl with the greatest ``crawled_at``.

    Also ``versions``, the number of distinct ``crawled_at`` seen for it.
    """
    cols = [c for c in (columns or ARTICLE_COLUMNS) if c not in ("newsid", "crawled_at")]
    best = F.max(F.struct("crawled_at", *cols)).alias("_m")
    return articles.groupBy("newsid").agg(
        best, F.count_distinct("crawled_at").alias("versions")
    ).select("newsid", *[F.col(f"_m.{c}").alias(c) for c in ["crawled_at", *cols]], "versions")


def per_site_day(articles: DataFrame) -> DataFrame:
    """Per site and day of each article's latest crawl: articles, crawls, labeled."""
    latest = latest_crawls(articles, ["newsid", "site", "category", "crawled_at"])
    return latest.groupBy("site", utc_date("crawled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum("versions").alias("n_crawls"),
        F.count("category").alias("n_labeled"),
    )


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of crawl rows into a table keyed by ``newsid``.

    The table keeps, per article, the row with the greatest ``crawled_at``
    and the sorted distinct ``crawled_at`` values seen (``crawls``), so an
    older late row never wins and replaying a batch changes nothing.
    """
    incoming = batch.groupBy("newsid").agg(
        F.max(F.struct("crawled_at", *[c for c in ARTICLE_COLUMNS if c not in ("newsid", "crawled_at")])).alias("_m"),
        F.array_sort(F.collect_set("crawled_at")).alias("crawls"),
    )
    incoming = incoming.select(
        "newsid", *[F.col(f"_m.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "newsid"], "crawls"
    )
    if target is None:
        return incoming
    both = target.unionByName(incoming)
    return both.groupBy("newsid").agg(
        F.max(F.struct("crawled_at", *[c for c in ARTICLE_COLUMNS if c not in ("newsid", "crawled_at")])).alias("_m"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawls")))).alias("crawls"),
    ).select("newsid", *[F.col(f"_m.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "newsid"], "crawls")


def merge_buckets(
    spark: SparkSession,
    target_path: str,
    incoming: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
) -> None:
    """Bring ``incoming`` (one row per ``newsid``) into the keyed table at ``target_path``.

    The table is partitioned by ``bucket``, a hash of ``newsid``.  Only the buckets
    that ``incoming`` touches are read; ``merge`` turns their rows into the new ones,
    which are staged in the shared folder and overwrite just those partitions.
    """
    bucket = F.pmod(F.xxhash64("newsid"), F.lit(buckets)).cast("int")
    incoming = incoming.withColumn("bucket", bucket)
    staged_path = new_dir(spark, "article-merge")
    if path_exists(spark, target_path):
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        current = spark.read.schema(incoming.schema).parquet(target_path).where(F.col("bucket").isin(touched)).drop("bucket")
        merged = merge(current).withColumn("bucket", bucket)
    else:
        merged = incoming
    merged.write.partitionBy("bucket").parquet(staged_path)
    (
        spark.read.schema(merged.schema).parquet(staged_path)  # an empty batch leaves no files to infer from
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target_path)
    )


def merge_into_table(spark: SparkSession, target_path: str, batch: DataFrame, buckets: int = 64) -> None:
    """Merge a batch of crawl rows into the keyed table at ``target_path``.

    Replaying a batch leaves the table as it was.
    """
    merge_buckets(spark, target_path, merge_latest(None, batch), lambda current: merge_latest(current, batch), buckets)


def upsert_predictions(spark: SparkSession, target_path: str, predictions: DataFrame) -> None:
    """Upsert ``newsid, crawled_at, prediction`` rows, one per article, into a table keyed by ``newsid``.

    The row of the later crawl stays, so a late, older crawl never replaces a newer
    one and a batch may come again.
    """

    def newest(current: DataFrame) -> DataFrame:
        best = F.max(F.struct("crawled_at", "prediction")).alias("m")
        return current.unionByName(predictions).groupBy("newsid").agg(best).select("newsid", "m.*")

    merge_buckets(spark, target_path, predictions, newest)


def keywords(docs: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most telling words of each article: ``newsid, rank, word, tf, df, weight``.

    ``docs`` has ``newsid, words``, one row per article.  A word weighs its occurrences
    times ``ln((N + 1) / (df + 1))``, rounded to 6 decimals, where ``df`` of all ``N``
    articles use it.  Equal weights are ranked in the order of the words.  Single Han
    characters that the normalized ``lexicon`` lacks are scraps of unknown words and do
    not count.
    """
    n_docs = docs.count()
    counts = docs.select("newsid", F.explode("words").alias("word")).groupBy("newsid", "word").agg(F.count(F.lit(1)).alias("tf"))
    known = lexicon.select("word", F.lit(True).alias("known"))
    used = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).join(known, "word", "left")
    used = used.where(F.col("known") | (F.length("word") > 1) | ~is_han_word(F.col("word"))).drop("known")
    weight = F.round(F.col("tf") * F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1)), 6)
    order = Window.partitionBy("newsid").orderBy(F.desc("weight"), "word")
    ranked = counts.join(used, "word").withColumn("weight", weight).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("newsid", "rank", "word", "tf", "df", "weight")


def uncrawled(stubs: DataFrame, articles: DataFrame) -> DataFrame:
    """Announced articles that were never fetched: ``newsid, n_files, sites, first_published``.

    ``stubs`` has ``file_id, newsid, site, published``, the last as ISO-8601 text with an
    offset; other texts are passed over.
    """
    stamp = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"
    published = F.when(F.col("published").rlike(stamp), F.expr("try_cast(published AS timestamp)"))
    missing = stubs.where("newsid is not null").join(articles.select("newsid"), "newsid", "left_anti")
    return missing.groupBy("newsid").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.array_sort(F.collect_set("site")).alias("sites"),
        F.min(published).alias("first_published"),
    )


def history(articles: DataFrame, content: tuple[str, ...] = ("site", "url", "title", "text", "category")) -> DataFrame:
    """The versions of every article: runs of consecutive crawls with the same ``content``.

    Rows equal in ``newsid`` and ``crawled_at`` are copies and count once.  Null equals
    only null, and a return to earlier content is a new version.  Returns ``newsid,
    version``, the content, ``valid_from``, ``valid_to`` (null for the last version),
    ``n_crawls`` and ``changed``, the sorted names of the columns that differ from the
    version before.
    """
    crawls = articles.groupBy("newsid", "crawled_at").agg(F.min(F.struct(*content)).alias("now"))
    by_time = Window.partitionBy("newsid").orderBy("crawled_at")
    crawls = crawls.withColumn("before", F.lag("now").over(by_time))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(content)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = crawls.withColumn("changed", changed).withColumn("first", F.col("before").isNull() | (F.size("changed") > 0))
    numbered = starts.withColumn("version", F.count_if("first").over(by_time).cast("int"))
    versions = numbered.groupBy("newsid", "version").agg(
        F.min_by("now", "crawled_at").alias("now"), F.min("crawled_at").alias("valid_from"),
        F.count(F.lit(1)).alias("n_crawls"), F.min_by("changed", "crawled_at").alias("changed"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("newsid").orderBy("version"))
    return versions.withColumn("valid_to", until).select("newsid", "version", "now.*", "valid_from", "valid_to", "n_crawls", "changed")
