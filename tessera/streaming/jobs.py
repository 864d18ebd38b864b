"""Streaming jobs over rating, article and basket streams.

Each job takes a streaming DataFrame (any source: files, Kafka, …), a table
path and a checkpoint path, runs the query until the input available at start
is processed (an ``availableNow`` trigger, so scheduled reruns pick up where
the last one stopped) and returns the table as a batch DataFrame.  Stream progress and operator state live
in the checkpoint, so a stopped job resumes where it stopped; sinks are
:class:`BatchTable` folders, so a replayed micro-batch has no extra effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.dates import utc_date
from tessera.functions.text import strip_tags
from tessera.operators.articles import latest_crawls, upsert_predictions
from tessera.operators.baskets import parse_items
from tessera.operators.bayes import NaiveBayesText
from tessera.operators.segment import Segmenter
from tessera.storage import new_dir
from tessera.streaming.sinks import BatchTable

EVENT_KEY = ["user_id", "item_id", "rated_at"]
CRAWL_KEY = ["newsid", "crawled_at"]


def _run(stream_writer, available_now: bool = True, timeout_s: float | None = None) -> None:
    writer = stream_writer.trigger(availableNow=True) if available_now else stream_writer
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _first_arrivals(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    shape,
    table_path: str,
    checkpoint: str,
    day_of: str,
) -> None:
    """Append, once per key, the earliest-ingested row of each key ever seen.

    Within a micro-batch the copies of a key collapse to the smallest
    ``ingested_at``; keys already in the table (from earlier batches) are
    dropped by an anti-join, so copies arriving days apart are all caught.
    The table is partitioned by the UTC day of the ``day_of`` key column, and
    each batch reads back only the days its own keys fall in.
    """
    table = BatchTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = shape(batch).withColumn("_day", utc_date(day_of))
        earlier = table.read(before=batch_id, schema=firsts.schema)
        if earlier is not None:
            days = [r["_day"] for r in batch.select(utc_date(day_of).alias("_day")).distinct().collect()]
            seen = earlier.where(F.col("_day").isin(days)).select(*keys)
            firsts = firsts.join(seen, keys, "left_anti")
        # Without this every task writes a file for every day, and each later batch opens them all.
        firsts = firsts.hint("rebalance", "_day")
        table.write(firsts, batch_id, partition_by="_day")

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def dedupe_ratings(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """One row per rating event (user, film, rated_at), appended once: its first-arrived copy.

    Within a micro-batch the earliest copy counts.  Events already in the table are
    dropped; only the days that a batch's events fall in are read for that.
    """

    def shape(batch: DataFrame) -> DataFrame:
        first = F.min(F.struct("ingested_at", "rating")).alias("m")
        return batch.groupBy(*EVENT_KEY).agg(first).select(
            "user_id", "item_id", F.col("m.rating").alias("rating"), "rated_at", F.col("m.ingested_at").alias("ingested_at")
        )

    _first_arrivals(spark, stream, EVENT_KEY, shape, table_path, checkpoint, "rated_at")
    return BatchTable(spark, table_path).read().drop("batch", "_day")


def clean_articles(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """One row per crawl (newsid, crawled_at), first-arrived copy, tags stripped."""

    def shape(batch: DataFrame) -> DataFrame:
        first = F.min(F.struct("ingested_at", "site", "text")).alias("m")
        return batch.groupBy(*CRAWL_KEY).agg(first).select(
            "newsid",
            F.col("m.site").alias("site"),
            "crawled_at",
            F.col("m.ingested_at").alias("ingested_at"),
            strip_tags(F.col("m.text")).alias("clean_text"),
        )

    _first_arrivals(spark, stream, CRAWL_KEY, shape, table_path, checkpoint, "crawled_at")
    return BatchTable(spark, table_path).read().drop("batch", "_day")


def rating_window_counts(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    max_delay: str = "24 hours",
) -> DataFrame:
    """Ratings per film and tumbling UTC hour of ``rated_at``.

    Rows ingested more than ``max_delay`` after ``rated_at`` are left out.  Each
    micro-batch appends its own partial counts, and a window's count is their sum.
    So the result depends neither on how batches are cut nor on future-dated
    ratings, and no state is kept between batches.

    A window is final once a row arrives that was ingested ``max_delay`` or more after
    its end, as rows arrive in ``ingested_at`` order.  It is then appended, once, to the
    table that :func:`final_rating_windows` reads.
    """
    delay = F.expr(f"INTERVAL {max_delay}")
    counts, arrivals, final = (BatchTable(spark, f"{table_path}/{name}") for name in ("counts", "arrivals", "final"))
    counts_schema = StructType.fromDDL("item_id long, window_start timestamp, n_ratings long, sum_rating double")
    arrivals_schema = StructType.fromDDL("newest timestamp")

    def count(batch: DataFrame, batch_id: int) -> None:
        timely = batch.where(F.col("ingested_at") <= F.col("rated_at") + delay)
        windows = timely.groupBy("item_id", F.window("rated_at", "1 hour").alias("w"))
        found = windows.agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        counts.write(found.select("item_id", F.col("w.start").alias("window_start"), "n_ratings", "sum_rating"), batch_id)
        arrivals.write(batch.agg(F.max("ingested_at").alias("newest")), batch_id)
        until = arrivals.read(before=batch_id + 1, schema=arrivals_schema).agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("newest"))).alias("before"), F.max("newest").alias("now")
        )
        closed = F.col("window_start") + F.expr("INTERVAL 1 hour") + delay
        due = counts.read(before=batch_id + 1, schema=counts_schema).join(F.broadcast(until), (closed <= F.col("now")))
        final.write(_summed(due.where(F.col("before").isNull() | (closed > F.col("before")))), batch_id)

    _run(stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint))
    return _summed(counts.read(schema=counts_schema))


def _summed(counts: DataFrame) -> DataFrame:
    """Whole counts per film and window from partial ones."""
    return counts.groupBy("item_id", "window_start").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating")
    )


def final_rating_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """The windows that :func:`rating_window_counts` has closed so far."""
    return BatchTable(spark, f"{table_path}/final").read().drop("batch")


def frequent_pairs(
    spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str, min_count: int = 10
) -> DataFrame:
    """Item pairs bought together in at least ``min_count`` baskets: ``item_a, item_b, n_baskets``.

    Each micro-batch appends the counts of its own baskets, and a pair's count is their
    sum.  So no state is kept between batches, and a batch that is run again replaces its counts.
    """
    table = BatchTable(spark, table_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.select(F.array_sort(parse_items(F.col("items"))).alias("items")).select("items", F.posexplode("items").alias("i", "item_a"))
        pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b"))
        table.write(pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_baskets")), batch_id)

    _run(stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint))
    counts = table.read(schema=StructType.fromDDL("item_a string, item_b string, n_baskets long"))
    return counts.groupBy("item_a", "item_b").agg(F.sum("n_baskets").alias("n_baskets")).where(F.col("n_baskets") >= min_count)


def score_articles(
    spark: SparkSession,
    stream: DataFrame,
    model: NaiveBayesText,
    lexicon: DataFrame,
    table_path: str,
    checkpoint: str,
) -> DataFrame:
    """Keep one prediction per article, from its latest crawl, as crawls stream in.

    Each micro-batch scores the latest crawl it holds of each article and upserts the
    predictions into a table keyed by ``newsid``, where the later crawl stays.  No
    state is kept between batches.
    """
    segmenter = Segmenter(lexicon)
    schema = "newsid string, prediction string, crawled_at timestamp"

    def score(batch: DataFrame, batch_id: int) -> None:
        latest = latest_crawls(batch, ["newsid", "text", "crawled_at"])
        docs = segmenter.add_words(latest, "text", "tokens")
        staged = new_dir(spark, "stream-predictions")
        model.predict(docs, ["newsid", "crawled_at"]).write.parquet(staged)
        upsert_predictions(spark, table_path, spark.read.schema(schema).parquet(staged))

    _run(stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint))
    return spark.read.schema(schema).parquet(table_path).select("newsid", "crawled_at", "prediction")
