"""Explicit film ratings: deduplication, statistics, titles and co-occurrence.

Ratings arrive with repeats: re-ratings (same user and film, later
``rated_at``) and repeated deliveries (same user, film and ``rated_at``, later
``ingested_at``).  Most jobs start from :func:`latest_ratings`, one row per
user and film.  One film may hold a large share of all rows, so every
per-film aggregation here is a partially aggregated group-by and every join
on the film id is left to adaptive execution (broadcast when small, skew
splitting when not).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.storage import new_dir

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]

# Films and ratings of one group when films are compared, about, and the fewest ratings worth a group.
GROUP_FILMS = 65_536
GROUP_RATINGS = 8_000_000
LEAST_RATINGS = 20_000
# Raters of a film that travel in one row, about.
LIST_RATERS = 100_000
# Pairs of films counted at once, and common ratings looked at for them at once.
COUNTED_PAIRS = 4_000_000


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, rated_at``: the latest non-null rating per pair.

    Latest is the greatest ``rated_at``, then the greatest ``ingested_at``.
    Values are not range-checked.
    """
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("m")
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(best)
        .select("user_id", "item_id", F.col("m.rating").alias("rating"), F.col("m.rated_at").alias("rated_at"))
    )


def first_deliveries(ratings: DataFrame) -> DataFrame:
    """One row per rating event (user, film, rated_at): its earliest-ingested copy."""
    first = F.min(F.struct("ingested_at", "rating")).alias("m")
    return ratings.groupBy("user_id", "item_id", "rated_at").agg(first).select(
        "user_id",
        "item_id",
        F.col("m.rating").alias("rating"),
        "rated_at",
        F.col("m.ingested_at").alias("ingested_at"),
    )


def rating_problem() -> F.Column:
    """Why a rating is not a whole star from 1 to 5, or null when it is."""
    rating = F.col("rating")
    return (
        F.when(rating.isNull(), F.lit("null rating"))
        .when(~rating.isin(VALID_STARS), F.lit("rating not a whole star 1-5"))
    )


def daily_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: rows, distinct users and films, late rows."""
    late = F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 1 HOUR")
    return ratings.groupBy(utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(late).alias("n_late"),
    )


def title_lookup(films: DataFrame) -> DataFrame:
    """``item_id, title``: the smallest non-null title per film, null if none."""
    return films.groupBy("item_id").agg(F.min("title").alias("title"))


def with_titles(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """``rows`` plus ``title``; films without a title keep their rows with null."""
    return rows.join(titles.select("item_id", "title"), "item_id", "left")


def item_stats(latest: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated film: title, count, mean, min and max of its latest ratings."""
    stats = latest.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return with_titles(stats, titles).select(
        "item_id", "title", "n_ratings", "mean_rating", "min_rating", "max_rating"
    )


def user_stats(latest: DataFrame) -> DataFrame:
    """Per user: films rated, mean rating, first and last rating time, active days."""
    return latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.count_distinct(utc_date("rated_at")).alias("active_days"),
    )


def histogram(latest: DataFrame) -> DataFrame:
    """``rating, n, share`` per distinct rating value."""
    counts = latest.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # The per-value counts are few; the total is a window over them alone.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def top_rated(latest: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best films: rating descending, then film id ascending."""
    order = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id"))
    return (
        latest.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "item_id", "rating")
    )


def missing_titles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rated films without a title: rating rows and whether the catalog lists them."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    catalog = title_lookup(films).withColumn("in_catalog", F.lit(True))
    return (
        per_item.join(catalog, "item_id", "left")
        .where(F.col("title").isNull())
        .select("item_id", "n_ratings", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def age_band(age: F.Column) -> F.Column:
    """'0-9' … '120-129' for ages 0 to 120; 'invalid' otherwise; 'unknown' for null."""
    decade = F.floor(age / 10).cast("int") * 10
    label = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when((age >= 0) & (age <= 120), label)
        .otherwise(F.lit("invalid"))
    )


def rating_by_age_band(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean latest rating by the rater's age band.

    A user's age comes from their parsed profile line with the greatest
    ``line_id`` that has an age.
    """
    ages = (
        profiles.where(F.col("age").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("age", "line_id").alias("age"))
    )
    banded = latest.join(ages, "user_id", "left").withColumn("band", age_band(F.col("age")))
    return banded.groupBy("band").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per film (2% standard error)."""
    return ratings.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd=rsd).alias("approx_users")
    )


def approx_median(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate lower median of each film's latest ratings.

    ``percentile_approx`` keeps a mergeable quantile summary per film, so the
    film holding a tenth of all rows is summarised on the map side.  Its rank
    error is at most ``n / accuracy``; below ``accuracy`` rows it is exact.
    """
    return latest.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
    )


def popularity_top(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most rated films in one aggregation pass, ranked by count then id."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("item_id")).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is cheap.
    order = Window.orderBy(F.col("approx_count").desc(), F.col("item_id"))
    return top.withColumn("rank", F.row_number().over(order)).select("rank", "item_id", "approx_count")


def _common_raters(rated: DataFrame, min_users: int, chunk: int, value: str | None = None) -> DataFrame:
    """``item_a, item_b, n_users`` for films that ``min_users`` users rated, and the summed ``product`` of their ``value``.

    Films with fewer raters cannot be in such a pair and are dropped first.  The others
    are dealt into groups of about ``chunk`` films at most, and each pair of groups meets
    in one task, which returns only the pairs with enough common users.  So a rating
    travels once for every group, however many films its user rated.
    """
    spark = rated.sparkSession
    more = [value] if value else []
    raters = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("_raters")).where(F.col("_raters") >= min_users)
    part = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("_raters") / LIST_RATERS))
    lists = rated.where(F.col("user_id").isNotNull()).join(raters, "item_id").groupBy("item_id", part.alias("_part"))
    folder = new_dir(spark, "film-raters")
    lists.agg(F.collect_list("user_id").alias("users"), *[F.collect_list(name).alias("values") for name in more]).write.parquet(f"{folder}/lists")
    films = spark.read.parquet(f"{folder}/lists")
    n_films, n_ratings, low, high = films.agg(
        F.count_distinct("item_id"), F.sum(F.size("users")), F.min(F.array_min("users")), F.max(F.array_max("users"))
    ).first()
    # Enough groups for every core to have a pair of them, unless they would be tiny.
    spread = min(math.isqrt(4 * spark.sparkContext.defaultParallelism) + 1, (n_ratings or 0) // LEAST_RATINGS)
    groups = max(-(-n_films // chunk), -(-(n_ratings or 0) // GROUP_RATINGS), spread, 1)
    short = low is None or (low >= -(2**31) and high < 2**31)
    users = F.col("users").cast("array<int>") if short else F.col("users")
    group = F.pmod(F.hash("item_id"), F.lit(groups))
    columns = ["item_id", users.alias("users"), *(["values"] if value else [])]
    left = films.select(group.alias("a"), F.explode(F.sequence(group, F.lit(groups - 1))).alias("b"), *columns)
    right = films.select(F.explode(F.sequence(F.lit(0), group)).alias("a"), group.alias("b"), *columns)
    schema = "item_a long, item_b long, n_users long" + (", product double" if value else "")
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        lambda key, one, other: _common_in_groups(one, other, key[0] == key[1], min_users), schema
    )
    found.write.parquet(f"{folder}/pairs")
    return spark.read.parquet(f"{folder}/pairs")


def _flat_ratings(films: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """The distinct film ids, and for every rating the film's place among them, the user and the value."""
    ids, places = np.unique(films["item_id"].to_numpy(), return_inverse=True)
    sizes = pc.list_value_length(films["users"]).to_numpy()
    flat = lambda name: pc.list_flatten(films[name]).to_numpy()
    return ids, np.repeat(places, sizes), flat("users"), flat("values") if "values" in films.column_names else None


def _common_in_groups(one: pa.Table, other: pa.Table, same: bool, min_users: int) -> pa.Table:
    """Pairs of a film of ``one`` and a film of ``other`` with ``min_users`` common users.

    A table of counts for a few films of ``one`` and all films of ``other`` is filled at a
    time, from a bounded number of common ratings at a time.
    """
    ids, film, user, value = _flat_ratings(one)
    their_ids, their_film, their_user, their_value = _flat_ratings(other)
    order = np.argsort(their_user, kind="stable")
    their_film, their_user = their_film[order], their_user[order]
    # In order of film and user, so that sums do not depend on how the rows arrive.
    mine = np.lexsort((user, film))
    film, user = film[mine], user[mine]
    if value is not None:
        value, their_value = value[mine], their_value[order]
    first = np.searchsorted(their_user, user)
    common = np.searchsorted(their_user, user, side="right") - first
    until = np.cumsum(common)
    width = max(len(their_ids), 1)
    step = max(COUNTED_PAIRS // width, 1)
    found = [(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "f8"))]
    for top in range(0, len(ids), step):
        at, end = np.searchsorted(film, [top, top + step])
        cells = min(step, len(ids) - top) * width
        counts, sums = np.zeros(cells, "i8"), np.zeros(cells if value is not None else 0)
        while at < end:
            held = until[at] - common[at]
            to = min(max(int(np.searchsorted(until, held + COUNTED_PAIRS, side="right")), at + 1), end)
            n = common[at:to]
            theirs = np.repeat(first[at:to] - (until[at:to] - n - held), n) + np.arange(until[to - 1] - held)
            cell = np.repeat((film[at:to] - top) * width, n) + their_film[theirs]
            counts += np.bincount(cell, minlength=cells)
            if value is not None:
                sums += np.bincount(cell, np.repeat(value[at:to], n) * their_value[theirs], minlength=cells)
            at = to
        enough = np.flatnonzero(counts >= min_users)
        a, b = ids[top + enough // width], their_ids[enough % width]
        if same:
            enough, a, b = enough[a < b], a[a < b], b[a < b]
        found.append((np.minimum(a, b), np.maximum(a, b), counts[enough], sums[enough] if value is not None else np.empty(0)))
    names = ["item_a", "item_b", "n_users", *(["product"] if value is not None else [])]
    return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*found))})


def cooccurring_pairs(latest: DataFrame, min_users: int = 20, chunk: int = GROUP_FILMS) -> DataFrame:
    """Pairs of films rated by at least ``min_users`` common users: ``item_a, item_b, n_users``."""
    return _common_raters(latest.select("user_id", "item_id"), min_users, chunk)


def similar_films(latest: DataFrame, k: int = 10, min_users: int = 20, chunk: int = GROUP_FILMS) -> DataFrame:
    """Each film's ``k`` most alike films: ``item_id, rank, similar_id, similarity, n_users``.

    Ratings are centred on the mean of all the user's ratings.  Two films' similarity is
    the cosine of their centred ratings: products over common users, norms over all
    raters of each film.  It is rounded to six decimals and computed once per pair, so it
    is the same from either side.  Pairs with fewer than ``min_users`` common users, or
    that are not alike, do not count; ties go to the smaller film id.
    """
    means = latest.groupBy("user_id").agg(F.avg("rating").alias("_mean"))
    centred = latest.join(means, "user_id").select("user_id", "item_id", (F.col("rating") - F.col("_mean")).alias("value"))
    # Norms and pairs both read this table, so it is written once.
    spark = latest.sparkSession
    folder = new_dir(spark, "centred-ratings")
    centred.write.parquet(folder)
    centred = spark.read.parquet(folder)
    norms = centred.groupBy("item_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    summed = _common_raters(centred, min_users, chunk, "value").where(F.col("product") > 0)
    cosine = F.round(F.try_divide("product", F.col("norm_a") * F.col("norm_b")), 6)
    alike = (
        summed.join(norms.select(F.col("item_id").alias("item_a"), F.col("norm").alias("norm_a")), "item_a")
        .join(norms.select(F.col("item_id").alias("item_b"), F.col("norm").alias("norm_b")), "item_b")
        .withColumn("similarity", cosine)
        .where(F.col("similarity") > 0)
    )
    sides = F.array(F.struct(F.col("item_a").alias("of"), F.col("item_b").alias("to")), F.struct(F.col("item_b").alias("of"), F.col("item_a").alias("to")))
    both = alike.select(F.explode(sides).alias("s"), "similarity", "n_users").select(
        F.col("s.of").alias("item_id"), F.col("s.to").alias("similar_id"), "similarity", "n_users"
    )
    order = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "similar_id", "similarity", "n_users"
    )
