"""Rating and profile jobs over ``ratings``, ``films`` and ``profiles_json``.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, StructField, StructType

from tessera.functions.dates import utc_date
from tessera.operators import ratings as R
from tessera.sources.json import PROFILE_SCHEMA, inferred_schema, json_fields, parse_json_lines
from tessera.sources.tables import read_table
from tessera.storage import new_dir, path_exists

DEFAULT_USER = 7


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(
        "user_id", "item_id", "rating", "rated_at", "ingested_at"
    )


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films").select("item_id", "title")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_ratings(raw_ratings(spark, data_dir))


def dedupe_ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest non-null rating per user and film."""
    return latest(spark, data_dir)


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating rows, users, films and late rows per UTC day."""
    return R.daily_volume(raw_ratings(spark, data_dir))


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per film id: the smallest non-null title."""
    return R.title_lookup(films(spark, data_dir))


def join_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its film's title (null when there is none)."""
    rows = raw_ratings(spark, data_dir).drop("ingested_at")
    return R.with_titles(rows, R.title_lookup(films(spark, data_dir))).select(
        "user_id", "item_id", "rating", "rated_at", "title"
    )


def ratings_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated films that have no title, with their rating rows."""
    return R.missing_titles(raw_ratings(spark, data_dir), read_table(spark, data_dir, "films"))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: title and the count, mean and range of its latest ratings."""
    return R.item_stats(latest(spark, data_dir), R.title_lookup(films(spark, data_dir)))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: films rated, mean rating, activity span and active days."""
    return R.user_stats(latest(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ratings counted per rating value, with their share."""
    return R.histogram(latest(spark, data_dir))


def top_rated_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` highest latest ratings."""
    return R.top_rated(latest(spark, data_dir), k)


def monthly_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and UTC month of rating: count and mean of its latest ratings."""
    rows = latest(spark, data_dir).withColumn("month", F.trunc(utc_date("rated_at"), "month"))
    return rows.groupBy("item_id", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def ratings_for_user(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """Every stored rating row of one user; the filter reaches the Parquet scan."""
    return raw_ratings(spark, data_dir).where(F.col("user_id") == F.lit(user_id))


def item_cooccurrence_pairs(spark: SparkSession, data_dir: str, min_users: int = 20) -> DataFrame:
    """Film pairs rated by at least ``min_users`` common users."""
    return R.cooccurring_pairs(latest(spark, data_dir), min_users)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film, the ten films most alike in how the same users rated them."""
    return R.similar_films(latest(spark, data_dir))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per film over all rating rows."""
    return R.approx_distinct_raters(raw_ratings(spark, data_dir))


def approx_rating_median_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate lower median of each film's latest ratings."""
    return R.approx_median(latest(spark, data_dir))


def approx_item_popularity_topk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most rated films."""
    return R.popularity_top(raw_ratings(spark, data_dir), k)


def ingest(spark: SparkSession, ratings: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate and deduplicate raw ratings into a table partitioned by rating day.

    Copies of one event (same user, film and ``rated_at``) collapse to the
    earliest-ingested copy, in one partially aggregated pass; later copies are
    dropped.  An event whose counting copy is not a whole star from 1 to 5 goes
    to the quarantine with its reason and the number of copies in this delivery.
    A delivery is merged with what the table and the quarantine already hold of its
    days before those partitions are overwritten.  So the table depends only on all
    rows ever delivered, not on how they were cut into deliveries or in which order
    those came.
    """
    columns = ["user_id", "item_id", "rating", "rated_at", "ingested_at"]
    ratings = ratings.select(*columns)
    schema = StructType([*ratings.schema.fields, StructField("rated_day", DateType())])
    days = ratings.select(utc_date("rated_at").alias("rated_day")).distinct()
    seen = ratings.withColumn("copies", F.lit(1))
    before = None
    if path_exists(spark, table_path):
        before = spark.read.schema(schema).parquet(table_path).join(days, "rated_day", "left_semi")
        seen = seen.unionByName(before.select(*columns, F.lit(0).alias("copies")))
    if path_exists(spark, quarantine_path):
        # The run folders make a partition column that is not needed here.
        aside = spark.read.schema(StructType([*ratings.schema.fields])).parquet(quarantine_path)
        aside = aside.withColumn("rated_day", utc_date("rated_at")).join(days, "rated_day", "left_semi")
        seen = seen.unionByName(aside.select(*columns, F.lit(0).alias("copies")))
    first = F.min(F.struct("ingested_at", "rating")).alias("m")
    events = (
        seen.groupBy("user_id", "item_id", "rated_at")
        .agg(first, F.sum("copies").alias("copies"))
        .select(
            "user_id", "item_id", F.col("m.rating").alias("rating"), "rated_at",
            F.col("m.ingested_at").alias("ingested_at"), "copies",
        )
        .withColumn("reason", R.rating_problem())
    )
    staged = new_dir(spark, "ratings-events")
    events.write.parquet(staged)
    events = spark.read.parquet(staged)
    clean = events.where(F.col("reason").isNull()).drop("reason", "copies").withColumn(
        "rated_day", utc_date("rated_at")
    )
    # Days whose every event turned out invalid; the partition overwrite below leaves them alone.
    emptied = [] if before is None else [
        r["rated_day"] for r in before.select("rated_day").distinct().join(clean, "rated_day", "left_anti").collect()
    ]
    # Range-partitioning on the rating time gives each task a contiguous span
    # of days, so it writes one file into each of a few day folders instead
    # of one file into every day; a day too large for one task is split.
    (
        clean.repartitionByRange("rated_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("rated_day")
        .parquet(table_path)
    )
    for day in emptied:
        spark.createDataFrame([], ratings.schema).write.mode("overwrite").parquet(f"{table_path}/rated_day={day}")
    # Each run sets its invalid events aside in a folder of its own.
    events.where(F.col("reason").isNotNull() & (F.col("copies") > 0)).write.parquet(
        f"{quarantine_path}/run={uuid.uuid4().hex[:12]}"
    )
    return spark.read.schema(schema).parquet(table_path)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating events written to a day-partitioned table, read back."""
    base = new_dir(spark, "ratings-ingest")
    return ingest(spark, raw_ratings(spark, data_dir), f"{base}/ratings", f"{base}/quarantine")


def rating_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first rating: users, and how many of them rate in each month since.

    Counts every stored row with a rating.  Months run to the last one with any
    rating, also where nobody of a cohort was active.
    """
    month = F.trunc(utc_date("rated_at"), "month")
    active = raw_ratings(spark, data_dir).where("rating is not null").select("user_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active"))
    last = counts.agg(F.max("month").alias("last"))
    cohorts = counts.where("month = cohort_month").select("cohort_month", F.col("n_active").alias("n_users"))
    months = F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month")
    grid = cohorts.join(F.broadcast(last)).select("cohort_month", "n_users", months)
    active_users = F.coalesce("n_active", F.lit(0))
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "n_users",
        active_users.alias("n_active"),
        (active_users / F.col("n_users")).alias("retention"),
    )


# -- user profiles (JSON Lines) ---------------------------------------------

def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles_json").select("line_id", "body")


def parsed_profiles(spark: SparkSession, data_dir: str, schema: StructType = PROFILE_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """``(parsed, corrupt)`` profile lines of ``profiles_json``, flat and in the columns' declared types.

    A field that ``schema`` lacks is null.
    """
    parsed, corrupt = parse_json_lines(profile_lines(spark, data_dir), "body", schema, ["line_id"])
    wanted = {f.name: f.dataType for f in PROFILE_SCHEMA.fields}
    address = wanted.pop("address")
    parts = {f.name: f.dataType for f in address.fields}

    def column(name: str, to: DataType, at: DataType, parent: str = "") -> F.Column:
        held = isinstance(at, StructType) and name in at.names
        return (F.col(parent + name).try_cast(to) if held else F.lit(None).cast(to)).alias(name)

    inner = schema["address"].dataType if "address" in schema.names else None
    flat = parsed.select(
        "line_id",
        *[column(name, to, schema) for name, to in wanted.items()],
        *[column(name, to, inner, "address.") for name, to in parts.items()],
    )
    return flat, corrupt


def infer_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the profile lines, with its type and how often it occurs and is null."""
    return json_fields(profile_lines(spark, data_dir), "body")


def read_profiles_json(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every parsed profile line, read with the schema that the lines themselves show.

    Corrupt lines go to a quarantine folder with their text.
    """
    schema = inferred_schema(infer_profile_schema(spark, data_dir), PROFILE_SCHEMA.names)
    # An array of mixed kinds has no type to cast from; the declared one reads its texts.
    fields = [PROFILE_SCHEMA[f.name] if isinstance(PROFILE_SCHEMA[f.name].dataType, ArrayType) else f for f in schema.fields]
    parsed, corrupt = parsed_profiles(spark, data_dir, StructType(fields))
    corrupt.write.parquet(quarantine_path or new_dir(spark, "profiles-quarantine"))
    return parsed


def profile_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed profile's age plus ten (null stays null)."""
    profiles = parsed_profiles(spark, data_dir)[0]
    return profiles.select("line_id", "name", (F.col("age") + 10).alias("age_plus_10"))


def profiles_older_than_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed profiles whose age is greater than ten."""
    profiles = parsed_profiles(spark, data_dir)[0]
    return profiles.where(F.col("age") > 10).select("line_id", "name", "age")


def rating_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest rating per age band of the rater."""
    return R.rating_by_age_band(latest(spark, data_dir), parsed_profiles(spark, data_dir)[0])


# -- reference SQL (DuckDB, tables registered as views by name) -------------

LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, ingested_at DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""

DAILY_RATING_VOLUME_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE ingested_at > rated_at + INTERVAL 1 HOUR) AS n_late
FROM ratings GROUP BY 1
"""

TITLE_LOOKUP_SQL = "SELECT item_id, min(title) AS title FROM films GROUP BY item_id"

JOIN_TITLES_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.rated_at, t.title
FROM ratings r LEFT JOIN ({TITLE_LOOKUP_SQL}) t USING (item_id)
"""

RATINGS_MISSING_TITLES_SQL = f"""
SELECT r.item_id, count(*) AS n_ratings,
       bool_or(c.item_id IS NOT NULL) AS in_catalog
FROM ratings r
LEFT JOIN ({TITLE_LOOKUP_SQL}) c USING (item_id)
WHERE c.title IS NULL
GROUP BY r.item_id
"""

ITEM_RATING_STATS_SQL = f"""
SELECT l.item_id, t.title, count(*) AS n_ratings, avg(l.rating) AS mean_rating,
       min(l.rating) AS min_rating, max(l.rating) AS max_rating
FROM ({LATEST_RATINGS_SQL}) l LEFT JOIN ({TITLE_LOOKUP_SQL}) t USING (item_id)
GROUP BY l.item_id, t.title
"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS n_films, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(DISTINCT CAST(timezone('UTC', rated_at) AS DATE)) AS active_days
FROM ({LATEST_RATINGS_SQL}) GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({LATEST_RATINGS_SQL}) GROUP BY rating
"""

TOP_RATED_PER_USER_SQL = f"""
SELECT user_id, rank, item_id, rating FROM (
  SELECT user_id, item_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank
  FROM ({LATEST_RATINGS_SQL}))
WHERE rank <= 10
"""

RATINGS_FOR_USER_SQL = "SELECT user_id, item_id, rating, rated_at, ingested_at FROM ratings WHERE user_id = 7"

ITEM_COOCCURRENCE_PAIRS_SQL = f"""
WITH l AS ({LATEST_RATINGS_SQL})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_users
FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

INGEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, ingested_at,
       CAST(timezone('UTC', rated_at) AS DATE) AS rated_day
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rated_at
                                   ORDER BY ingested_at) AS rn FROM ratings)
WHERE rn = 1 AND rating IN (1, 2, 3, 4, 5)
"""

PROFILES_SQL = r"""
SELECT line_id, j->>'user_id' AS user_id_text, j->>'name' AS name,
       TRY_CAST(j->>'age' AS BIGINT) AS age, j->>'city' AS city,
       j->>'signup' AS signup, j->'tags' AS tags,
       j->'address'->>'zip' AS zip, j->'address'->>'street' AS street
FROM (SELECT line_id, TRY_CAST(trim(body, E' \t\n\r') AS JSON) AS j FROM profiles_json)
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

PROFILE_AGE_PLUS_TEN_SQL = f"SELECT line_id, name, age + 10 AS age_plus_10 FROM ({PROFILES_SQL})"

PROFILES_OLDER_THAN_TEN_SQL = f"SELECT line_id, name, age FROM ({PROFILES_SQL}) WHERE age > 10"

RATING_BY_AGE_BAND_SQL = f"""
WITH ages AS (
  SELECT CAST(user_id_text AS BIGINT) AS user_id, arg_max(age, line_id) AS age
  FROM ({PROFILES_SQL}) WHERE age IS NOT NULL AND user_id_text IS NOT NULL GROUP BY 1),
banded AS (
  SELECT l.user_id, l.rating,
         CASE WHEN a.age IS NULL THEN 'unknown'
              WHEN a.age BETWEEN 0 AND 120
                THEN CAST(a.age // 10 * 10 AS VARCHAR) || '-' || CAST(a.age // 10 * 10 + 9 AS VARCHAR)
              ELSE 'invalid' END AS band
  FROM ({LATEST_RATINGS_SQL}) l LEFT JOIN ages a USING (user_id))
SELECT band, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM banded GROUP BY band
"""

READ_PROFILES_JSON_SQL = f"""
SELECT line_id, CAST(user_id_text AS BIGINT) AS user_id, name, age, city, signup,
       CAST(tags AS VARCHAR[]) AS tags, zip, street
FROM ({PROFILES_SQL})
"""

APPROX_ITEM_POPULARITY_TOPK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INTEGER) AS rank,
       item_id, count(*) AS approx_count
FROM ratings GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100
"""

APPROX_RATING_MEDIAN_PER_ITEM_SQL = f"""
SELECT item_id, count(*) AS n_ratings, quantile_disc(rating, 0.5) AS approx_median
FROM ({LATEST_RATINGS_SQL}) GROUP BY item_id
"""

ALS_FACTOR_COUNTS_SQL = f"""
SELECT 'user' AS side, count(DISTINCT user_id) AS n FROM ({LATEST_RATINGS_SQL})
UNION ALL
SELECT 'item' AS side, count(DISTINCT item_id) AS n FROM ({LATEST_RATINGS_SQL})
"""

MONTHLY_FILM_RATINGS_SQL = f"""
SELECT item_id, CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ({LATEST_RATINGS_SQL}) GROUP BY 1, 2
"""
