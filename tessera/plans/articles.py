"""Crawled-article jobs over ``news_articles`` and the ``lexicon`` dictionary.

Cleaning (tag stripping, first-match extraction), segmentation, per-site
counts, merging crawls into a keyed table, building corpus lines from
labeled articles and scoring articles with the saved news classifier.
Functions named after a job take ``(spark, data_dir)`` and return a
DataFrame; ``score_articles``, ``select_site_sql``, ``clean_text_sql`` and
``upsert_in_batches`` take DataFrames so that other sources (a database, a
stream) can feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.dates import utc_date
from tessera.operators import articles as A
from tessera.operators import segment as S
from tessera.operators.bayes import NaiveBayesText, refit
from tessera.operators.best_path import add_best_words, new_words
from tessera.operators.corpus import parse_labeled_lines, with_split, with_tokens
from tessera.operators.related import related
from tessera.plans.classifier import prepared_corpus, trained
from tessera.sources.tables import read_table
from tessera.storage import new_dir

DEFAULT_SITE = "news.nanfeng-daily.test"


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def normalized_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_lexicon(read_table(spark, data_dir, "lexicon").select("word", "freq", "tag"))


# -- cleaning -----------------------------------------------------------------

def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored article text with its tags removed."""
    rows = news_articles(spark, data_dir)
    return rows.select("newsid", "crawled_at", T.strip_tags("text").alias("text"))


def first_tag_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first tag of every stored article text."""
    rows = news_articles(spark, data_dir)
    return rows.select("newsid", "crawled_at", T.first_tag("text").alias("first_tag"))


def first_han_alnum_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Han-alphanumeric-Han span of every stored article text."""
    rows = news_articles(spark, data_dir)
    return rows.select("newsid", "crawled_at", T.first_han_alnum_span("text").alias("span"))


def project_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article columns renamed for downstream use; only four columns are scanned."""
    return news_articles(spark, data_dir).select(
        F.col("newsid").alias("article_id"),
        F.col("site").alias("source"),
        F.col("title").alias("headline"),
        F.col("crawled_at").alias("fetched_at"),
    )


def select_site_sql(spark: SparkSession, articles: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Register ``articles`` as a view and select one site's rows with SQL."""
    articles.createOrReplaceTempView("news_articles")
    return spark.sql(
        "SELECT newsid, title, crawled_at FROM news_articles WHERE site = :site",
        args={"site": site},
    )


def sql_select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL projection of one site's rows over the article view."""
    return select_site_sql(spark, news_articles(spark, data_dir))


def clean_text_sql(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """Register ``articles`` as a view, select id and text with SQL, strip tags."""
    articles.createOrReplaceTempView("news_articles")
    selected = spark.sql("SELECT newsid, text FROM news_articles")
    return selected.select("newsid", T.strip_tags("text").alias("text"))


# -- segmentation -------------------------------------------------------------

def lexicon_normalize(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The cleaned dictionary, written as a table for the segmentation jobs."""
    target = out_path or new_dir(spark, "lexicon")
    normalized_lexicon(spark, data_dir).write.parquet(target)
    return spark.read.parquet(target)


def segment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary words of every stored article text."""
    seg = S.Segmenter(normalized_lexicon(spark, data_dir))
    rows = news_articles(spark, data_dir).select("newsid", "crawled_at", "text")
    return seg.add_words(rows, "text").select("newsid", "crawled_at", "words")


def latest_words(spark: SparkSession, data_dir: str, seg: S.Segmenter | None = None) -> DataFrame:
    """``newsid, site, words`` of each article's latest crawl."""
    seg = seg or S.Segmenter(normalized_lexicon(spark, data_dir))
    latest = A.latest_crawls(news_articles(spark, data_dir), ["newsid", "site", "text", "crawled_at"])
    return seg.add_words(latest, "text").select("newsid", "site", "words")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: articles, Han words and Han words the dictionary lacks."""
    lexicon = normalized_lexicon(spark, data_dir)
    seg = S.Segmenter(lexicon)
    docs = latest_words(spark, data_dir, seg)
    han = F.filter("words", lambda w: S.is_han_word(w))
    if seg.by_length is not None:
        per_article = docs.select("site", F.size(han).alias("_han"), seg.unknown_han_count("words").alias("_unknown"))
    else:
        # Dictionary too large to inline: look the words up with a join.
        known = lexicon.select(F.col("word").alias("_w")).withColumn("_known", F.lit(True))
        words = docs.select("newsid", "site", F.explode_outer(han).alias("_w")).join(known, "_w", "left")
        per_article = words.groupBy("newsid", "site").agg(
            F.count("_w").alias("_han"), F.count_if(F.col("_w").isNotNull() & F.col("_known").isNull()).alias("_unknown")
        )
    return per_article.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum("_han").cast("bigint").alias("n_han_words"),
        F.sum("_unknown").cast("bigint").alias("n_unknown"),
    ).withColumn("unknown_share", F.try_divide(F.col("n_unknown"), F.col("n_han_words")).cast("double"))


def segmented_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the latest texts: occurrences, articles, dictionary membership."""
    lexicon = normalized_lexicon(spark, data_dir).select("word").withColumn("in_lexicon", F.lit(True))
    words = latest_words(spark, data_dir).select("newsid", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("newsid").alias("n_articles")
    )
    # The dictionary is a fixed-size table; adaptive execution broadcasts it.
    return counts.join(lexicon, "word", "left").select(
        "word", "n", "n_articles", F.coalesce("in_lexicon", F.lit(False)).alias("in_lexicon")
    )


# -- article tables -----------------------------------------------------------

def articles_per_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, crawls and labeled articles per site and latest-crawl day."""
    return A.per_site_day(news_articles(spark, data_dir))


def upsert_in_batches(spark: SparkSession, articles: DataFrame, target_path: str, n_batches: int = 4) -> DataFrame:
    """Merge ``articles`` into the keyed table at ``target_path`` batch by batch.

    Batches are cut in ``ingested_at`` order at approximate quantiles; each is
    merged with :func:`tessera.operators.articles.merge_into_table`.
    """
    timed = articles.withColumn("_t", F.unix_micros("ingested_at"))
    bounds = timed.approxQuantile("_t", [i / n_batches for i in range(1, n_batches)], 0.001)
    edges = [None, *bounds, None]
    for i in range(n_batches):
        low, high = edges[i], edges[i + 1]
        batch = timed
        if low is not None:
            batch = batch.where(F.col("_t") > F.lit(int(low)))
        if high is not None:
            batch = batch.where(F.col("_t") <= F.lit(int(high)))
        A.merge_into_table(spark, target_path, batch.drop("_t"))
    return spark.read.parquet(target_path).drop("bucket")


def upsert_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed article table after merging all crawl rows in arrival batches."""
    table = upsert_in_batches(spark, news_articles(spark, data_dir), new_dir(spark, "articles-upsert"))
    return table.select(*A.ARTICLE_COLUMNS, F.size("crawls").cast("bigint").alias("versions"))


# -- classifier on articles ---------------------------------------------------

def score_articles(
    articles: DataFrame, model: NaiveBayesText, lexicon: DataFrame
) -> DataFrame:
    """``newsid, prediction`` for each article's latest crawl.

    The text (null as empty) loses its tags and is segmented against the
    normalized ``lexicon``; the words are scored like held-out corpus lines.
    """
    latest = A.latest_crawls(articles, ["newsid", "text", "crawled_at"])
    docs = S.Segmenter(lexicon).add_words(latest, "text", "tokens")
    return model.predict(docs, ["newsid"])


def score_raw_articles(articles: DataFrame, model: NaiveBayesText) -> DataFrame:
    """``newsid, prediction`` for each article's latest crawl, on its text as stored.

    Tags stay and Han text is not segmented: the text (null as empty) is split at white
    space like a corpus line.  An empty text has one empty token.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(text == "", F.array(F.lit(""))).otherwise(T.tokenize(text))
    latest = A.latest_crawls(articles, ["newsid", "text", "crawled_at"])
    return model.predict(latest.select("newsid", tokens.alias("tokens")), ["newsid"])


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most telling words of each article's latest text."""
    lexicon = normalized_lexicon(spark, data_dir)
    return A.keywords(latest_words(spark, data_dir, S.Segmenter(lexicon)), lexicon)


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten articles closest in subject to each article, by their most telling words."""
    return related(article_keywords(spark, data_dir))


def scored_articles_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored articles per site, latest-crawl day and predicted category."""
    model = NaiveBayesText.load(spark, trained(spark, data_dir).model_path)
    keys = ["newsid", "site", "category", "crawled_at"]
    latest = A.latest_crawls(news_articles(spark, data_dir), [*keys, "text"])
    docs = S.Segmenter(normalized_lexicon(spark, data_dir)).add_words(latest, "text", "tokens")
    joined = model.predict(docs, keys)
    return joined.groupBy("site", utc_date("crawled_at").alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("category").alias("n_labeled"),
        F.count_if(F.col("category") == F.col("prediction")).alias("n_agree"),
    )


def classifier_site_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted category among a site's articles of a week.

    An article counts once, in the week (from Monday, UTC) and site of its latest crawl.
    """
    week = F.trunc("day", "week").alias("week")
    counts = scored_articles_by_site_day(spark, data_dir).groupBy("site", week, "prediction")
    counts = counts.agg(F.sum("n_articles").alias("n_articles"))
    total = F.sum("n_articles").over(Window.partitionBy("site", "week"))
    return counts.withColumn("share", F.col("n_articles") / total)


def build_training_corpus(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Corpus lines ``category,word word`` from each labeled article's latest crawl."""
    seg = S.Segmenter(normalized_lexicon(spark, data_dir))
    latest = A.latest_crawls(news_articles(spark, data_dir), ["newsid", "text", "category", "crawled_at"])
    labeled = seg.add_words(latest.where(F.col("category").isNotNull()), "text")
    lines = labeled.select(
        "newsid",
        "category",
        F.concat(F.col("category"), F.lit(","), F.array_join("words", " ")).alias("line"),
    )
    target = out_path or new_dir(spark, "training-corpus")
    lines.write.parquet(f"{target}/rows")
    written = spark.read.parquet(f"{target}/rows")
    written.select("line").write.text(f"{target}/lines")
    return written


def segment_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest dictionary words of every stored article text."""
    rows = news_articles(spark, data_dir).select("newsid", "crawled_at", "text")
    return add_best_words(rows, "text", "words", normalized_lexicon(spark, data_dir)).drop("text")


def discover_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Han words that the latest article texts use and the dictionary lacks."""
    latest = A.latest_crawls(news_articles(spark, data_dir), ["newsid", "text", "crawled_at"])
    return new_words(latest, "text", normalized_lexicon(spark, data_dir))


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every article, with the time it was seen and what had changed."""
    return A.history(news_articles(spark, data_dir))


def refresh_news_classifier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Retrain the classifier with labeled crawled articles and compare it with the current model.

    The refreshed model goes to its own folder; the current one stays.  One row per
    model (``current``, ``refreshed``) and source of held-out lines (``corpus``, ``crawled``).
    """
    current = trained(spark, data_dir).model_path
    crawled = parse_labeled_lines(build_training_corpus(spark, data_dir), id_col="newsid").where("valid")
    crawled = with_tokens(with_split(crawled, "newsid")).select("category", "tokens", "split")
    written = new_dir(spark, "crawled-lines")
    crawled.write.parquet(written)
    crawled = spark.read.parquet(written)
    refreshed = refit(spark, current, crawled.where("split = 'train'"), path=path)
    held_out = prepared_corpus(spark, data_dir).select(F.lit("corpus").alias("source"), "category", "tokens", "split").unionByName(
        crawled.withColumn("source", F.lit("crawled"))
    ).where("split = 'test'").withColumn("line", F.monotonically_increasing_id())
    held_out.write.parquet(f"{written}-held-out")
    held_out = spark.read.parquet(f"{written}-held-out")
    sources = spark.createDataFrame([("corpus",), ("crawled",)], "source string")
    results = []
    for name, model in (("current", NaiveBayesText.load(spark, current)), ("refreshed", refreshed)):
        predicted = model.predict(held_out, ["line", "source", "category"]).groupBy("source").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("category") == F.col("prediction")).alias("correct")
        )
        results.append(sources.join(predicted, "source", "left").select(
            F.lit(name).alias("model"), "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("correct", F.lit(0)).alias("correct"),
            F.try_divide("correct", "n").alias("accuracy"),
        ))
    return results[0].unionByName(results[1])


# -- reference SQL (DuckDB, tables registered as views by name) -------------

STRIP_TAGS_SQL = r"""
SELECT newsid, crawled_at, regexp_replace(text, '<[^\n\r]*?>', '', 'g') AS text FROM news_articles
"""

FIRST_TAG_MATCH_SQL = r"""
SELECT newsid, crawled_at, NULLIF(regexp_extract(text, '<[^\n\r]*?>'), '') AS first_tag FROM news_articles
"""

FIRST_HAN_ALNUM_SPAN_SQL = r"""
SELECT newsid, crawled_at,
       NULLIF(regexp_extract(text, '\p{Han}+[A-Za-z0-9]+\p{Han}+'), '') AS span
FROM news_articles
"""

PROJECT_ARTICLE_FIELDS_SQL = """
SELECT newsid AS article_id, site AS source, title AS headline, crawled_at AS fetched_at FROM news_articles
"""

SQL_SELECT_ARTICLES_SQL = """
SELECT newsid, title, crawled_at FROM news_articles WHERE site = 'news.nanfeng-daily.test'
"""

LATEST_CRAWLS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY newsid ORDER BY crawled_at DESC) AS rn,
                      count(DISTINCT crawled_at) OVER (PARTITION BY newsid) AS versions
               FROM news_articles) WHERE rn = 1
"""

ARTICLES_PER_SITE_DAY_SQL = f"""
SELECT site, CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS n_articles,
       sum(versions) AS n_crawls, count(category) AS n_labeled
FROM ({LATEST_CRAWLS_SQL}) GROUP BY 1, 2
"""

LEXICON_NORMALIZE_SQL = r"""
SELECT word, freq, tag, n_entries FROM (
  SELECT lower(trim(word, E' \t')) AS word, freq, tag,
         max(freq) OVER w AS max_freq, count(*) OVER w AS n_entries,
         row_number() OVER (PARTITION BY lower(trim(word, E' \t'))
                            ORDER BY freq DESC NULLS LAST, tag ASC NULLS LAST) AS rn
  FROM lexicon WINDOW w AS (PARTITION BY lower(trim(word, E' \t'))))
WHERE rn = 1 AND word <> ''
"""

SEGMENT_CORPUS_SQL = r"""
WITH dict AS (
  SELECT '(' || string_agg(w, '|' ORDER BY length(w) DESC, w) || '|\p{Han})' AS alt
  FROM (SELECT DISTINCT lower(trim(word, E' \t')) AS w FROM lexicon)
  WHERE regexp_full_match(w, '\p{Han}+')),
docs AS (
  SELECT row_number() OVER () AS rid, newsid, crawled_at,
         regexp_extract_all(lower(regexp_replace(coalesce(text, ''), '<[^\n\r]*?>', '', 'g')),
                            '\p{Han}+|[a-z0-9]+') AS runs
  FROM news_articles),
runs AS (
  SELECT rid, unnest(runs) AS r, unnest(range(1, len(runs) + 1)) AS i FROM docs),
cut AS (
  SELECT rid, i, CASE WHEN regexp_full_match(r, '\p{Han}+') THEN regexp_extract_all(r, dict.alt)
                      ELSE [r] END AS w
  FROM runs, dict)
SELECT d.newsid, d.crawled_at,
       flatten(coalesce(list(c.w ORDER BY c.i) FILTER (WHERE c.i IS NOT NULL), [])) AS words
FROM docs d LEFT JOIN cut c USING (rid)
GROUP BY d.rid, d.newsid, d.crawled_at
"""

UPSERT_NEWS_ARTICLES_SQL = f"""
SELECT newsid, site, url, title, text, category, crawled_at, ingested_at, versions FROM ({LATEST_CRAWLS_SQL})
"""
