"""News classifier jobs over the labeled corpus (``corpus_lines``).

The flagship job, :func:`train_news_classifier`, parses the corpus, holds out
10% of the valid lines by a seeded hash of their id, fits hashed TF-IDF and
multinomial Naive Bayes on the rest, saves the model folder and predicts the
held-out lines.  The other functions expose each step of that job as a table
(tokens, bucket counts, IDF, term weights, scores) and the held-out metrics.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.hashing import NUM_FEATURES, term_counts, token_buckets
from tessera.functions.text import non_empty
from tessera.operators import bayes, corpus, evaluation
from tessera.sources.tables import read_table
from tessera.storage import new_dir

TOP_K = 20


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").select("line_id", "line")


def prepared_corpus(spark: SparkSession, data_dir: str, test_from: int = 90) -> DataFrame:
    """Valid lines with ``line_id, category, text, split, tokens``."""
    valid = corpus.valid_lines(corpus_lines(spark, data_dir))
    return corpus.with_tokens(corpus.with_split(valid, test_from=test_from))


# -- the trained model, shared by the jobs of one session --------------------

@dataclass
class ClassifierRun:
    """What one training run leaves behind."""

    model_path: str
    quarantine_path: str
    accuracy_path: str
    predictions: DataFrame


_RUNS: dict[tuple[str, str], ClassifierRun] = {}


def run_training(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    overwrite: bool = False,
) -> ClassifierRun:
    """Train on the 90% split, save the model folder, predict the held-out lines.

    Malformed corpus lines are written to a quarantine folder beside the model
    and take no part; the held-out accuracy is written there too.  An
    existing model folder is refused unless ``overwrite`` is set.
    """
    base = new_dir(spark, "news-classifier")
    folder = model_path or f"{base}/model"
    quarantine = f"{base}/quarantine"
    lines = corpus_lines(spark, data_dir)
    docs = prepared_corpus(spark, data_dir)
    saved = bayes.fit(docs.where(F.col("split") == "train"), ["line_id"], path=folder, overwrite=overwrite)
    corpus.malformed_lines(lines).write.parquet(quarantine)
    held_out = docs.where(F.col("split") == "test")
    saved.predict(held_out, ["line_id", "category"]).write.parquet(f"{base}/predictions")
    predictions = spark.read.parquet(f"{base}/predictions")
    accuracy_path = f"{base}/accuracy"
    evaluation.accuracy(predictions).write.json(accuracy_path)
    return ClassifierRun(
        model_path=folder, quarantine_path=quarantine, accuracy_path=accuracy_path, predictions=predictions
    )


def trained(spark: SparkSession, data_dir: str) -> ClassifierRun:
    """The training run for ``data_dir`` in this session, made once and reused."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _RUNS:
        _RUNS[key] = run_training(spark, data_dir)
    return _RUNS[key]


def trained_model(spark: SparkSession, data_dir: str) -> bayes.NaiveBayesText:
    return bayes.NaiveBayesText.load(spark, trained(spark, data_dir).model_path)


# -- corpus parsing and statistics ------------------------------------------

def scan_labeled_text(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every corpus line as ``line_id, valid, category, text``.

    Malformed lines are also written, with their raw text and the reason, to
    a quarantine folder.
    """
    lines = corpus_lines(spark, data_dir)
    corpus.malformed_lines(lines).write.parquet(quarantine_path or new_dir(spark, "corpus-quarantine"))
    return corpus.parse_labeled_lines(lines)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, split`` for every valid line: 90% train, 10% test."""
    valid = corpus.valid_lines(corpus_lines(spark, data_dir))
    return corpus.with_split(valid).select("line_id", "split")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, token`` for every token of every valid line."""
    return corpus.token_rows(prepared_corpus(spark, data_dir))


def preview_labeled_corpus(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` valid lines with the smallest ids, with their token lists."""
    docs = prepared_corpus(spark, data_dir)
    return docs.orderBy("line_id").limit(n).select(
        "line_id", "category", "text", F.col("tokens").alias("words")
    )


def corpus_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per category, distinct texts and share of all valid lines."""
    valid = corpus.valid_lines(corpus_lines(spark, data_dir))
    per_class = valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("text").alias("n_distinct_texts"),
    )
    total = F.sum("n_lines").over(Window.partitionBy())
    return per_class.withColumn("share", F.col("n_lines") / total)


def corpus_top_terms_per_class(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of each category."""
    counts = (
        corpus.category_token_rows(prepared_corpus(spark, data_dir))
        .groupBy("category", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("token"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", "rank", "token", "n")
    )


def approx_distinct_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid-line count and HyperLogLog++ distinct-token estimate per category."""
    docs = prepared_corpus(spark, data_dir)
    lines = docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"))
    terms = corpus.category_token_rows(docs).groupBy("category").agg(
        F.approx_count_distinct("token", rsd=0.02).alias("approx_terms")
    )
    return lines.join(terms, "category", "left").select(
        "category", "n_lines", F.coalesce("approx_terms", F.lit(0)).alias("approx_terms")
    )


# -- features ----------------------------------------------------------------

def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, bucket, tf`` for every valid line (500,000 buckets)."""
    docs = prepared_corpus(spark, data_dir)
    return term_counts(docs, "tokens", ["line_id"], NUM_FEATURES).where(F.col("bucket").isNotNull())


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets that two or more distinct corpus tokens share."""
    tokens = tokenize_corpus(spark, data_dir).select("token").distinct()
    bucketed = token_buckets(tokens, "token", NUM_FEATURES)
    return (
        bucketed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
    )


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, df, idf`` fitted on the training lines."""
    return trained_model(spark, data_dir).idf.select("bucket", "df", "idf")


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, bucket, weight`` for every valid line, with the training IDF."""
    model = trained_model(spark, data_dir)
    docs = prepared_corpus(spark, data_dir)
    tf_rows = term_counts(docs, "tokens", ["line_id"], model.num_features).where(
        F.col("bucket").isNotNull()
    )
    return model.tfidf(tf_rows).select("line_id", "bucket", "weight")


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid line: label index, number of buckets and summed TF-IDF weight."""
    model = trained_model(spark, data_dir)
    docs = prepared_corpus(spark, data_dir)
    tf_rows = term_counts(docs, "tokens", ["line_id", "category"], model.num_features)
    summary = model.tfidf(tf_rows).groupBy("line_id", "category").agg(
        F.count("bucket").cast("int").alias("n_buckets"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
    )
    labels = F.broadcast(model.classes.select("category", "label"))
    return summary.join(labels, "category", "left").select(
        "line_id", "category", "label", "n_buckets", "weight_sum"
    )


def tfidf_features_70_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft run: IDF fitted on a 70% split, feature summaries of its lines."""
    docs = prepared_corpus(spark, data_dir, test_from=70).where(F.col("split") == "train")
    n_train = docs.count()
    tf_rows = term_counts(docs, "tokens", ["line_id", "category"], NUM_FEATURES)
    idf = bayes.fit_idf(tf_rows, n_train)
    weighted = tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    return weighted.groupBy("line_id", "category").agg(
        F.count("bucket").cast("int").alias("n_buckets"),
        F.coalesce(F.sum(F.col("tf") * F.col("idf")), F.lit(0.0)).alias("weight_sum"),
    )


# -- Naive Bayes -------------------------------------------------------------

def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, bucket, log_theta`` for every class and seen bucket."""
    return trained_model(spark, data_dir).term_weights()


def nb_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training class: label, line count, total weight and log prior."""
    return trained_model(spark, data_dir).classes.select(
        "category", "label", "n_lines", "weight_total", "log_prior"
    )


def nb_predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score, probability and best flag of every held-out line per class."""
    model = trained_model(spark, data_dir)
    held_out = prepared_corpus(spark, data_dir).where(F.col("split") == "test")
    return model.score_rows(held_out, ["line_id"])


def nb_top_terms_per_class(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each class's ``k`` heaviest buckets with the training tokens in them."""
    model = trained_model(spark, data_dir)
    order = Window.partitionBy("category").orderBy(F.col("log_theta").desc(), F.col("bucket"))
    top = (
        model.term_weights()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    train = prepared_corpus(spark, data_dir).where(F.col("split") == "train")
    tokens = train.select(F.explode(non_empty("tokens")).alias("token")).distinct()
    bucketed = token_buckets(tokens, "token", model.num_features)
    wanted = bucketed.join(F.broadcast(top.select("bucket").distinct()), "bucket", "left_semi")
    per_bucket = wanted.groupBy("bucket").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return top.join(per_bucket, "bucket", "left").select(
        "category",
        "rank",
        "bucket",
        "log_theta",
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
    )


# -- the classifier job and its evaluation -----------------------------------

def classifier_confidence_by_class(spark: SparkSession, data_dir: str, low: float = 0.9) -> DataFrame:
    """Per true category of the held-out lines: how sure and how right the classifier is.

    ``n_lines``; ``n_correct``; ``mean_confidence``, the mean probability of
    the predicted class; ``n_unsure``, lines whose predicted class has a
    probability below ``low``.
    """
    model = trained_model(spark, data_dir)
    held_out = prepared_corpus(spark, data_dir).where(F.col("split") == "test").withColumnRenamed(
        "category", "truth"
    )
    best = model.score_rows(held_out, ["line_id", "truth"]).where("best")
    return best.groupBy(F.col("truth").alias("category")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("truth") == F.col("category")).alias("n_correct"),
        F.avg("probability").alias("mean_confidence"),
        F.count_if(F.col("probability") < low).alias("n_unsure"),
    )


def train_news_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, category, prediction`` for every held-out line."""
    return trained(spark, data_dir).predictions


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines, correct predictions and their share (null with no lines)."""
    return evaluation.accuracy(train_news_classifier(spark, data_dir))


def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines counted by true and predicted category."""
    return evaluation.confusion_matrix(train_news_classifier(spark, data_dir))


def classifier_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the held-out predictions per category."""
    return evaluation.per_class_metrics(train_news_classifier(spark, data_dir))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the classifier, load it in a new session, score the held-out lines.

    The loaded folder carries the bucket count, IDF and class list, so no
    setting is repeated here.
    """
    run = trained(spark, data_dir)
    other = spark.newSession()
    loaded = bayes.NaiveBayesText.load(other, run.model_path)
    held_out = prepared_corpus(other, data_dir).where(F.col("split") == "test")
    return loaded.predict(held_out, ["line_id"])


def tune_news_classifier(
    spark: SparkSession, data_dir: str, smoothings: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0), n_folds: int = 5
) -> DataFrame:
    """Held-out accuracy of every smoothing by cross-validation on the training lines.

    ``best`` marks the smoothing with the most correct lines, the smaller one on ties.
    """
    train = prepared_corpus(spark, data_dir).where(F.col("split") == "train")
    folded = train.withColumn("fold", corpus.hash_number("line_id") % n_folds)
    scored, categories = bayes.cross_scores(folded, ["line_id"], "fold", list(smoothings))
    names = F.array(*[F.lit(c) for c in categories]).cast("array<string>")
    right = lambda scores: F.coalesce(F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int")) == F.col("category"), F.lit(False))
    counts = scored.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(right(F.col("scores")[i])).alias(f"c{i}") for i in range(len(smoothings))])
    each = F.array(*[F.struct(F.lit(lam).alias("smoothing"), F.col(f"c{i}").alias("correct")) for i, lam in enumerate(smoothings)])
    # Most correct first, then the smaller smoothing.
    best = F.array_max(F.transform("each", lambda e: F.struct(e["correct"], -e["smoothing"])))
    rows = counts.select("n", each.alias("each")).select("n", best.alias("best"), F.explode("each").alias("e"))
    return rows.select(
        "e.smoothing", "n", "e.correct", F.try_divide("e.correct", "n").alias("accuracy"), (-F.col("best.col2") == F.col("e.smoothing")).alias("best")
    )


def audit_corpus_labels(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Corpus lines whose category is disputed by a classifier that never saw their text.

    ``margin`` tells by how much the predicted category outscores the line's own.
    """
    docs = prepared_corpus(spark, data_dir).withColumn("fold", corpus.hash_number("text") % n_folds)
    scored, categories = bayes.cross_scores(docs, ["line_id"], "fold", [bayes.SMOOTHING])
    names = F.array(*[F.lit(c) for c in categories]).cast("array<string>")
    scores = scored.select("line_id", "category", F.get("scores", F.lit(0)).alias("scores"))
    best = F.array_max("scores")
    own = F.get("scores", F.array_position(names, F.col("category")).cast("int") - 1)
    prediction = F.element_at(names, F.array_position("scores", best).cast("int"))
    return scores.where(best.isNotNull()).select("line_id", "category", prediction.alias("prediction"), (best - own).alias("margin")).where(
        F.col("prediction") != F.col("category")
    )


def sink_labeled_text(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write valid lines back as ``category,token token`` text; return what was written.

    Empty tokens are dropped, tokens are joined by single spaces, and a line
    without tokens writes its category and a comma.
    """
    docs = prepared_corpus(spark, data_dir)
    written = docs.select(
        "line_id",
        F.concat(F.col("category"), F.lit(","), F.array_join(non_empty("tokens"), " ")).alias("line"),
    )
    target = path or new_dir(spark, "labeled-text")
    written.select("line").write.mode("errorifexists").text(target)
    return written


# -- reference SQL (DuckDB, tables registered as views by name) -------------

PARSED_LINES_SQL = r"""
SELECT line_id, line, strpos(line, ',') AS c,
       regexp_replace(CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) END,
                      '^\s+|\s+$', '', 'g') AS cat,
       CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS txt
FROM corpus_lines
"""

SCAN_LABELED_TEXT_SQL = f"""
SELECT line_id, coalesce(c > 0 AND cat <> '' AND txt <> '', false) AS valid,
       CASE WHEN c > 0 AND cat <> '' AND txt <> '' THEN cat END AS category,
       CASE WHEN c > 0 AND cat <> '' AND txt <> '' THEN txt END AS text
FROM ({PARSED_LINES_SQL})
"""

VALID_LINES_SQL = f"SELECT line_id, category, text FROM ({SCAN_LABELED_TEXT_SQL}) WHERE valid"

SPLIT_TRAIN_TEST_SQL = f"""
SELECT line_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 >= 90
            THEN 'test' ELSE 'train' END AS split
FROM ({VALID_LINES_SQL})
"""

TOKENS_SQL = rf"""
SELECT line_id, category,
       CASE WHEN regexp_replace(lower(text), '\s+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(text), '\s+$', ''), '\s') END AS tokens
FROM ({VALID_LINES_SQL})
"""

TOKENIZE_CORPUS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(tokens))) AS INTEGER) AS pos, unnest(tokens) AS token
FROM ({TOKENS_SQL})
"""

CORPUS_CLASS_DISTRIBUTION_SQL = f"""
SELECT category, count(*) AS n_lines, count(DISTINCT text) AS n_distinct_texts,
       count(*) / sum(count(*)) OVER () AS share
FROM ({VALID_LINES_SQL}) GROUP BY category
"""

CORPUS_TOP_TERMS_PER_CLASS_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT category, token, count(*) AS n,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, token) AS rank
  FROM (SELECT category, unnest(tokens) AS token FROM ({TOKENS_SQL}))
  WHERE token <> '' GROUP BY category, token)
WHERE rank <= 20
"""

PREVIEW_LABELED_CORPUS_SQL = f"""
SELECT v.line_id, v.category, v.text, t.tokens AS words
FROM ({VALID_LINES_SQL}) v JOIN ({TOKENS_SQL}) t USING (line_id)
ORDER BY v.line_id LIMIT 2
"""

SINK_LABELED_TEXT_SQL = f"""
SELECT line_id, category || ',' || array_to_string(list_filter(tokens, lambda t: t <> ''), ' ') AS line
FROM ({TOKENS_SQL})
"""

# MurmurHash3 x86-32 of each distinct token's UTF-8 bytes, seed 42, as a
# 500,000-bucket index: 32-bit words read little-endian, the tail zero-padded.
TOKEN_BUCKETS_SQL = """
SELECT token, CAST((((CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END) % 500000) + 500000)
                   % 500000 AS INTEGER) AS bucket
FROM (
  SELECT token, xor(f3, f3 >> 16) AS h FROM (
    SELECT token, (xor(f2, f2 >> 13) * 3266489909) % 4294967296 AS f3 FROM (
      SELECT token, (xor(f1, f1 >> 16) * 2246822507) % 4294967296 AS f2 FROM (
        SELECT token, xor(xor(folded, ks[len(ks)]), n) AS f1 FROM (
          SELECT token, n, ks,
                 list_reduce(list_prepend(CAST(42 AS UBIGINT), ks[1:len(ks) - 1]),
                             lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5
                                           + 3864292196) % 4294967296) AS folded
          FROM (
            SELECT token, n,
                   list_transform(words, lambda w:
                     ((((((w * 3432918353) % 4294967296) << 15)
                        | (((w * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907)
                     % 4294967296) AS ks
            FROM (
              SELECT token, CAST(strlen(token) AS UBIGINT) AS n,
                     list_transform(range(CAST(strlen(token) // 4 + 1 AS BIGINT)), lambda i:
                       CAST(('0x' || substr(hx, i * 8 + 7, 2) || substr(hx, i * 8 + 5, 2)
                             || substr(hx, i * 8 + 3, 2) || substr(hx, i * 8 + 1, 2)) AS UBIGINT)) AS words
              FROM (SELECT token, hex(encode(token)) || '00000000' AS hx FROM tokens))))))))
"""

SPLIT_TOKENS_SQL = f"""
SELECT t.line_id, t.category, s.split, t.tokens
FROM ({TOKENS_SQL}) t JOIN ({SPLIT_TRAIN_TEST_SQL}) s USING (line_id)
"""

# Bucket counts, IDF, TF-IDF weights, class statistics and term weights of the
# corpus, as a chain of CTEs that the Naive Bayes statements below extend.
NB_CTES_SQL = f"""
WITH docs AS ({SPLIT_TOKENS_SQL}),
occ AS (SELECT line_id, category, split, unnest(tokens) AS token FROM docs),
tokens AS (SELECT DISTINCT token FROM occ),
buckets AS ({TOKEN_BUCKETS_SQL}),
tf AS (SELECT line_id, category, split, bucket, CAST(count(*) AS DOUBLE) AS tf
       FROM occ JOIN buckets USING (token) GROUP BY ALL),
ntrain AS (SELECT count(*) AS n FROM docs WHERE split = 'train'),
idf AS (SELECT bucket, count(*) AS df, ln((max(ntrain.n) + 1.0) / (count(*) + 1.0)) AS idf
        FROM tf, ntrain WHERE split = 'train' GROUP BY bucket),
w AS (SELECT tf.line_id, tf.category, tf.split, tf.bucket,
             tf.tf * coalesce(idf.idf, ln(ntrain.n + 1.0)) AS weight
      FROM tf LEFT JOIN idf USING (bucket), ntrain),
cls AS (SELECT category, count(*) AS n_lines FROM docs WHERE split = 'train' GROUP BY category),
s AS (SELECT tf.category, tf.bucket, sum(tf.tf) * max(idf.idf) AS s
      FROM tf JOIN idf USING (bucket) WHERE tf.split = 'train' GROUP BY tf.category, tf.bucket),
tot AS (SELECT c.category, c.n_lines, coalesce(sum(s.s), 0) AS tot
        FROM cls c LEFT JOIN s USING (category) GROUP BY ALL),
pri AS (SELECT category, n_lines, tot,
               CAST(row_number() OVER (ORDER BY category) - 1 AS DOUBLE) AS label,
               ln((n_lines + 1.0) / ((SELECT n FROM ntrain) + (SELECT count(*) FROM cls))) AS log_prior,
               ln(1.0 / (tot + 500000.0)) AS log_default
        FROM tot),
theta AS (SELECT p.category, i.bucket, ln((coalesce(s.s, 0) + 1.0) / (p.tot + 500000.0)) AS log_theta
          FROM pri p CROSS JOIN idf i LEFT JOIN s ON s.category = p.category AND s.bucket = i.bucket),
scores AS (
  SELECT d.line_id, p.category,
         p.log_prior + coalesce(sum(w.weight * coalesce(th.log_theta, p.log_default)), 0) AS score
  FROM (SELECT line_id FROM docs WHERE split = 'test') d CROSS JOIN pri p
  LEFT JOIN w ON w.line_id = d.line_id
  LEFT JOIN theta th ON th.category = p.category AND th.bucket = w.bucket
  GROUP BY d.line_id, p.category, p.log_prior),
shifted AS (SELECT *, exp(score - max(score) OVER (PARTITION BY line_id)) AS e FROM scores),
ranked AS (SELECT line_id, category, score,
                  row_number() OVER (PARTITION BY line_id ORDER BY score DESC, category) AS place,
                  e / sum(e) OVER (PARTITION BY line_id) AS probability
           FROM shifted),
predicted AS (SELECT d.line_id, d.category, r.category AS prediction
              FROM docs d JOIN ranked r ON r.line_id = d.line_id AND r.place = 1
              WHERE d.split = 'test')
"""

HASHING_TF_SQL = f"{NB_CTES_SQL} SELECT line_id, bucket, tf FROM tf"

HASH_BUCKET_COLLISIONS_SQL = f"""{NB_CTES_SQL}
SELECT bucket, count(*) AS n_tokens, list_sort(list(token)) AS tokens
FROM buckets GROUP BY bucket HAVING count(*) >= 2
"""

IDF_FIT_SQL = f"{NB_CTES_SQL} SELECT bucket, df, idf FROM idf"

TFIDF_TRANSFORM_SQL = f"{NB_CTES_SQL} SELECT line_id, bucket, weight FROM w"

LABELED_FEATURES_SQL = f"""{NB_CTES_SQL}
SELECT d.line_id, d.category, p.label, CAST(count(w.bucket) AS INTEGER) AS n_buckets,
       coalesce(sum(w.weight), 0) AS weight_sum
FROM docs d LEFT JOIN w USING (line_id) LEFT JOIN pri p ON p.category = d.category
GROUP BY d.line_id, d.category, p.label
"""

NB_CLASS_PRIORS_SQL = f"""{NB_CTES_SQL}
SELECT category, label, n_lines, tot AS weight_total, log_prior FROM pri
"""

NB_TRAIN_SQL = f"{NB_CTES_SQL} SELECT category, bucket, log_theta FROM theta"

NB_PREDICT_SCORES_SQL = f"""{NB_CTES_SQL}
SELECT line_id, category, score, probability, place = 1 AS best FROM ranked
"""

TRAIN_NEWS_CLASSIFIER_SQL = f"{NB_CTES_SQL} SELECT line_id, category, prediction FROM predicted"

MODEL_SAVE_LOAD_SQL = f"{NB_CTES_SQL} SELECT line_id, prediction FROM predicted"

CLASSIFIER_ACCURACY_SQL = f"""{NB_CTES_SQL}
SELECT count(*) AS n, count(*) FILTER (WHERE category = prediction) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE category = prediction) / count(*) END AS accuracy
FROM predicted
"""

CLASSIFIER_CONFUSION_MATRIX_SQL = f"""{NB_CTES_SQL}
SELECT category, prediction, count(*) AS n FROM predicted GROUP BY ALL
"""

CLASSIFIER_PER_CLASS_METRICS_SQL = f"""{NB_CTES_SQL},
labels AS (SELECT category AS c FROM predicted UNION SELECT prediction FROM predicted),
counts AS (
  SELECT c AS category,
         count(*) FILTER (WHERE p.category = c AND p.prediction = c) AS tp,
         count(*) FILTER (WHERE p.prediction = c AND p.category <> c) AS fp,
         count(*) FILTER (WHERE p.category = c AND p.prediction <> c) AS fn
  FROM labels CROSS JOIN predicted p GROUP BY c)
SELECT category, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN NULL
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM counts
"""

NB_TOP_TERMS_PER_CLASS_SQL = f"""{NB_CTES_SQL},
top AS (SELECT category, bucket, log_theta,
               row_number() OVER (PARTITION BY category ORDER BY log_theta DESC, bucket) AS rank
        FROM theta),
train_tokens AS (SELECT DISTINCT o.token, b.bucket FROM occ o JOIN buckets b USING (token)
                 WHERE o.split = 'train' AND o.token <> '')
SELECT t.category, CAST(t.rank AS INTEGER) AS rank, t.bucket, t.log_theta,
       coalesce(list_sort(list(tt.token) FILTER (WHERE tt.token IS NOT NULL)), []) AS tokens
FROM top t LEFT JOIN train_tokens tt USING (bucket)
WHERE t.rank <= 20
GROUP BY t.category, t.rank, t.bucket, t.log_theta
"""

TFIDF_FEATURES_70_30_SQL = NB_CTES_SQL.replace(
    SPLIT_TRAIN_TEST_SQL, SPLIT_TRAIN_TEST_SQL.replace(">= 90", ">= 70")
) + """
SELECT d.line_id, d.category, CAST(count(tf.bucket) AS INTEGER) AS n_buckets,
       coalesce(sum(tf.tf * idf.idf), 0) AS weight_sum
FROM docs d LEFT JOIN tf ON tf.line_id = d.line_id LEFT JOIN idf ON idf.bucket = tf.bucket
WHERE d.split = 'train'
GROUP BY d.line_id, d.category
"""

CLASSIFIER_CONFIDENCE_BY_CLASS_SQL = f"""{NB_CTES_SQL}
SELECT d.category, count(*) AS n_lines, count(*) FILTER (WHERE d.category = r.category) AS n_correct,
       avg(r.probability) AS mean_confidence, count(*) FILTER (WHERE r.probability < 0.9) AS n_unsure
FROM docs d JOIN ranked r ON r.line_id = d.line_id AND r.place = 1
WHERE d.split = 'test'
GROUP BY d.category
"""
