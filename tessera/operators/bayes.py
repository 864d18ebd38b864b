"""Hashed TF-IDF with multinomial Naive Bayes, fitted and applied as relational plans.

The model is a handful of tables rather than a dense matrix on the Spark
driver:

* ``idf``: ``bucket, df, idf`` with ``idf = ln((N + 1) / (df + 1))`` for every
  bucket seen in a training document (at most ``num_features`` rows).  Unseen
  buckets weigh ``ln(N + 1)``.
* ``classes``: one row per training category, in code-point order, with its
  label index, line count, total weight, smoothed log prior and the log weight
  of a bucket it never uses.
* ``weights``: per seen bucket, ``deltas[k] = ln(1 + S[k, j] / λ)``, where
  ``S[k, j]`` is the summed TF-IDF weight of bucket ``j`` in class ``k``.

With ``tot[k] = Σ_j S[k, j]`` and ``F`` buckets, the Naive Bayes term weight
is ``theta[k, j] = ln((S[k, j] + λ) / (tot[k] + F·λ))``; writing
``default[k] = ln(λ / (tot[k] + F·λ))`` gives ``theta = default + delta``, so a
document with weights ``x`` scores

    score[k] = prior[k] + default[k]·Σ_j x[j] + Σ_j x[j]·delta[k, j]

and only buckets that occur in the document are touched.  Fitting is a few
partially aggregated group-bys keyed by bucket and category; scoring is two
joins on bucket (broadcast when the bucket count bounds their size) and one
group-by per document that collapses on the map side.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import NUM_FEATURES, term_counts
from tessera.storage import new_dir, path_exists

SMOOTHING = 1.0

# Broadcast a bucket-keyed model table only while its worst-case size, set by
# the bucket count and the class count, stays below this many bytes.
BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass
class NaiveBayesText:
    """A fitted TF-IDF + multinomial Naive Bayes text classifier."""

    num_features: int
    smoothing: float
    n_train: int
    categories: list[str]
    log_priors: list[float]
    log_defaults: list[float]
    idf: DataFrame
    classes: DataFrame
    weights: DataFrame

    @property
    def unseen_idf(self) -> float:
        return math.log(self.n_train + 1.0)

    # -- scoring -----------------------------------------------------------

    def _idf_side(self) -> DataFrame:
        if self.num_features * 24 <= BROADCAST_BYTES:
            return F.broadcast(self.idf.select("bucket", "idf"))
        return self.idf.select("bucket", "idf")

    def _weights_side(self) -> DataFrame:
        if self.num_features * (len(self.categories) + 2) * 8 <= BROADCAST_BYTES:
            return F.broadcast(self.weights)
        return self.weights

    def tfidf(self, tf_rows: DataFrame) -> DataFrame:
        """Adds ``weight = tf × idf`` to ``…, bucket, tf`` rows (unseen: ``ln(N + 1)``)."""
        joined = tf_rows.join(self._idf_side(), "bucket", "left")
        weight = F.col("tf") * F.coalesce(F.col("idf"), F.lit(self.unseen_idf))
        return joined.withColumn("weight", weight).drop("idf")

    def scores(self, docs: DataFrame, keys: list[str], tokens_col: str = "tokens") -> DataFrame:
        """``keys…, scores array<double>``: one log score per class, in class order."""
        tf_rows = term_counts(docs, tokens_col, keys, self.num_features)
        weighted = self.tfidf(tf_rows).join(self._weights_side(), "bucket", "left")
        sums = [F.sum("weight").alias("_sx")]
        for k in range(len(self.categories)):
            sums.append(F.sum(F.col("weight") * F.col("deltas")[k]).alias(f"_d{k}"))
        per_doc = weighted.groupBy(*keys).agg(*sums)
        sx = F.coalesce(F.col("_sx"), F.lit(0.0))
        score_cols = [
            F.lit(self.log_priors[k])
            + F.lit(self.log_defaults[k]) * sx
            + F.coalesce(F.col(f"_d{k}"), F.lit(0.0))
            for k in range(len(self.categories))
        ]
        return per_doc.select(*keys, F.array(*score_cols).alias("scores"))

    def category_of_best(self, scores: Column | str) -> Column:
        """The class with the highest score; ties go to the class that sorts first."""
        column = F.col(scores) if isinstance(scores, str) else scores
        position = F.array_position(column, F.array_max(column))
        names = F.array(*[F.lit(c) for c in self.categories])
        return F.element_at(names, position.cast("int"))

    def predict(self, docs: DataFrame, keys: list[str], tokens_col: str = "tokens") -> DataFrame:
        """``keys…, prediction``: the best-scoring training category per document."""
        scored = self.scores(docs, keys, tokens_col)
        return scored.select(*keys, self.category_of_best("scores").alias("prediction"))

    def score_rows(self, docs: DataFrame, keys: list[str], tokens_col: str = "tokens") -> DataFrame:
        """One row per document and class: ``keys…, category, score, probability, best``."""
        scored = self.scores(docs, keys, tokens_col)
        top = F.array_max("scores")
        exp_sum = F.aggregate(
            "scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - top)
        )
        best_pos = F.array_position("scores", top)
        names = F.array(*[F.lit(c) for c in self.categories])
        return scored.select(
            *keys,
            F.posexplode(F.arrays_zip(names.alias("category"), F.col("scores").alias("score"))).alias(
                "_k", "_e"
            ),
            top.alias("_top"),
            exp_sum.alias("_z"),
            best_pos.alias("_best"),
        ).select(
            *keys,
            F.col("_e.category").alias("category"),
            F.col("_e.score").alias("score"),
            (F.exp(F.col("_e.score") - F.col("_top")) / F.col("_z")).alias("probability"),
            ((F.col("_k") + 1) == F.col("_best")).alias("best"),
        )

    def term_weights(self) -> DataFrame:
        """``category, bucket, log_theta`` for every class and every seen bucket."""
        defaults = F.array(*[F.lit(v) for v in self.log_defaults])
        names = F.array(*[F.lit(c) for c in self.categories])
        return self.weights.select(
            "bucket", F.posexplode("deltas").alias("_k", "_delta")
        ).select(
            F.element_at(names, F.col("_k") + 1).alias("category"),
            "bucket",
            (F.element_at(defaults, F.col("_k") + 1) + F.col("_delta")).alias("log_theta"),
        )

    # -- persistence -------------------------------------------------------

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write the model folder; an existing folder is an error unless ``overwrite``."""
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"model folder already exists: {path}")
        mode = "overwrite" if overwrite else "errorifexists"
        _write_meta(
            spark, f"{path}/meta", mode, self.num_features, self.smoothing, self.n_train,
            self.categories, self.log_priors, self.log_defaults,
        )
        self.idf.write.mode(mode).parquet(f"{path}/idf")
        self.classes.write.mode(mode).parquet(f"{path}/classes")
        self.weights.write.mode(mode).parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesText":
        """Read a model folder written by :meth:`save`; a missing folder is an error."""
        if not path_exists(spark, f"{path}/meta"):
            raise FileNotFoundError(f"no saved classifier at {path}")
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return cls(
            num_features=int(meta["num_features"]),
            smoothing=float(meta["smoothing"]),
            n_train=int(meta["n_train"]),
            categories=list(meta["categories"]),
            log_priors=[float(v) for v in meta["log_priors"]],
            log_defaults=[float(v) for v in meta["log_defaults"]],
            idf=spark.read.parquet(f"{path}/idf"),
            classes=spark.read.parquet(f"{path}/classes"),
            weights=spark.read.parquet(f"{path}/weights"),
        )


def fit_idf(tf_rows: DataFrame, n_docs: int) -> DataFrame:
    """``bucket, df, idf`` from ``doc…, bucket, tf`` rows of the training documents."""
    return (
        tf_rows.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    )


def fit(
    train_docs: DataFrame,
    keys: list[str],
    tokens_col: str = "tokens",
    category_col: str = "category",
    num_features: int = NUM_FEATURES,
    smoothing: float = SMOOTHING,
    path: str | None = None,
    overwrite: bool = False,
) -> NaiveBayesText:
    """Fit IDF and Naive Bayes on documents with ``category, tokens``.

    Each input row is one training document, whatever its ``keys``; repeated content counts again.
    The model's tables are written straight into the model folder ``path``
    (refused if it exists, unless ``overwrite``), or into a fresh folder below
    the shared folder, and the model is returned as loaded from there.  Only
    per-class totals (one row per class) reach the Spark driver.
    """
    spark = train_docs.sparkSession
    folder, mode = _model_folder(spark, path, overwrite)
    class_counts(train_docs, tokens_col, category_col, num_features).write.mode(mode).parquet(f"{folder}/class_buckets")
    return _from_counts(spark, folder, mode, num_features, float(smoothing))


def refit(
    spark: SparkSession,
    current: str,
    more_docs: DataFrame,
    tokens_col: str = "tokens",
    category_col: str = "category",
    path: str | None = None,
    overwrite: bool = False,
) -> NaiveBayesText:
    """The model fitted on all documents of the saved model ``current`` and on ``more_docs``.

    The earlier documents are not read again: their saved counts and those of the new
    ones add up.  The result equals a fit on all of them together, with the settings of
    ``current``, whose folder stays as it is.
    """
    old = NaiveBayesText.load(spark, current)
    folder, mode = _model_folder(spark, path, overwrite)
    if folder == current:
        raise ValueError("a refreshed model needs a folder of its own")
    new = class_counts(more_docs, tokens_col, category_col, old.num_features)
    both = spark.read.parquet(f"{current}/class_buckets").unionByName(new).groupBy("category", "bucket")
    both.agg(F.sum("tf_sum").alias("tf_sum"), F.sum("n_docs").alias("n_docs")).write.mode(mode).parquet(f"{folder}/class_buckets")
    return _from_counts(spark, folder, mode, old.num_features, old.smoothing)


def _model_folder(spark: SparkSession, path: str | None, overwrite: bool) -> tuple[str, str]:
    """The folder that a new model is written to, and the writers' mode."""
    if path is not None and path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"model folder already exists: {path}")
    return path or new_dir(spark, "naive-bayes"), "overwrite" if overwrite else "errorifexists"


def class_counts(docs: DataFrame, tokens_col: str, category_col: str, num_features: int, by: tuple[str, ...] = ()) -> DataFrame:
    """``by…, category, bucket, tf_sum, n_docs``: all that a fit needs to know of its documents.

    Bucket -1 counts the documents themselves.  IDF and the class weight sums follow
    from this table alone, since S[c, j] = idf[j] * sum of tf, and the sums of whole
    counts are exact in any order.  It has at most one row per class and bucket, so later
    steps never go back to the corpus.
    """
    docs = docs.select(*by, F.col(category_col).alias("category"), tokens_col)
    rows = term_counts(docs, tokens_col, [*by, "category"], num_features, count_rows=True)
    return rows.groupBy(*by, "category", "bucket").agg(F.sum("tf").alias("tf_sum"), F.count(F.lit(1)).alias("n_docs"))


def _from_counts(spark: SparkSession, folder: str, mode: str, num_features: int, lam: float) -> NaiveBayesText:
    """Fit on the counts that ``folder`` holds, and write the model beside them."""
    counted = spark.read.parquet(f"{folder}/class_buckets")
    counts = {r["category"]: int(r["n_docs"]) for r in counted.where("bucket = -1").collect()}
    if not counts:
        raise ValueError("no training documents")
    categories = sorted(counts)
    n_train = sum(counts.values())
    k_classes = len(categories)
    per_class_tf = counted.where("bucket >= 0")
    per_class_tf.groupBy("bucket").agg(F.sum("n_docs").alias("df")).withColumn(
        "idf", F.log((F.lit(n_train) + 1.0) / (F.col("df") + 1.0))
    ).write.mode(mode).parquet(f"{folder}/idf")
    idf = spark.read.parquet(f"{folder}/idf")
    names = F.array(*[F.lit(c) for c in categories])
    per_class = per_class_tf.join(idf.select("bucket", "idf"), "bucket").select(
        "category",
        "bucket",
        (F.col("tf_sum") * F.col("idf")).alias("s"),
        (F.array_position(names, F.col("category")) - 1).cast("int").alias("label"),
    )
    # Summed as decimals, exactly, so the totals (and every score that uses
    # them) do not depend on the order in which partitions are merged.
    exact = F.sum(F.col("s").cast("decimal(38,18)")).alias("tot")
    totals = {r["category"]: float(r["tot"]) for r in per_class.groupBy("category").agg(exact).collect()}

    log_priors = [math.log((counts[c] + lam) / (n_train + k_classes * lam)) for c in categories]
    log_defaults = [math.log(lam / (totals.get(c, 0.0) + num_features * lam)) for c in categories]

    # One weight per class: those of the bucket's classes by label, 0 for the others.
    own = F.map_from_entries(F.collect_list(F.struct("label", F.log1p(F.col("s") / lam))))
    every = F.sequence(F.lit(0), F.lit(k_classes - 1))
    per_class.groupBy("bucket").agg(own.alias("own")).select(
        "bucket", F.transform(every, lambda k: F.coalesce(F.col("own")[k], F.lit(0.0))).alias("deltas")
    ).write.mode(mode).parquet(f"{folder}/weights")
    spark.createDataFrame(
        [
            (c, float(k), counts[c], totals.get(c, 0.0), log_priors[k], log_defaults[k])
            for k, c in enumerate(categories)
        ],
        "category string, label double, n_lines bigint, weight_total double, "
        "log_prior double, log_default double",
    ).write.mode(mode).parquet(f"{folder}/classes")
    _write_meta(spark, f"{folder}/meta", mode, num_features, lam, n_train, categories, log_priors, log_defaults)
    return NaiveBayesText.load(spark, folder)


def cross_scores(
    docs: DataFrame,
    keys: list[str],
    fold_col: str,
    smoothings: list[float],
    tokens_col: str = "tokens",
    category_col: str = "category",
    num_features: int = NUM_FEATURES,
) -> tuple[DataFrame, list[str]]:
    """Score every document with models that were fitted without its fold.

    One pass counts each fold.  The model for a fold is the total of all counts less the
    fold's own, so no fold is counted twice, and one more pass scores all documents for
    all ``smoothings``.  IDF, classes and priors come from the other folds alone.

    Returns ``(scored, categories)``; ``scored`` has ``keys…, category`` and ``scores``,
    for each smoothing one log score per category, null where the other folds lack it.
    Only one number per fold, class and smoothing reaches the Spark driver.
    """
    spark = docs.sparkSession
    folder = new_dir(spark, "naive-bayes-folds")
    docs = docs.select(*keys, F.col(fold_col).alias("fold"), F.col(category_col).alias("category"), tokens_col)
    class_counts(docs, tokens_col, "category", num_features, by=("fold",)).write.parquet(f"{folder}/class_buckets")
    counted = spark.read.parquet(f"{folder}/class_buckets")
    lines = {(r["fold"], r["category"]): int(r["n_docs"]) for r in counted.where("bucket = -1").collect()}
    folds, categories = sorted({f for f, _ in lines}), sorted({c for _, c in lines})
    others = {(f, c): sum(n for (g, d), n in lines.items() if g != f and d == c) for f in folds for c in categories}
    n_train = {f: sum(others[f, c] for c in categories) for f in folds}

    # Per bucket, class and fold: the counts of all other folds.
    fold_list = F.array(*[F.lit(f) for f in folds])
    own = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("tf_sum", "n_docs")))).alias("own")
    every = counted.where("bucket >= 0").groupBy("category", "bucket").agg(own, F.sum("tf_sum").alias("tf"), F.sum("n_docs").alias("df"))
    less = lambda total, name: total - F.coalesce(F.col("own")[F.col("fold")][name], F.lit(0))
    label = (F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category")) - 1).cast("int")
    rest = every.withColumn("fold", F.explode(fold_list)).select(
        "fold", "bucket", label.alias("label"), less(F.col("tf"), "tf_sum").alias("tf"), less(F.col("df"), "n_docs").alias("df")
    ).where("df > 0")
    n_docs = F.create_map(*[F.lit(x) for f in folds for x in (f, float(n_train[f]))])[F.col("fold")] if folds else F.lit(0.0)
    classes = F.sequence(F.lit(0), F.lit(len(categories) - 1))
    tf_of = F.map_from_entries(F.collect_list(F.struct("label", "tf")))
    sums = rest.groupBy("fold", "bucket").agg(F.log((n_docs + 1.0) / (F.sum("df") + 1.0)).alias("idf"), tf_of.alias("tf"))
    sums = sums.select(
        "fold", "bucket", "idf", F.transform(classes, lambda k: F.coalesce(F.col("tf")[k], F.lit(0.0)) * F.col("idf")).alias("s")
    )
    sums.write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    exact = sums.select("fold", F.posexplode("s").alias("label", "s")).groupBy("fold", "label").agg(F.sum(F.col("s").cast("decimal(38,18)")).alias("tot"))
    totals = {(r["fold"], categories[r["label"]]): float(r["tot"]) for r in exact.collect()}

    def constants(fold) -> tuple[list[float | None], list[float]]:
        """Log priors and default weights by smoothing and class."""
        seen = sum(others[fold, c] > 0 for c in categories)
        prior = lambda c, lam: math.log((others[fold, c] + lam) / (n_train[fold] + seen * lam)) if others[fold, c] else None
        default = lambda c, lam: math.log(lam / (totals.get((fold, c), 0.0) + num_features * lam))
        return [prior(c, lam) for lam in smoothings for c in categories], [default(c, lam) for lam in smoothings for c in categories]

    fixed = spark.createDataFrame(
        [(f, *constants(f), math.log(n_train[f] + 1.0)) for f in folds],
        f"fold {docs.schema['fold'].dataType.simpleString()}, priors array<double>, defaults array<double>, unseen double",
    )
    deltas = F.flatten(F.array(*[F.transform("s", lambda s: F.log1p(s / lam)) for lam in smoothings]))
    weights = sums.select("fold", "bucket", "idf", deltas.alias("deltas"))
    if num_features * len(folds) * (len(smoothings) * len(categories) + 3) * 8 <= BROADCAST_BYTES:
        weights = F.broadcast(weights)
    rows = term_counts(docs, tokens_col, [*keys, "fold", "category"], num_features)
    weight = F.col("tf") * F.coalesce("idf", "unseen")
    weighted = rows.join(weights, ["fold", "bucket"], "left").join(F.broadcast(fixed.select("fold", "unseen")), "fold").withColumn("weight", weight)
    n_scores = len(smoothings) * len(categories)
    per_doc = weighted.groupBy(*keys, "fold", "category").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_sx"),
        *[F.coalesce(F.sum(F.col("weight") * F.get("deltas", F.lit(i))), F.lit(0.0)).alias(f"_d{i}") for i in range(n_scores)],
    )
    score = lambda i: F.get("priors", F.lit(i)) + F.get("defaults", F.lit(i)) * F.col("_sx") + F.col(f"_d{i}")
    k = len(categories)
    by_smoothing = F.array(*[F.array(*[score(n * k + i) for i in range(k)]) for n in range(len(smoothings))])
    scored = per_doc.join(F.broadcast(fixed.drop("unseen")), "fold").select(*keys, "category", by_smoothing.alias("scores"))
    return scored, categories


def _write_meta(spark, path, mode, num_features, smoothing, n_train, categories, log_priors, log_defaults) -> None:
    meta = {
        "format": "tessera-naive-bayes-text/1",
        "num_features": num_features,
        "smoothing": smoothing,
        "n_train": n_train,
        "categories": categories,
        "log_priors": log_priors,
        "log_defaults": log_defaults,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(mode).text(path)
