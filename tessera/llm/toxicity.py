"""Toxicity categories predicted one after the other by a classifier chain.

The categories have a fixed order.  Each has a logistic model over the words of a
text and the probabilities of all earlier categories.  In training, those earlier
probabilities are out-of-fold: each document gets them from a model that did not
see it, so a later model learns how far it can trust them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved

#: Labelled documents that a fit uses at most.
TRAINING_ROWS = 20_000
#: A model looks at words whose documents' labels differ from chance by so many deviations.
DEVIATIONS = 3.0
FOLDS = 3
PENALTY = 0.001


def _tokens(text: Column) -> Column:
    """The distinct lower-case words of a text; none for null."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def _telling_words(table: DataFrame, categories: int) -> list[str]:
    """Words whose documents' labels are at least ``DEVIATIONS`` from the average in any category.

    Their number is bounded by the training documents' words.  A telling word stays one
    as labels are added, whatever other words these bring.
    """
    labels = [f"__y{n}" for n in range(categories)]
    means = table.agg(*[F.avg(y).alias(y) for y in labels]).first()
    counts = table.select(F.explode("__tokens").alias("word"), *labels).where("word <> ''").groupBy("word")
    counts = counts.agg(F.count("*").alias("docs"), *[F.sum(y).alias(y) for y in labels])
    far = [
        F.abs(F.col(y) - F.col("docs") * means[y]) / F.sqrt(F.col("docs") * F.lit(means[y] * (1 - means[y]) + 1e-9))
        for y in labels
    ]
    telling = counts.where((F.col("docs") > 1) & (F.greatest(*far, F.lit(0.0)) >= DEVIATIONS)).orderBy("word")
    return [row.word for row in telling.select("word").collect()] or [""]


def _assemble(df: DataFrame, earlier: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["__words", *earlier], outputCol="__features").transform(df)


def _probability(model: LogisticRegressionModel, df: DataFrame, name: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(name, vector_to_array("__p")[1]).drop("__p", "__raw", "__guess")


def _fit(df: DataFrame, label: str) -> LogisticRegressionModel:
    learner = LogisticRegression(
        featuresCol="__features",
        labelCol=label,
        probabilityCol="__p",
        rawPredictionCol="__raw",
        predictionCol="__guess",
        regParam=PENALTY,
        maxIter=40,
        family="binomial",
    )
    return learner.fit(df)


@dataclass
class ClassifierChain:
    """One model per category, in the order in which they predict."""

    vocabulary: CountVectorizerModel | None
    categories: list[str]
    models: list[LogisticRegressionModel]

    def score(self, df: DataFrame, text: str = "text", out: str = "toxicity") -> DataFrame:
        """``df`` with a struct column ``out`` of one probability per category.

        A null text counts as empty.  A column named ``out`` is replaced.
        """
        kept = [c for c in df.columns if c != out]
        if self.vocabulary is None:
            return df.select(*kept, F.struct(*[F.lit(0.0).alias(c) for c in self.categories]).alias(out))
        tokens = df.select(F.struct(*kept).alias("__row"), _tokens(F.col(text)).alias("__tokens"))
        scored = self.vocabulary.transform(tokens).drop("__tokens")
        names = [f"__p{n}" for n in range(len(self.models))]
        for n, model in enumerate(self.models):
            scored = _probability(model, _assemble(scored, names[:n]), names[n]).drop("__features")
        chain = F.struct(*[F.col(p).alias(c) for p, c in zip(names, self.categories, strict=True)])
        return scored.select("__row.*", chain.alias(out))


def training_rows(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents: ``text`` and one 0/1 column ``__y<n>`` per category.

    Documents are chosen by a hash of their id.  Rows of ``labels`` with a null id or a
    null category are left out, and of several rows for one id the largest values count.
    """
    known = labels.groupBy("doc_id").agg(*[F.max(c).cast("double").alias(f"__y{n}") for n, c in enumerate(categories)])
    chosen = known.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_ROWS) -> ClassifierChain:
    """Train a chain on documents with labels (``doc_id`` and one 0/1 column per category).

    Uses at most ``rows`` labelled documents.  Without any labelled document the chain
    has no models and gives every category the probability 0.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS))
    chosen = training_rows(docs, labels, categories, rows)
    table = saved(chosen.select("*", _tokens(F.col("text")).alias("__tokens"), fold.alias("__fold")).drop("text"), "toxicity-training")
    if table.isEmpty():
        return ClassifierChain(None, list(categories), [])
    vocabulary = CountVectorizerModel.from_vocabulary(
        _telling_words(table, len(categories)), inputCol="__tokens", outputCol="__words"
    ).setBinary(True)
    table = saved(vocabulary.transform(table).drop("__tokens"), "toxicity-training")
    models, earlier = [], []
    for n in range(len(categories)):
        ready = _assemble(table, earlier)
        models.append(_fit(ready, f"__y{n}"))
        if n + 1 < len(categories):
            parts = []
            for k in range(FOLDS):
                inside = F.col("__fold") == k
                seen = ready.where(~inside)
                model = models[n] if seen.isEmpty() else _fit(seen, f"__y{n}")
                parts.append(_probability(model, ready.where(inside), f"__p{n}").drop("__features"))
            table = parts[0]
            for part in parts[1:]:
                table = table.unionByName(part)
            table = saved(table, "toxicity-training")
            earlier.append(f"__p{n}")
    return ClassifierChain(vocabulary, list(categories), models)


def rejected(out: str = "toxicity", category: str = "toxic", threshold: float = 0.3) -> Column:
    """Whether a scored document is to go."""
    return F.col(out)[category] >= threshold
