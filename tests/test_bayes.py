import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, StringIndexer
from pyspark.sql import functions as F

from tessera.operators import bayes
from tessera.operators.corpus import with_tokens


def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc long, category string, text string")
    return with_tokens(df)


GOLDEN = [(1, "0", "a a b"), (2, "0", "a c"), (3, "1", "c d")]


def test_idf_and_priors_golden(spark):
    model = bayes.fit(docs(spark, GOLDEN), ["doc"])
    idf = {r.bucket: r.idf for r in model.idf.collect()}
    expected = sorted([math.log(4 / 3), math.log(2), math.log(4 / 3), math.log(2)])
    assert sorted(round(v, 6) for v in idf.values()) == [round(v, 6) for v in expected]
    assert [round(v, 4) for v in model.log_priors] == [-0.5108, -0.9163]
    assert model.categories == ["0", "1"]


def test_matches_spark_ml_naive_bayes(spark):
    # Made-up labeled lines with odd spacing, repeats, a class seen once and
    # an empty-after-split text.
    rows = [
        (1, "b", "x y  z"), (2, "a", "x x w"), (3, "c", "q"), (4, "a", " w w v "),
        (5, "b", "y z z"), (6, "a", "x w"), (7, "b", "z"), (8, "a", "\t"),
        (9, "b", "y y"), (10, "a", "v"),
    ]
    train = docs(spark, rows)
    test = docs(spark, [(11, "a", "x w"), (12, "b", "z y"), (13, "c", "q x"), (14, "d", "unseen"), (15, "a", "  ")])
    ours = bayes.fit(train, ["doc"])
    predicted = {r.doc: r.prediction for r in ours.predict(test, ["doc"]).collect()}

    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=bayes.NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features").fit(tf.transform(train))
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(idf.transform(tf.transform(indexer.transform(train))))
    theirs = nb.transform(idf.transform(tf.transform(test))).select("doc", "prediction", "rawPrediction").collect()
    labels = indexer.labels
    assert predicted == {r.doc: labels[int(r.prediction)] for r in theirs}
    scores = {(r.doc, r.category): r.score for r in ours.score_rows(test, ["doc"]).collect()}
    for r in theirs:
        for k, value in enumerate(r.rawPrediction.toArray()):
            assert scores[(r.doc, labels[k])] == pytest.approx(value, rel=1e-9, abs=1e-9)
    assert [round(v, 9) for v in ours.log_priors] == [round(v, 9) for v in nb.pi.toArray()]
    theta = nb.theta.toArray()
    for r in ours.term_weights().collect():
        assert r.log_theta == pytest.approx(theta[labels.index(r.category), r.bucket], rel=1e-12)


def test_probabilities_and_best_flag(spark):
    model = bayes.fit(docs(spark, GOLDEN), ["doc"])
    test = docs(spark, [(7, "0", "a"), (8, "1", "d d d d")])
    rows = model.score_rows(test, ["doc"]).collect()
    for doc in (7, 8):
        mine = [r for r in rows if r.doc == doc]
        assert sum(r.probability for r in mine) == pytest.approx(1.0)
        assert sum(r.best for r in mine) == 1
    best = {r.doc: r.category for r in rows if r.best}
    assert best == {7: "0", 8: "1"}


def test_ties_go_to_the_first_class(spark):
    same = docs(spark, [(1, "y", "a b"), (2, "x", "a b")])
    model = bayes.fit(same, ["doc"])
    got = model.predict(docs(spark, [(3, "?", "a"), (4, "?", "")]), ["doc"]).collect()
    assert {r.doc: r.prediction for r in got} == {3: "x", 4: "x"}


def test_save_load_and_refuse_overwrite(spark, scratch):
    model = bayes.fit(docs(spark, GOLDEN), ["doc"])
    path = f"{scratch}/model"
    model.save(spark, path)
    loaded = bayes.NaiveBayesText.load(spark, path)
    test = docs(spark, [(7, "0", "a c"), (8, "1", "d d")])
    assert loaded.predict(test, ["doc"]).orderBy("doc").collect() == model.predict(test, ["doc"]).orderBy("doc").collect()
    assert loaded.num_features == bayes.NUM_FEATURES and loaded.categories == ["0", "1"]
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    model.save(spark, path, overwrite=True)
    with pytest.raises(FileNotFoundError):
        bayes.NaiveBayesText.load(spark, f"{scratch}/missing")


def test_scoring_plan_has_no_python(spark):
    model = bayes.fit(docs(spark, GOLDEN), ["doc"])
    plan = model.predict(docs(spark, [(7, "0", "a")]), ["doc"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan


def test_fit_does_not_depend_on_partitioning(spark, small_dir):
    from tessera.plans.classifier import prepared_corpus

    docs = prepared_corpus(spark, small_dir)
    train = docs.where("split = 'train'")
    test = docs.where("split = 'test'")
    a = bayes.fit(train.repartition(3), ["line_id"])
    b = bayes.fit(train.repartition(11, "category"), ["line_id"])
    assert a.log_defaults == b.log_defaults and a.log_priors == b.log_priors
    rows_a = sorted(tuple(r) for r in a.score_rows(test, ["line_id"]).collect())
    rows_b = sorted(tuple(r) for r in b.score_rows(test.repartition(5), ["line_id"]).collect())
    assert rows_a == rows_b


def test_more_than_a_thousand_classes(spark):
    rows = spark.range(1001).selectExpr("id", "cast(id as string) as category", "array(concat('w', id)) as tokens")
    model = bayes.fit(rows, ["id"], num_features=1 << 20)
    assert len(model.categories) == 1001 and model.weights.count() > 900


# Made-up labeled lines; class "c" occurs in one fold only.
FOLDED = [
    (i, "c" if i in (3, 8) else "ab"[i * 7 % 5 % 2], " ".join("uvwxyz"[(i * k + k) % 6] for k in range(1, 3 + i % 4)) + (" " if i % 9 == 0 else ""))
    for i in range(40)
]


def test_cross_scores_equal_separate_fits(spark):
    rows = docs(spark, FOLDED).withColumn("fold", F.col("doc") % 5)
    scored, categories = bayes.cross_scores(rows, ["doc"], "fold", [0.1, 1.0])
    got = {r.doc: r.scores for r in scored.collect()}
    assert sorted(got) == list(range(40)) and categories == ["a", "b", "c"]
    for fold in range(5):
        for n, smoothing in enumerate((0.1, 1.0)):
            model = bayes.fit(rows.where(F.col("fold") != fold), ["doc"], smoothing=smoothing)
            want = {r.doc: dict(zip(model.categories, r.scores)) for r in model.scores(rows.where(F.col("fold") == fold), ["doc"]).collect()}
            for doc, scores in want.items():
                for category, score in zip(categories, got[doc][n]):
                    assert score == (pytest.approx(scores[category], rel=1e-9) if category in scores else None)


def test_refit_equals_a_fit_on_all_documents(spark, scratch):
    rows = docs(spark, FOLDED)
    old = rows.where("doc < 25 and category <> 'c'")
    bayes.fit(old, ["doc"], path=f"{scratch}/old")
    before = sorted(map(str, spark.read.parquet(f"{scratch}/old/weights").collect()))
    together = bayes.fit(old.unionByName(rows.where("doc >= 25 or category = 'c'")), ["doc"])
    refreshed = bayes.refit(spark, f"{scratch}/old", rows.where("doc >= 25 or category = 'c'"), path=f"{scratch}/new")
    assert (refreshed.categories, refreshed.log_priors, refreshed.log_defaults) == (together.categories, together.log_priors, together.log_defaults)
    assert sorted(map(str, refreshed.weights.collect())) == sorted(map(str, together.weights.collect()))
    assert sorted(map(str, spark.read.parquet(f"{scratch}/old/weights").collect())) == before
    with pytest.raises(FileExistsError):
        bayes.refit(spark, f"{scratch}/old", rows, path=f"{scratch}/old")
