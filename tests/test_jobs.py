"""Whole jobs on the smallest data set."""

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, StringIndexer

from tessera.plans import articles, classifier, ratings


def test_classifier_matches_spark_ml_on_the_corpus(spark, small_dir):
    predictions = {r.line_id: (r.category, r.prediction) for r in classifier.train_news_classifier(spark, small_dir).collect()}
    docs = classifier.prepared_corpus(spark, small_dir)
    train, test = docs.where("split = 'train'"), docs.where("split = 'test'")
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=500_000)
    idf = IDF(inputCol="tf", outputCol="features").fit(tf.transform(train))
    nb = NaiveBayes(smoothing=1.0).fit(idf.transform(tf.transform(indexer.transform(train))))
    theirs = {r.line_id: indexer.labels[int(r.prediction)] for r in nb.transform(idf.transform(tf.transform(test))).collect()}
    assert {k: v[1] for k, v in predictions.items()} == theirs
    assert set(predictions) == {r.line_id for r in test.collect()}


def test_saved_model_scores_like_the_trained_one(spark, small_dir):
    before = {r.line_id: r.prediction for r in classifier.train_news_classifier(spark, small_dir).collect()}
    after = {r.line_id: r.prediction for r in classifier.model_save_load(spark, small_dir).collect()}
    assert before == after


def test_nb_tables_are_consistent(spark, small_dir):
    priors = classifier.nb_class_priors(spark, small_dir).collect()
    assert sum(pow(2.718281828459045, r.log_prior) for r in priors) == pytest.approx(1.0)
    scores = classifier.nb_predict_scores(spark, small_dir).collect()
    best = {r.line_id: r.category for r in scores if r.best}
    predicted = {r.line_id: r.prediction for r in classifier.train_news_classifier(spark, small_dir).collect()}
    assert best == predicted


def test_training_corpus_lines_read_back(spark, small_dir):
    from tessera.operators.corpus import parse_labeled_lines

    rows = articles.build_training_corpus(spark, small_dir)
    lines = rows.selectExpr("row_number() OVER (ORDER BY newsid) AS line_id", "line", "category", "newsid")
    parsed = parse_labeled_lines(lines.select("line_id", "line")).join(lines.select("line_id", "category", "line"), "line_id")
    for r in parsed.collect():
        if r.line.split(",", 1)[1]:
            assert r.valid and r[2] == r.category


def test_filters_and_projections_reach_the_scan(spark, small_dir):
    plan = ratings.ratings_for_user(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in plan
    projected = articles.project_article_fields(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<newsid:string,site:string,title:string,crawled_at:timestamp>" in projected


def test_training_writes_quarantine_and_accuracy(spark, small_dir):
    run = classifier.trained(spark, small_dir)
    accuracy = spark.read.json(run.accuracy_path).first()
    predictions = run.predictions.collect()
    assert accuracy.n == len(predictions)
    assert accuracy.correct == sum(1 for r in predictions if r.category == r.prediction)
    quarantined = spark.read.parquet(run.quarantine_path)
    parsed = classifier.scan_labeled_text(spark, small_dir)
    assert quarantined.count() == parsed.where("NOT valid").count()


def test_ingest_and_upsert_are_idempotent(spark, small_dir, scratch):
    raw = ratings.raw_ratings(spark, small_dir)
    first = sorted(tuple(r) for r in ratings.ingest(spark, raw, f"{scratch}/t", f"{scratch}/q").collect())
    again = sorted(tuple(r) for r in ratings.ingest(spark, raw, f"{scratch}/t", f"{scratch}/q").collect())
    assert first == again and first

    from tessera.operators.articles import merge_latest

    rows = articles.news_articles(spark, small_dir)
    once = merge_latest(None, rows)
    twice = merge_latest(once, rows)
    key = lambda r: r.newsid
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


def test_bucketed_merge_matches_latest_crawls(spark, small_dir, scratch):
    from tessera.operators import articles as A

    rows = articles.news_articles(spark, small_dir)
    target = f"{scratch}/articles"
    table = articles.upsert_in_batches(spark, rows, target, n_batches=3)
    want = {r.newsid: (r.crawled_at, r.versions) for r in A.latest_crawls(rows).collect()}
    got = {r.newsid: (r.crawled_at, len(r.crawls)) for r in table.collect()}
    assert got == want
    A.merge_into_table(spark, target, rows)
    A.merge_into_table(spark, target, rows.limit(0))
    again = {r.newsid: (r.crawled_at, len(r.crawls)) for r in spark.read.parquet(target).collect()}
    assert again == want


def test_site_mix_counts_every_article_once(spark, small_dir):
    rows = articles.classifier_site_mix(spark, small_dir).collect()
    assert sum(r.n_articles for r in rows) == articles.news_articles(spark, small_dir).select("newsid").distinct().count()
    assert all(r.week.weekday() == 0 for r in rows)
    weeks = {}
    for r in rows:
        weeks[r.site, r.week] = weeks.get((r.site, r.week), 0) + r.share
    assert all(abs(total - 1) < 1e-9 for total in weeks.values())


def test_sketches_meet_their_error_bounds(spark, data_root):
    import math
    import os

    from pyspark.sql import functions as F

    from tessera.operators import corpus

    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r.item_id: r.approx_users for r in ratings.approx_distinct_raters_per_item(spark, data_dir).collect()}
    exact = {
        r.item_id: r.n
        for r in ratings.raw_ratings(spark, data_dir).groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    errors = [abs(approx[i] - exact[i]) / exact[i] for i in exact]
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors) and max(errors) <= 0.25
    terms = {r.category: r.approx_terms for r in classifier.approx_distinct_terms_per_class(spark, data_dir).collect()}
    docs = classifier.prepared_corpus(spark, data_dir)
    exact_terms = corpus.category_token_rows(docs).groupBy("category").agg(F.count_distinct("token").alias("n"))
    for r in exact_terms.collect():
        assert abs(terms[r.category] - r.n) <= 0.10 * r.n
    medians = {r.item_id: r for r in ratings.approx_rating_median_per_item(spark, data_dir).collect()}
    grouped = ratings.latest(spark, data_dir).groupBy("item_id").agg(F.array_sort(F.collect_list("rating")).alias("v"))
    for r in grouped.collect():
        n, m = len(r.v), medians[r.item_id]
        assert m.n_ratings == n
        ranks = [i + 1 for i, x in enumerate(r.v) if x == m.approx_median]
        assert any(abs(rank - math.ceil(n / 2)) <= 0.01 * n for rank in ranks) or r.v[math.ceil(n / 2) - 1] == m.approx_median
