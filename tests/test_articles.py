"""Article operators on small made-up rows."""

import datetime as dt
import math
import os

from tessera.operators import articles as A
from tessera.operators.bayes import NaiveBayesText, fit
from tessera.plans.articles import score_raw_articles

T0 = dt.datetime(2026, 1, 1)


def test_keywords(spark):
    docs = spark.createDataFrame(
        [("a", ["天气", "天气", "雪", "ok"]), ("b", ["雪", "风", "ok"]), ("c", [])], "newsid string, words array<string>"
    )
    lexicon = spark.createDataFrame([("天气",), ("风",)], "word string")
    got = [tuple(r) for r in A.keywords(docs, lexicon, k=2).orderBy("newsid", "rank").collect()]
    once, twice = round(math.log(4 / 2), 6), round(math.log(4 / 3), 6)
    assert got == [
        ("a", 1, "天气", 2, 1, round(2 * math.log(2), 6)), ("a", 2, "ok", 1, 2, twice),
        ("b", 1, "风", 1, 1, once), ("b", 2, "ok", 1, 2, twice),
    ]


def test_uncrawled_articles(spark):
    stubs = [
        (1, "n1", "s2", "2026-01-02T08:00:00+08:00"), (1, "n1", "s2", "soon"), (2, "n1", "s1", "2026-01-03T00:00:00Z"),
        (2, "n2", None, None), (2, "seen", "s1", None), (3, None, "s1", None),
    ]
    stubs = spark.createDataFrame(stubs, "file_id long, newsid string, site string, published string")
    articles = spark.createDataFrame([("seen",), (None,)], "newsid string")
    got = {r.newsid: (r.n_files, r.sites, r.first_published) for r in A.uncrawled(stubs, articles).collect()}
    assert got == {"n1": (2, ["s1", "s2"], dt.datetime(2026, 1, 2)), "n2": (1, [], None)}


def test_upsert_keeps_the_later_crawl(spark, scratch):
    path, h = os.path.join(scratch, "predictions"), dt.timedelta(hours=1)
    batches = [[("a", T0 + h, "1"), ("b", T0, "2")], [("a", T0, "3"), ("b", T0 + h, "4"), ("c", T0, "5")], []]
    for rows in [*batches, batches[1]]:
        A.upsert_predictions(spark, path, spark.createDataFrame(rows, "newsid string, crawled_at timestamp, prediction string"))
    got = {r.newsid: r.prediction for r in spark.read.parquet(path).collect()}
    assert got == {"a": "1", "b": "4", "c": "5"}


def test_raw_scoring_reads_the_text_as_it_is(spark, scratch):
    lines = spark.createDataFrame(
        [
            (1, "plain", ["snow", "wind"]), (2, "plain", ["snow"]), (3, "plain", ["wind"]),
            (4, "tagged", ["<p>snow</p>"]), (5, "tagged", ["<p>snow</p>"]),
        ],
        "line_id long, category string, tokens array<string>",
    )
    fit(lines, ["line_id"], path=os.path.join(scratch, "model"))
    model = NaiveBayesText.load(spark, os.path.join(scratch, "model"))
    rows = [("a", "<P>Snow</P>", T0), ("b", "wind snow", T0), ("c", " ", T0), ("d", None, T0), ("d", "x", T0 - dt.timedelta(1))]
    articles = spark.createDataFrame(rows, "newsid string, text string, crawled_at timestamp")
    got = {r.newsid: r.prediction for r in score_raw_articles(articles, model).collect()}
    assert got["a"] == "tagged" and got["b"] == got["c"] == "plain" and set(got) == set("abcd")
