import datetime as dt

from tessera.operators.articles import history


def test_versions_of_an_article(spark):
    # Made-up crawls: a copy, an edit, a return to the first text, a title that becomes null.
    t = lambda hour: dt.datetime(2026, 1, 1, hour)
    crawls = [("a", "T", 1), ("a", "T", 1), ("a", "T", 2), ("b", "T", 3), ("a", "T", 4), ("a", None, 5), ("a", None, 6)]
    rows = [("1", "s", "u", title, text, None, t(h)) for text, title, h in crawls] + [("2", "s", "u", None, None, None, t(1))]
    df = spark.createDataFrame(rows[::-1], "newsid string, site string, url string, title string, text string, category string, crawled_at timestamp")
    got = sorted((r.newsid, r.version, r.text, r.title, r.valid_from, r.valid_to, r.n_crawls, r.changed) for r in history(df).collect())
    assert got == [
        ("1", 1, "a", "T", t(1), t(3), 2, []), ("1", 2, "b", "T", t(3), t(4), 1, ["text"]),
        ("1", 3, "a", "T", t(4), t(5), 1, ["text"]), ("1", 4, "a", None, t(5), None, 2, ["title"]),
        ("2", 1, None, None, t(1), None, 1, []),
    ]
