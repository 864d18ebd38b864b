from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.dates import utc_date
from tessera.functions.hashing import term_counts, token_buckets


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_tokenize_keeps_inner_and_leading_empties(spark):
    df = one_column(spark, ["A  b ", " a", "  ", "a　B", "x\ty\nz", "\t"])
    got = [r[0] for r in df.select(T.tokenize("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], ["a　b"], ["x", "y", "z"], []]


def test_strip_tags_edge_cases(spark):
    df = one_column(
        spark,
        ["<p>a</p><p>b</p>", "<a\nb>x</a>", "1 < 2 and 3 > 2", "<script>f()</script>&amp;", None, ""],
    )
    got = [r[0] for r in df.select(T.strip_tags("s")).collect()]
    assert got == ["ab", "<a\nb>x", "1  2", "f()&amp;", None, ""]


def test_first_tag_and_span(spark):
    df = one_column(spark, ["x <b>y</b>", "no tags", None, "汉字abc汉 汉z汉", "汉 abc 汉", "ab汉1汉汉c"])
    rows = df.select(T.first_tag("s").alias("t"), T.first_han_alnum_span("s").alias("h")).collect()
    assert [r.t for r in rows] == ["<b>", None, None, None, None, None]
    assert [r.h for r in rows] == [None, None, None, "汉字abc汉", None, "汉1汉汉"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1767225600 * 1_000_000 - 1,)], "us long").select(
        F.timestamp_micros("us").alias("ts")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert str(df.select(utc_date("ts")).first()[0]) == "2025-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hash_buckets_match_murmur3_examples(spark):
    df = one_column(spark, ["", "a", "spark", "data", "天气"], "token string")
    got = {r.token: r.bucket for r in token_buckets(df, "token").collect()}
    assert got == {"": 93372, "a": 426467, "spark": 443286, "data": 321695, "天气": 430884}


def test_term_counts_add_up_and_keep_empty_documents(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "id int, tokens array<string>")
    rows = term_counts(df, "tokens", ["id"], num_features=500_000).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.id, []).append((r.bucket, r.tf))
    assert sorted(by_doc[1]) == sorted([(426467, 2.0), (token_bucket(spark, "b"), 1.0)])
    assert by_doc[2] == [(None, None)]


def token_bucket(spark, token):
    return token_buckets(one_column(spark, [token], "token string"), "token").first().bucket
