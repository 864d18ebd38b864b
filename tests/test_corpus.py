from pyspark.sql import functions as F

from tessera.operators import corpus
from tessera.sources.text import read_labeled_text, write_labeled_text


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, line string")


def test_parse_labeled_lines_edge_cases(spark):
    # Made-up corpus lines covering each malformed shape.
    raw = ["1,a,b", "1", "1,", ",x", " 3 ,x y ", None, "2，full width", "4,　a"]
    got = {r.line_id: (r.valid, r.category, r.text) for r in corpus.parse_labeled_lines(lines(spark, raw)).collect()}
    assert got[0] == (True, "1", "a,b")
    assert got[1] == (False, None, None)
    assert got[2] == (False, None, None)
    assert got[3] == (False, None, None)
    assert got[4] == (True, "3", "x y ")
    assert got[5] == (False, None, None)
    assert got[6] == (False, None, None)
    assert got[7] == (True, "4", "　a")
    truncated = corpus.parse_labeled_lines(lines(spark, ["1,a,b"]), truncate=True).first()
    assert truncated.text == "a"
    reasons = {r.line_id: r.reason for r in corpus.malformed_lines(lines(spark, raw)).collect()}
    assert reasons == {1: "no comma", 2: "empty text", 3: "empty category", 5: "null line", 6: "no comma"}


def test_split_depends_only_on_id_and_seed(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    a = {r.line_id: r.split for r in corpus.with_split(ids).collect()}
    b = {r.line_id: r.split for r in corpus.with_split(ids.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.07 < share < 0.13
    seventy = corpus.with_split(ids, test_from=70).where("split = 'test'").count() / 5000
    assert 0.26 < seventy < 0.34


def test_split_matches_md5_rule(spark):
    import hashlib

    ids = spark.range(0, 300).withColumnRenamed("id", "line_id")
    for r in corpus.with_split(ids).collect():
        value = int(hashlib.md5(f"42:{r.line_id}".encode()).hexdigest()[:8], 16)
        assert r.split == ("test" if value % 100 >= 90 else "train")


def test_labeled_text_round_trip(spark, scratch):
    docs = spark.createDataFrame(
        [("1", ["a", "b"]), ("2", ["甲乙", "x"]), ("3", [])], "category string, tokens array<string>"
    )
    path = f"{scratch}/lines"
    write_labeled_text(docs, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1,a b", "2,甲乙 x", "3,"]
    back = {(r.category, r.text) for r in read_labeled_text(spark, path).where("valid").collect()}
    assert back == {("1", "a b"), ("2", "甲乙 x")}
