import pytest

from tessera.operators import evaluation


def test_metrics_with_unseen_and_empty_classes(spark):
    rows = spark.createDataFrame(
        [("a", "a"), ("a", "b"), ("b", "b"), ("c", "a"), ("d", "b")], "category string, prediction string"
    )
    acc = evaluation.accuracy(rows).first()
    assert (acc.n, acc.correct) == (5, 2) and acc.accuracy == pytest.approx(0.4)
    conf = {(r.category, r.prediction): r.n for r in evaluation.confusion_matrix(rows).collect()}
    assert sum(conf.values()) == 5 and conf[("a", "b")] == 1
    m = {r.category: r for r in evaluation.per_class_metrics(rows).collect()}
    assert (m["a"].tp, m["a"].fp, m["a"].fn) == (1, 1, 1)
    assert (m["b"].tp, m["b"].fp, m["b"].fn) == (1, 2, 0)
    assert m["c"].precision is None and m["c"].recall == 0.0 and m["c"].f1 is None
    assert m["b"].f1 == pytest.approx(2 * (1 / 3) * 1 / (1 / 3 + 1))


def test_accuracy_of_nothing_is_null(spark):
    rows = spark.createDataFrame([], "category string, prediction string")
    assert evaluation.accuracy(rows).first().accuracy is None
