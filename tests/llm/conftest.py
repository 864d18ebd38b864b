import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, mix string, target double"


@pytest.fixture()
def make_docs(spark):
    """Documents of ``(doc_id, text, source)``, with further columns whose names operators also use."""

    def make(rows):
        full = [(i, t, None, s, len(t or ""), 1, "x", 0.5) for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture()
def odd_rows():
    """Nulls, empty and blank texts, repeated rows, repeated and null ids, a very long text."""
    long_text = " ".join(f"word{n * n % 977}" for n in range(30_000))
    return [
        (1, "one two three four five six", "a"),
        (1, "one two three four five six", "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n", "b"),
        (None, "one two three four five six", "b"),
        (None, None, None),
        (5, long_text, "b"),
        (6, long_text + " end", None),
    ]
