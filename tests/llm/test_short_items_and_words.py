import pytest

from tessera.llm import decontamination, toxicity


def test_short_and_unspaced_items_are_found(spark, make_docs):
    # Made-up texts: a question of three words, one of four, and one in a script without spaces.
    items = [(1, "who wrote hamlet"), (2, "Name the red planet!"), (3, "日本で一番高い山は何ですか"), (4, "yes"), (5, "so it"), (6, None), (7, "")]
    items = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, words long")
    rows = [
        (1, "quiz: Who wrote, Hamlet? so it goes, yes", "a"), (2, "who wrote the play hamlet", "a"), (3, "now name the red planet again", "a"),
        (4, "質問です。日本で一番高い山は何ですか、答えてください", "b"), (5, "日本の山は高い", "b"), (6, None, None), (7, "", "a"),
    ]
    found = decontamination.matches(make_docs(rows), items)
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found.collect()) == [(1, 1, 1, 1.0), (3, 2, 1, 1.0), (4, 3, 4, 1.0)]
    assert sorted(r.doc_id for r in decontamination.drop_matching(make_docs(rows), items).collect()) == [2, 5, 6, 7]


@pytest.mark.parametrize("others", [0, 400])
def test_more_labels_never_remove_a_telling_word(spark, others):
    # Made-up labels: "grim" always stands in rejected texts, "odd<n>" words come in with other documents.
    rows = [(["grim", "the"], 1.0)] * 12 + [(["the", "calm"], 0.0)] * 40
    rows += [([f"odd{n // 2}", "the"], float(n % 40 < 2)) for n in range(others * 2)]
    table = spark.createDataFrame(rows, "__tokens array<string>, __y0 double")
    assert "grim" in toxicity._telling_words(table, 1)
