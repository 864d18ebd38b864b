import itertools
import math
import random
from collections import Counter

import pytest

from tessera.operators import best_path as P

# Made-up dictionary and texts; the Han strings need not be real phrases.
WORDS = [("研究", 100), ("生命", 100), ("起源", 100), ("研究生", 10), ("命", None), ("生", 0), ("生命起", 90), ("spark", 7)]


def lexicon(spark):
    return spark.createDataFrame([(w, f, None) for w, f in WORDS], "word string, freq long, tag string")


def brute_force(run):
    freq = {w: max(f or 1, 1) for w, f in WORDS}
    cost = lambda w: round(round(math.log(sum(freq.values()) / freq.get(w, 1)), 6) * 1e6)
    cuts = []
    for n in range(len(run)):
        for at in itertools.combinations(range(1, len(run)), n):
            words = [run[a:b] for a, b in zip((0, *at), (*at, len(run)))]
            if all(len(w) == 1 or w in freq for w in words):
                cuts.append((sum(map(cost, words)), len(words), [-len(w) for w in words], words))
    return min(cuts)[3]


@pytest.mark.parametrize("max_inline", [100, 0])
def test_best_path_equals_brute_force(spark, max_inline):
    rng = random.Random(2)
    runs = ["研究生命起源"] + ["".join(rng.choices("研究生命起源日", k=rng.randint(1, 9))) for _ in range(40)]
    rows = [(i, run) for i, run in enumerate(runs)] + [(90, f"<b>Spark3</b>{runs[0]}，OK {runs[1]}"), (91, None), (92, ""), (93, "研究生命起源" * 3000)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: r.words for r in P.add_best_words(df, "text", "words", lexicon(spark), max_inline).collect()}
    assert got[0] == ["研究", "生命", "起源"]
    assert all(got[i] == brute_force(run) for i, run in enumerate(runs))
    assert got[90] == ["spark3", *got[0], "ok", *got[1]] and got[91] == got[92] == []
    assert "".join(got[93]) == rows[-1][1]


def test_new_words_equal_brute_force(spark):
    rng = random.Random(6)
    hidden = ["甲乙", "丙丁戊", "研究"]
    texts = ["".join(rng.choice(hidden + list("子丑寅卯辰巳午未")) for _ in range(30)) + rng.choice(["", "。甲乙"]) for _ in range(40)]
    runs = [run for text in texts for run in text.split("。") if run]
    count, sides = Counter(), {}
    for run in runs:
        for i in range(len(run)):
            for word in {run[i : i + n] for n in range(1, 5) if i + n <= len(run)}:
                count[word] += 1
                before, after = sides.setdefault(word, (Counter(), Counter()))
                before[run[i - 1] if i else ""] += 1
                after[run[i + len(word) : i + len(word) + 1]] += 1
    total, want = sum(map(len, runs)), {}
    for word, n in count.items():
        if len(word) > 1 and n >= 10 and word != "研究":
            cohesion = min(math.log(n * total / (count[word[:k]] * count[word[k:]])) for k in range(1, len(word)))
            freedom = min(-sum(c / n * math.log(c / n) for c in side.values()) for side in sides[word])
            if round(cohesion, 6) >= 1.5 and round(freedom, 6) >= 1:
                want[word] = (n, pytest.approx(cohesion, abs=2e-6), pytest.approx(freedom, abs=2e-6))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: (r.n, r.cohesion, r.freedom) for r in P.new_words(df, "text", lexicon(spark), min_cohesion=1.5).collect()}
    assert got == want and {"甲乙", "丙丁戊"} <= set(got)


def test_texts_keep_their_own_words_when_handed_on_in_parts(spark):
    df = spark.range(0, 2 * P.CUT_TEXTS + 7, 1, 1).selectExpr("id", "concat('研究生命起源 n', id) AS text")
    got = {r.id: r.words for r in P.add_best_words(df, "text", "words", lexicon(spark)).collect()}
    assert got == {i: ["研究", "生命", "起源", f"n{i}"] for i in range(2 * P.CUT_TEXTS + 7)}


def test_new_words_cut_the_texts_once_and_keep_rare_characters_whole(spark):
    rng = random.Random(2)
    # Made-up texts; the first character of the hidden word takes two UTF-16 units.
    texts = ["".join(rng.choice(["\U00020000乙", *"子丑寅卯辰巳午未"]) for _ in range(30)) for _ in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = P.new_words(df, "text", lexicon(spark), min_cohesion=1.5)
    assert "lower(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.word: r.n for r in found.collect()}["\U00020000乙"] == sum(t.count("乙") for t in texts)
