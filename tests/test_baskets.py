import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import baskets as B


def parsed(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "basket_id long, items string")
    return B.parse_baskets(df)


def test_parse_items_odd_lines(spark):
    got = {r.basket_id: r.items for r in parsed(spark, [None, "", "  1  1 2", "01 1 01", "b a"]).collect()}
    assert got == {0: [], 1: [], 2: ["1", "2"], 3: ["01", "1"], 4: ["b", "a"]}


def test_three_basket_golden(spark):
    baskets = parsed(spark, ["1 2 5", "1 2 3 5", "1 2"])
    model = B.fit_fpgrowth(baskets, 0.5, 0.6)
    itemsets = {tuple(r.items): r.freq for r in B.frequent_itemsets(model).collect()}
    assert itemsets == {
        ("1",): 3, ("2",): 3, ("1", "2"): 3,
        ("5",): 2, ("1", "5"): 2, ("2", "5"): 2, ("1", "2", "5"): 2,
    }
    rules = {(tuple(r.antecedent), r.consequent): round(r.confidence, 6) for r in B.association_rules(model).collect()}
    assert rules == {
        (("1",), "2"): 1.0, (("2",), "1"): 1.0, (("5",), "1"): 1.0, (("5",), "2"): 1.0,
        (("1", "5"), "2"): 1.0, (("2", "5"), "1"): 1.0,
        (("1",), "5"): round(2 / 3, 6), (("2",), "5"): round(2 / 3, 6), (("1", "2"), "5"): round(2 / 3, 6),
    }
    completed = B.complete_baskets(baskets, B.association_rules(model)).orderBy("basket_id")
    assert [r.prediction for r in completed.collect()] == [[], [], ["5"]]


def brute_force(sets, min_count):
    freq = {}
    for k in itertools.count(1):
        level = Counter()
        for s in sets:
            for combo in itertools.combinations(sorted(s), k):
                if k == 1 or all(frozenset(c) in freq for c in itertools.combinations(combo, k - 1)):
                    level[frozenset(combo)] += 1
        level = {c: n for c, n in level.items() if n >= min_count}
        if not level:
            return freq
        freq.update(level)


def test_itemsets_rules_and_completion_match_brute_force(spark, monkeypatch):
    import random

    rng = random.Random(7)
    lines = []
    for _ in range(400):
        items = [str(rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9])) for _ in range(rng.randint(0, 6))]
        lines.append(" ".join(items) if items else rng.choice([None, "", "  "]))
    baskets = parsed(spark, lines)
    model = B.fit_fpgrowth(baskets, 0.05, 0.3)
    sets = [frozenset(r.items) for r in baskets.collect()]
    want = brute_force(sets, math.ceil(0.05 * len(sets)))
    got = {frozenset(r.items): r.freq for r in B.frequent_itemsets(model).collect()}
    assert got == want
    rules = B.association_rules(model)
    for r in rules.collect():
        x, y = frozenset(r.antecedent), r.consequent
        assert abs(r.confidence - want[x | {y}] / want[x]) < 1e-12
        assert abs(r.lift - r.confidence / (want[frozenset([y])] / len(sets))) < 1e-9
    monkeypatch.setattr(B, "MAX_INLINE_RULES", 10**6)
    inline = {r.basket_id: r.prediction for r in B.complete_baskets(baskets, rules).collect()}
    monkeypatch.setattr(B, "MAX_INLINE_RULES", 0)
    joined = {r.basket_id: r.prediction for r in B.complete_baskets(baskets, rules).collect()}
    monkeypatch.setattr(B, "MAX_BROADCAST_RULE_ITEMS", 0)
    shuffled = {r.basket_id: r.prediction for r in B.complete_baskets(baskets, rules).collect()}
    assert inline == joined == shuffled
    rule_list = [(frozenset(r.antecedent), r.consequent) for r in rules.collect()]
    for b, s in zip(range(len(lines)), sets):
        assert inline[b] == sorted({y for x, y in rule_list if x <= s} - s)


def test_pairs_in_basket(spark):
    df = spark.createDataFrame([(["b", "a", "c"],), ([],), (["x"],)], "items array<string>")
    got = [sorted((p.item_a, p.item_b) for p in r[0]) for r in df.select(B.pairs_in_basket(F.col("items"))).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_closed_itemsets_keep_every_frequency(spark):
    # Made-up baskets in which some items only come together; '01' and '1' differ.
    lines = ["1 2 3", "1 2 3", "1 2", "01 4", "01 4", "4", "1 2 3 4"]
    parsed = B.parse_baskets(spark.createDataFrame(list(enumerate(lines)), "basket_id long, items string"))
    itemsets = B.frequent_itemsets(B.fit_fpgrowth(parsed, 0.1, 0.5))
    every = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    closed = {tuple(r["items"]): r["freq"] for r in B.closed_itemsets(itemsets).collect()}
    assert closed == {s: f for s, f in every.items() if not any(set(s) < set(t) and f == g for t, g in every.items())}
    assert len(closed) < len(every)
    assert all(f == max(g for t, g in closed.items() if set(s) <= set(t)) for s, f in every.items())


def test_hundreds_of_rules_complete_baskets_without_a_shuffle(spark):
    baskets = parsed(spark, ["1 2", "2 3 9", None])
    rules = spark.createDataFrame([([str(i)], str(i + 1)) for i in range(300)], "antecedent array<string>, consequent string")
    completed = B.complete_baskets(baskets, rules)
    assert "Exchange" not in completed._jdf.queryExecution().executedPlan().toString()
    assert {r.basket_id: r.prediction for r in completed.collect()} == {0: ["3"], 1: ["10", "4"], 2: []}
