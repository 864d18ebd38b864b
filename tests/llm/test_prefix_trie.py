import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tessera.llm.prefix_trie import RangeMinimum, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, key string"


def brute_force(rows, more=()):
    """The trie by walking every prefix of every conversation."""
    convs = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in rows:
        convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for *_, r, t in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: [b for b in below[node] if len(b) == len(node) + 1] for node in members}
    return sorted(
        (
            min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), len(children[node]),
            sum(not children[b] for b in below[node]),
            sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below[node] if b),
            sha256(",".join(map(str, sorted(c for c in held if len(paths[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, held in members.items()
    )


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_trie_equals_brute_force_across_blocks(spark):
    # Made-up conversations of few different turns, so that many share prefixes or are equal.
    rng = random.Random(3)
    rows = []
    for c in range(150):
        depth = rng.choice([1, 2, 3, 6, 25 if c < 3 else 4])
        rows += [(c * 40_000, t, rng.choice("ua"), rng.choice(["é", "bb"]) if t < 4 else "c", "x", "y") for t in range(depth)]
    more = [7, 8, 40_000]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long")
    want = brute_force(rows, more)
    for block in (1 << 17, 3):
        assert found(prefix_trie(df, ids, block=block)) == want


def test_odd_conversations(spark):
    # Made-up turns: nulls anywhere, repeated rows and turn numbers, an empty text, a very long one.
    rows = [
        (1, None, None, None, "x", None), (1, 0, "u", "a", None, None), (1, 0, "u", "a", None, None), (1, 0, "a", "b", None, None),
        (2, 5, "", "", None, None), (3, 1, "u", "word " * 50_000, None, None), (-4, 1, "u", None, None, None), (5, 1, "", "", None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(df)) == brute_force(rows)
    assert found(prefix_trie(df.where("conv_id = 3"))) == brute_force([rows[5]])
    assert prefix_trie(df.where("false")).count() == 0
    alone = spark.createDataFrame([(9,), (10,)], "conv_id long")
    assert found(prefix_trie(df.where("false"), alone)) == brute_force([], [9, 10])


def test_range_minimum_searches():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 100):
        values = rng.integers(0, 9, size)
        table = RangeMinimum(values)
        at, bound = np.repeat(np.arange(size), 10), np.tile(np.arange(10), size)
        last, following = table.last_below(at, bound), table.next_below(at, bound)
        for a, b, x, y in zip(at, bound, last, following):
            assert x == max((i for i in range(a + 1) if values[i] < b), default=-1)
            assert y == min((i for i in range(a + 1, size) if values[i] < b), default=size)
        start, end = np.array([(i, j) for i in range(size) for j in range(i + 1, size + 1)]).T
        assert table.minimum(start, end).tolist() == [values[i:j].min() for i, j in zip(start, end)]
