"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import io
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination,
    language_id,
    mixing,
    order_minhash,
    repeats,
    secrets,
    shard_table,
    simhash_groups,
    token_files,
    toxicity,
)
from tessera.llm.components import components


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_shard_table_is_even_and_stable():
    shards = [f"s{n}" for n in range(20)]
    owner = shard_table.fill_table(shards, 2003)
    assert max(Counter(owner).values()) - min(Counter(owner).values()) <= 1
    fewer = shard_table.fill_table(shards[:-1], 2003)
    moved = sum(a != b for a, b in zip(owner, fewer, strict=True) if a != 19)
    assert moved < 0.1 * 2003
    with pytest.raises(ValueError):
        shard_table.fill_table(shards, 2000)


def test_equal_keys_share_a_shard(make_docs, odd_rows):
    placed = shard_table.place(make_docs(odd_rows), "doc_id", ["a", "b", "c"], spread_nulls_by=["text"]).collect()
    assert len(placed) == len(odd_rows)
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1
    assert all(r.shard in "abc" for r in placed)


def test_mix_reaches_targets(make_docs):
    rng = random.Random(1)
    rows = [(n, prose(n, rng.randrange(1, 60)), rng.choice(["a", "b", "c", None])) for n in range(400)]
    got = mixing.mix(make_docs(rows), (5, 2, 1)).select("doc_id", "source", "mix.*").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 2
    # The rule as stated: share by weight, stop at twice the size, share the excess again.
    weights, want, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in want]
        level = left / sum(weights[s] for s in free)
        full = [s for s in free if level * weights[s] > 2 * sizes[s]]
        if not full:
            want |= {s: level * weights[s] for s in free}
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 0.02 * target[s]


def test_mix_reaches_targets_with_a_dominating_document(make_docs):
    # In every source one document has a third of the words.
    rows = [(100 * s + n, prose(100 * s + n, 5 + n % 10 if n else 450), f"s{s:02}") for s in range(12) for n in range(100)]
    got = mixing.mix(make_docs(rows), (1,), total_share=0.6).groupBy("source")
    got = got.agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target")).collect()
    assert len(got) == 12
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in got)


def test_mix_takes_documents_as_often_as_their_weights_say(make_docs):
    # 300 sources with the same 40 documents each are 300 draws.
    weights = [0.1, 0.3, 0.5, 1.0]
    rows = [(n % 40, f"{weights[n % 4]} " * 10, f"s{n // 40}") for n in range(300 * 40)]
    by_text = F.split("text", " ")[0].cast("double")
    capped = [3.2 * w / 0.9 for w in weights[:3]] + [2.0]  # the heaviest stop at two copies
    for share, want in ((0.4, [0.4 * w / 0.475 for w in weights]), (1.3, capped), (2.0, [2.0] * 4)):
        mixed = mixing.mix(make_docs(rows), (1,), total_share=share, doc_weight=by_text)
        got = mixed.groupBy(by_text.alias("w")).agg(F.avg("mix.copies").alias("copies"), F.max("mix.copies").alias("most"))
        got = {r.w: r for r in got.collect()}
        assert [got[w].copies for w in weights] == pytest.approx(want, abs=0.03)
        assert max(r.most for r in got.values()) <= 2


def test_components_of_a_long_path(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, 101), (101, 102)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(41)} | {100: 100, 101: 100, 102: 100}


def test_simhash_groups_equal_brute_force(make_docs):
    texts = [prose(n, 80) for n in range(60)]
    texts += [t.replace("w1 ", "x ", 1) for t in texts[:30]] + texts[:5] + [None, "", "one"]
    docs = make_docs([(n, t, "a") for n, t in enumerate(texts)])
    prints = simhash_groups.fingerprints(docs)
    got = {r.doc_id: r.component_id for r in prints.join(simhash_groups.group(prints), "print").collect()}
    own = [simhash_groups.fingerprint(t, 4, 42) & (2**64 - 1) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(own):
            root[i] = min(root[j] for j, b in enumerate(own) if (a ^ b).bit_count() <= 4)
    assert got == dict(enumerate(root))
    assert simhash_groups.keep_one(docs).count() == len(set(root))


def test_tree_finds_every_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 40, np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ np.uint64(1 << b) ^ np.uint64(1 << 2 * b) for b in (1, 9, 31)]]))
    found = {(min(a, b), max(a, b)) for x, y in simhash_groups.BKTree(prints).links(4) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    every = {(i, j) for j in range(len(prints)) for i in range(j) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 4}
    assert found == every


def test_token_file_round_trip():
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream)
    for doc_id, tokens in ((3, b"abcd"), (None, b""), (9, b"efgh" * 1000)):
        writer.add(doc_id, tokens)
    writer.finish()
    file = token_files.TokenFile(stream)
    assert file.ids == [3, None, 9] and file.find(9) == [b"efgh" * 1000] and file.tokens(1) == b""
    damaged = bytearray(stream.getvalue())
    damaged[12] ^= 1
    with pytest.raises((ValueError, token_files.zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(bytes(damaged))).tokens(0)


def test_repeats_equal_brute_force(make_docs):
    rng = random.Random(3)
    passage = prose("p", 60)
    texts = [prose(n, rng.randrange(5, 200)) for n in range(25)]
    texts = [t[: len(t) // 2] + passage[rng.randrange(50) :] + t[len(t) // 2 :] if n % 3 else t for n, t in enumerate(texts)]
    texts += [texts[4], "é" * 300, None, "", passage + passage]
    got = {r.doc_id: r for r in repeats.remove_repeats(make_docs([(n, t, "a") for n, t in enumerate(texts)])).collect()}
    seen = set()
    for n, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.WIDTH + 1):
            string = data[at : at + repeats.WIDTH]
            if string in seen:
                covered[at : at + repeats.WIDTH] = True
            seen.add(string)
        assert got[n].kept == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert got[n].n_spans == (np.diff(covered.astype(int), prepend=0) == 1).sum()


def test_secrets(make_docs):
    # All credentials here are made up for the test.
    key = "Zk3vQ9xR7tLp2WmY8sHd5NfB"
    text = f'é token = "abc123" Secret:abc Password=token:abcdefgh {"0a" * 13} {key} ordinary_identifier_name2 AKIA{"Q7" * 9}'
    parts = "first second order table number name value reader writer identify ordinary option random matter".split()
    names = [f"{a}_{b}{n % 4 or ''}" for n, (a, b) in enumerate(itertools.permutations(parts, 2))]
    docs = make_docs([(1, text, "a"), (2, None, "a"), *[(n, " ".join(names[n::37]), "a") for n in range(3, 40)]])
    found = {r.doc_id: r for r in secrets.find(docs, secrets.train(docs)).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1].base] == [
        ("assign", 'token = "abc123'),
        ("hex", "0a" * 13),
        ("access", "AKIA" + "Q7" * 9),
    ]
    assert [text[s.start : s.end] for s in found[1].added] == [key]
    assert found[2].base == [] and all(not found[n].added for n in range(3, 40))


def test_secrets_of_letters_alone(make_docs):
    # Made-up keys of random letters, among made-up names that are as long.
    rng = random.Random(4)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=20)) for _ in range(100)]
    parts = "first second order table number name value reader writer identify ordinary option random matter".split()
    names = [a + "_" * (n % 2) + b for n, (a, b) in enumerate(itertools.permutations(parts, 2))]
    long_names = ["_".join(three) for three in itertools.permutations(parts[:7], 3)]
    docs = make_docs([(1, " ".join(keys), "a"), (2, " ".join(long_names), "a"), (3, " ".join(names), "a")])
    found = {r.doc_id: r.added for r in secrets.find(docs, secrets.train(docs.where("doc_id = 3"))).collect()}
    assert len(found[1]) >= 98
    assert not found[2] and not found[3]


def test_fingerprints_follow_edits(spark):
    text = prose("a", 400, 5000)
    words = text.split()
    few = " ".join("x" if n % 100 == 50 else w for n, w in enumerate(words))
    half = " ".join(words[:200]) + " " + prose("b", 200, 5000)
    rows = [(text, text), (text, few), (text, half), (text, prose("c", 400, 5000)), (None, ""), ("one", "one"), ("one", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    near = order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))
    same, small, large, other, blank, one, gone = [r[0] for r in df.select(near).collect()]
    assert same == blank == one == 1 and gone == 0
    assert 1 > small > large > other


def test_fingerprints_follow_edits_without_spaces(spark):
    # Made-up texts: random characters of a script, and a random line of data.
    alphabets = ["".join(map(chr, range(0x4E00, 0x5200))), "".join(map(chr, range(0x0E01, 0x0E2F))), "abcdefghijklmnopqrstuvwxyz0123456789"]
    texts = ["".join(random.Random(n).choices(letters, k=600)) for n, letters in enumerate(alphabets)]
    others = ["".join(random.Random(9 + n).choices(letters, k=600)) for n, letters in enumerate(alphabets)]
    rows = [(t, t[5] + t, t[:300] + t[301:], o) for t, o in zip(texts, others, strict=True)]
    df = spark.createDataFrame(rows, "text string, inserted string, deleted string, other string")
    prints = df.select(*[order_minhash.fingerprint(F.col(c)).alias(c) for c in df.columns])
    for r in prints.select(*[order_minhash.likeness(F.col("text"), F.col(c)).alias(c) for c in df.columns[1:]]).collect():
        assert r.inserted > 0.8 and r.deleted > 0.8 and r.other < 0.1


def test_next_document_in_every_range(make_docs):
    rows = [(n * 7 % 101, f"t{n * 7 % 101}", "a") for n in range(101)]
    got = order_minhash.with_next(make_docs(rows).select("doc_id", "text"), ["text"], 5).collect()
    assert {r.doc_id: r.next.text for r in got} == {n: f"t{(n + 1) % 101}" for n in range(101)}
    assert len(got) == 101


def test_decontamination(spark, make_docs):
    item = prose("item", 60, 5000)
    words = item.split()
    near = " ".join("x" if n == 30 else w for n, w in enumerate(words))
    far = " ".join("x" if n % 12 == 5 else w for n, w in enumerate(words))
    around = prose("around", 50, 5000)
    docs = make_docs([(1, f"{around} {item} {around}", "a"), (2, f"{around} {near}", "a"), (3, f"{around} {far}", "a"), (4, around, "a"), (5, None, "a")])
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.matches(docs, items).collect()}
    assert set(got) == {1, 2} and got[1].similarity == 1 and got[1].start == 50
    assert got[2].similarity == pytest.approx(51 / 61)
    assert {r.doc_id for r in decontamination.drop_matching(docs, items).collect()} == {3, 4, 5}


def test_toxicity_chain_on_unseen_documents(spark, make_docs):
    # "vile" and "nasty" stand for toxic words.
    rows = [(n, prose(n, 30) + (" vile nasty" if n % 5 == 0 else ""), "a") for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 5 != 0), int(n % 5 == 0)) for n in range(300)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit(make_docs(rows), labels, ("quality", "toxic"))
    got = chain.score(make_docs(rows[300:]), out="size").select("doc_id", toxicity.rejected("size").alias("bad")).collect()
    assert all(r.bad == (r.doc_id % 5 == 0) for r in got) and len(got) == 100


def test_language_models_on_unseen_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["да", "не", "мо"]}

    def text(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(8))

    rows = [(n, text(lang, n), lang) for n in range(60) for lang in syllables]
    models = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(n, text(lang, n), lang) for n in range(100, 120) for lang in syllables] + [(1, None, "und"), (2, "12 + 3", "und")]
    got = language_id.predict(spark.createDataFrame(new, "doc_id long, text string, lang string"), models).collect()
    assert [r.lang_pred for r in got] == [lang for *_, lang in new]
    # Probabilities of the next symbol add up to one after any context.
    sums = np.exp(models.shorter.reshape(-1, language_id.SYMBOLS, 3)).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, make_docs, odd_rows, empty):
    docs = make_docs([] if empty else odd_rows)
    rows = 0 if empty else len(odd_rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.fit(docs, labels, ("quality", "toxic")).score(docs).count() == rows
    assert mixing.repeat_rows(mixing.mix(docs, (5, 2, 1))).columns == [c for c in docs.columns if c != "mix"]
    kept = simhash_groups.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == (0 if empty else 3)
    assert decontamination.drop_matching(docs, items).count() == rows
    assert repeats.remove_repeats(docs).count() == rows
    assert secrets.find(docs, secrets.train(docs)).count() == rows
    assert order_minhash.with_next(docs.select("doc_id", "text"), ["text"], 3).count() == rows
    assert docs.select(order_minhash.fingerprint(F.col("text"))).count() == rows
    assert language_id.predict(docs, language_id.fit(docs)).count() == rows
