import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, token_files

END = 2


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(pieces, docs, window):
    """Every token lies in exactly one place, sequences have no gap and only powers of two are short."""
    left, held = Counter(docs), defaultdict(dict)
    for p in pieces:
        held[p.sequence_id][p.offset] = bytes(p.tokens)
        assert len(p.tokens) == 4 * p.length
    flat = []
    for n, found in sorted(held.items()):
        at = 0
        for offset, tokens in sorted(found.items()):
            assert offset == at
            at += len(tokens) // 4
        assert at == window or at & (at - 1) == 0
        flat.append(at)
    assert sorted(held) == list(range(len(held)))
    assert sum(size < window for size in flat) <= window.bit_length()
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id, p.source, p.doc_tokens].append((p.start, p.length, bytes(p.tokens)))
    for (doc_id, source, size), parts in by_doc.items():
        same = [tokens for (i, s, tokens) in left.elements() if (i, s, len(tokens) // 4) == (doc_id, source, size)]
        assert sum(length for _, length, _ in parts) == size * len(same)
        if len(same) == 1:
            assert b"".join(tokens for _, _, tokens in sorted(parts)) == same[0]


def test_odd_rows_are_packed_whole(make_docs, odd_rows, tokenizer):
    own = Tokenizer.from_str(tokenizer)
    docs = [(i, s, np.array([*own.encode(t or "", add_special_tokens=False).ids, END], "<u4").tobytes()) for i, t, s in odd_rows]
    encoded = packing.encode(make_docs(odd_rows), tokenizer, END)
    assert Counter((r.doc_id, r.source, bytes(r.tokens)) for r in encoded.collect()) == Counter(docs)
    check(packing.pack(encoded, window=256, piece=64).collect(), docs, 256)
    assert packing.pack(encoded.where("false")).count() == 0


def test_windows_hold_the_sources_in_proportion(spark):
    # Made-up ids: one source holds a third of all tokens, one document is very long.
    rng = np.random.default_rng(5)
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", int(rng.integers(1, 90))) for i in range(3000)] + [(9000, "s1", 6000), (9001, None, 2000)]
    docs = [(i, s, rng.integers(3, 999, n).astype("<u4").tobytes()) for i, s, n in rows]
    encoded = spark.createDataFrame(docs, "doc_id long, source string, tokens binary").repartition(5)
    pieces = packing.pack(encoded, window=1024, piece=128).collect()
    check(pieces, docs, 1024)
    total, mix = Counter(), defaultdict(Counter)
    for p in pieces:
        total[p.source] += p.length
        mix[p.sequence_id][p.source] += p.length
    full = [m for m in mix.values() if sum(m.values()) == 1024]
    for source, held in total.items():
        share = 1024 * held / sum(total.values())
        # The pieces at both ends of a window may belong to its neighbours' rounds.
        assert all(abs(m[source] - share) <= 2 * 128 + share / 4 for m in full), source
    again = packing.pack(encoded.repartition(3), window=1024, piece=128).collect()
    assert sorted(map(str, again)) == sorted(map(str, pieces))


def test_given_weights_and_padding(spark):
    docs = [(i, s, np.full(64, i + 3, "<u4").tobytes()) for i, s in enumerate(["a"] * 60 + ["b"] * 20 + ["c"] * 3)]
    encoded = spark.createDataFrame(docs, "doc_id long, source string, tokens binary")
    pieces = packing.pack(encoded, {"a": 1, "b": 1}, window=256).collect()
    check(pieces, docs, 256)
    first = [p for p in pieces if p.sequence_id < 10]
    assert Counter(p.source for p in first) == {"a": 20, "b": 20}
    # A source without a weight comes last.
    assert {p.sequence_id for p in pieces if p.source == "c"} <= {20, 21}
    short = spark.createDataFrame([(0, 0, 3, b"\1\0\0\0" * 3), (1, 0, 2, b"\1\0\0\0" * 2)], "sequence_id long, offset long, length long, tokens binary")
    assert {r.sequence_id: len(r.tokens) // 4 for r in packing.sequences(short, 0, 8).collect()} == {0: 8, 1: 2}


def test_encoder_remembers_no_more_words_than_asked(tokenizer):
    encoder = token_files.WordEncoder(tokenizer, cached=300)
    texts = [f"word{n} other{n}" for n in range(2_000)]
    plain = Tokenizer.from_str(tokenizer)
    want = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(encoder.encode(texts)) == want
    # The words of one more group of texts may be on top.
    most = 300 + 2 * token_files.TOGETHER
    assert len(encoder.known) <= most + 1 and len(encoder.pieces.known) <= 2 * most
