import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import collocations as C


def brute_force(rows, top=2000):
    """Every phrase counted directly, in plain Python."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        covered = {part for p, a in held.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in held.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture()
def texts():
    """Made-up texts: few words, a repeated passage, a very common pair, odd characters."""
    rng = random.Random(4)
    words = ["Ab", "b", "é", "Éd", "x\x1cy", "la", "|", "日本"]
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randrange(60))), rng.choice(["xx", "yy", None])) for _ in range(200)]
    rows += [(f"{rng.choice(words)} {passage}! la la la la", "xx") for _ in range(15)] + [("in the " * 500, "yy"), (None, "xx"), ("", None), (" . ", "zz")]
    return rows


def test_phrases_equal_brute_force(spark, texts, monkeypatch):
    df = spark.createDataFrame([(*row, "n", 1) for row in texts], "text string, lang string, word string, n long").repartition(4)
    for top in (2000, 5):
        assert sorted(tuple(r) for r in C.collocations(df, top=top).collect()) == brute_force(texts, top)
    assert C.collocations(df.where("false")).count() == 0
    # Many small buckets, and the edges of common pairs spread over them.
    monkeypatch.setattr(C, "BUCKET_BYTES", 3_000)
    assert sorted(tuple(r) for r in C.collocations(df).collect()) == brute_force(texts)
