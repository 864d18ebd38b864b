import hashlib
import re

from tessera.llm import secrets


def test_many_spans_keep_their_places(spark):
    # Made-up keys: more of them in one text than one block of spans holds, some next to random tokens.
    hexes = [hashlib.md5(str(n).encode()).hexdigest() for n in range(700)]
    text = " ".join(f"é {h}" if n % 3 else f"{'Zq7x' * 5}{n} token={h[:9]}" for n, h in enumerate(hexes))
    row = secrets.find(spark.createDataFrame([(text,)], "text string"), [1.0] * len(secrets.ALPHABET) ** 2).first()
    want = [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text)] + [(m.start(), m.end(), "assign") for m in re.finditer("token=[0-9a-f]+", text)]
    assert [(s.start, s.end, s.kind) for s in row.base] == sorted(want)
    assert [(s.start, s.end) for s in row.added] == [m.span() for m in re.finditer(r"(Zq7x){5}\d+", text)]
