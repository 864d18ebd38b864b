"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "news_articles", "corpus_lines", "lexicon", "categories", "ratings", "films",
    "profiles_json", "feed_files", "baskets",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A hashable, comparable form; floats stay floats (compared with a tolerance)."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-300) for x, y in zip(a, b))


def compare(df, data_dir: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows, columns in the DataFrame's order.

    Non-float values must be equal; floats may differ by ``rel`` relative
    error, since both engines sum in parallel in an order of their own.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    index = [cols.index(c) for c in df.columns]
    got_rows = [tuple(_norm(v) for v in row) for row in df.collect()]
    want_rows = [tuple(_norm(r[i]) for i in index) for r in expected]
    if len(got_rows) != len(want_rows):
        return False, f"got {len(got_rows)} rows, want {len(want_rows)}"
    got, want = {}, {}
    for rows, into in ((got_rows, got), (want_rows, want)):
        for row in rows:
            exact, floats = _split(row)
            into.setdefault(exact, []).append(floats)
    if Counter({k: len(v) for k, v in got.items()}) != Counter({k: len(v) for k, v in want.items()}):
        extra = [k for k in got if len(got[k]) != len(want.get(k, []))][:3]
        missing = [k for k in want if len(want[k]) != len(got.get(k, []))][:3]
        return False, f"rows differ; extra {extra}; missing {missing}"
    for key, floats in got.items():
        pending = sorted(want[key])
        for value in sorted(floats):
            match = next((i for i, w in enumerate(pending) if _close(value, w, rel)), None)
            if match is None:
                return False, f"float mismatch for {key}: {value} not in {pending[:3]}"
            pending.pop(match)
    return True, f"{len(got_rows)} rows equal"
