"""Helpers shared by the tests: the tables folder, DuckDB views over it,
row comparison and a union-find for linked groups."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

TABLES = ["loglines", "textlines", "words", "text_files", "windowed_counts", "count_updates",
          "consumer_offsets", "events", "documents", "pages"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def row_bag(pdf) -> Counter:
    """The rows of a pandas frame as a multiset of normalised tuples."""
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None))


def assert_same_rows(got, want) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = row_bag(got), row_bag(want)
    only_got, only_want = a - b, b - a
    assert not only_got and not only_want, (
        f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {list(only_got)[:3]}; "
        f"only in SQL: {list(only_want)[:3]}")


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = defaultdict(list)
    for n, v in edges:
        if n is None or v is None:
            continue
        find(n)
        by_via[v].append(n)
    for nodes in by_via.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}
