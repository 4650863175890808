"""Comparing a DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["movies", "links", "users", "ratings", "tags", "rating_changes", "airports", "airport_lines"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:19]
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_multiset(df.collect())
    want = rows_multiset(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
