"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "discipline_ranking", "major", "college_major", "all_college_major", "class_major",
    "school_sheet", "home_pages", "profile_cells", "profile_queries", "similarity_requests",
)


def run_duckdb(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), digits) + 0.0
    except Exception:
        pass
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, digits: int = 8):
    """Same multiset of rows, floats compared after rounding to ``digits`` decimals."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = run_duckdb(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = sorted((tuple(_norm(x, digits) for x in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in d_rows), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
