"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def sorted_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(root: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def assert_matches_sql(df, root: str, sql: str):
    rel = duck(root).execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = sorted_rows(rel.fetchall())
    assert df.columns == expected_cols
    got = sorted_rows(df.collect())
    assert len(got) == len(expected)
    assert got == expected
