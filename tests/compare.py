"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, absolute: float = 1e-9):
    """Spark rows equal the statement's rows as multisets (columns by name, floats with tolerance)."""
    names, expected = duckdb_rows(data_dir, sql)
    assert sorted(spark_df.columns) == sorted(names), (spark_df.columns, names)
    actual = [tuple(_norm(r[c]) for c in names) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows from Spark, {len(expected)} expected"
    actual.sort(key=_key)
    expected.sort(key=_key)
    bad = [
        (a, e)
        for a, e in zip(actual, expected)
        if not all(_close(x, y, rel, absolute) for x, y in zip(a, e))
    ]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
