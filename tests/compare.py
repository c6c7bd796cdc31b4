"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from railprice.sources.tables import CAPTURE_TABLES, table_path


def duck(data_dir: str):
    con = duckdb.connect()
    for name in CAPTURE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date, str, int)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(actual, expected, columns):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df, sql: str, data_dir: str):
    """The Spark DataFrame holds exactly the rows of the DuckDB statement."""
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    assert sorted(df.columns) == sorted(names), f"{df.columns} vs {names}"
    actual = rows_of(df, names)
    assert_same_rows(actual, expected, names)
    return len(actual)
