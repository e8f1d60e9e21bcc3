"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

from pyspark.sql import Row


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-12 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def rows_of_sql(base_dir, sql):
    con = duck(base_dir)
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_same(df, base_dir, sql, ordered=False):
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    con = duck(base_dir)
    want = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b
