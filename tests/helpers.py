"""Comparing a Spark result with a SQL result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "ratings", "item_meta", "submitted_ratings", "copy_picks",
    "train_requests", "upload_files", "upload_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def sql_frame(data_dir: str, sql: str) -> Result:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: Result, tol: float = 1e-6):
    """Multiset equality of rows, floats compared to ``tol``."""
    cols = spark_df.columns
    assert expected.columns == cols, (expected.columns, cols)
    a = _sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()])
    b = _sorted([tuple(_norm(v) for v in r) for r in expected.rows])
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol, (x, y)
            else:
                assert u == v, (x, y)
