"""Run a job in Spark and its reference SQL in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("hiring_requests", "provider_activity", "registry_responses")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 1e-9, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, sql: str, folder: str, limit_diff: int = 5):
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = rows(got, cols), rows(want, cols)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    return diffs[:limit_diff]


def _same(x, y, tol=1e-6) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                return False
        elif u != v:
            return False
    return True
