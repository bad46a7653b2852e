"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("projects", "tasks", "dependencies", "task_inputs", "dependency_inputs", "scenarios", "task_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_key(row):
    return repr(row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=rows_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=rows_key)


def diff(a, b, limit=5):
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return only_a, only_b
