"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pandas as pd

INPUT_TABLES = ("clickstream", "purchases", "attributed_purchases")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NaT:
        return None
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference."""
    ca, cb = collections.Counter(a), collections.Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"{sum((ca - cb).values())} rows only in first, {sum((cb - ca).values())} only in second;"
            f" first-only sample {only_a}; second-only sample {only_b}")
