"""Pairs of (job, reference SQL) from the library, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from campusflow.operators import  payroll


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> dict:
    out: dict = {}
    for r in rows:
        key = tuple(norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out
