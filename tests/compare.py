"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUTS = ("receipt_lines", "products", "loyalty_members", "restaurant_orders", "campaigns", "campaign_stores")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows; returns the row count."""
    got_cols = spark_df.columns
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs:\n spark {g}\n duck  {w}"
    return len(got)
