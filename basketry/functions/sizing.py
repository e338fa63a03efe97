"""Broadcast only what is proven small.

A broadcast copies a table to every executor, so it must stay bounded however
large the facts grow. ``bounded_broadcast`` counts the candidate once and hints
a broadcast only under a row limit; above it the join falls back to a shuffle
join chosen by the planner (and adaptive execution may still pick broadcast at
runtime from real sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A product catalog (six narrow columns, tens of MB at this many rows) or a
# one-row total fits every executor; a customer or receipt table does not.
DEFAULT_MAX_BROADCAST_ROWS = 500_000

_counts: dict[tuple, int] = {}


def row_count(df: DataFrame, key: str | None = None) -> int:
    """Row count of ``df``; with a ``key`` (such as the table's path) it is remembered
    for the session, so a dimension is counted once however many jobs use it."""
    if key is None:
        return df.count()
    memo = (id(df.sparkSession), key)
    if memo not in _counts:
        _counts[memo] = df.count()
    return _counts[memo]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, key: str | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count(df, key) <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for a global aggregate, which has exactly one row by construction."""
    return F.broadcast(df)
