"""Joins against lookup tables of checked size.

A lookup side is broadcast only after its row count has been checked against
a bound; beyond the bound the join is left to the planner (a shuffle join,
with AQE splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (catalogues, track lists, lexicons, per-day targets) up to this
# many rows are broadcast. A few hundred thousand short rows stay well under
# a few tens of megabytes per executor.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """The row count if it is at most ``limit``, else None (reads at most limit + 1 rows)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, limit) is not None else df


def collect_if_small(df: DataFrame, limit: int) -> list | None:
    """All rows of a lookup table when it has at most ``limit`` rows, else None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def kept_lookup(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A lookup table kept in memory for the many batches of a stream; a small one in one partition.

    Otherwise each batch would read a few rows in as many tasks as the table's shuffle had.
    """
    return (df.coalesce(1) if row_count_at_most(df, limit) is not None else df).persist()
