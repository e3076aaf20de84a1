"""Top-k per group.

``row_number`` over a window followed by ``rank <= n`` lets the planner insert
a partial group limit before the shuffle (WindowGroupLimit), so each map
task sends at most ``n`` rows per group however large or skewed the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str | Column], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order breaks ties)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))
