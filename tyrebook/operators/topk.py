"""Top-k rows per group.

``row_number() <= k`` over a partitioned window is planned by Spark as a
partial ``WindowGroupLimit`` before the exchange, so at most k rows per group
and input partition are shuffled, followed by the final limit.  Ties must be
broken by the caller's order columns so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order_cols`` order, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
