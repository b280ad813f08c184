"""Top-N and first-N per group.

Both use ``row_number() <= n`` over a partitioned window; Spark plans this as
a ``WindowGroupLimit`` that keeps at most ``n`` rows per group in each task
*before* the shuffle, so a huge group never travels whole.  Ties are broken by
the explicit order columns, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols, order_cols, n: int, rank_col: str = "rnk") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (row_number, not rank)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_n_per_group(df: DataFrame, group_cols, order_col: str, n: int = 2) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` in each group."""
    ranked = top_n(df, group_cols, [F.col(order_col).asc()], n, "__rn")
    return ranked.drop("__rn")
