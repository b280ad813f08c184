"""Multi-input operators: union of same-shaped inputs, keeping duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name; duplicates are kept (no shuffle)."""
    if not dfs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def connect_map(left: DataFrame, left_cols, right: DataFrame, right_cols) -> DataFrame:
    """Map two inputs of different shapes to one shape, then concatenate.

    ``left_cols`` and ``right_cols`` are lists of column expressions with the
    same output names.
    """
    return left.select(*left_cols).unionByName(right.select(*right_cols))
