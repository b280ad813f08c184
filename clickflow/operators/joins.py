"""Lookups against a side table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, key: str, side: DataFrame, flag_col: str = "known") -> DataFrame:
    """Add ``flag_col``: whether ``df[key]`` equals some ``side[key]`` exactly.

    Spark ships the side's distinct keys to every task if they turn out small
    when the query runs, and shuffles both sides otherwise.
    """
    keys = (side.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
            .withColumn("__hit", F.lit(True)))
    joined = df.join(keys, df[key] == keys["__k"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(F.col("__hit"), F.lit(False)).alias(flag_col))
