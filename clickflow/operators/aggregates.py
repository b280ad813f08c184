"""Keyed aggregates that depend on arrival order, and changelogs.

All of them are single ``groupBy`` aggregations with map-side partial
aggregation (``max_by``/``min_by`` combine partially), so a hot key costs one
partial row per task, not a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.prefix import running


def sum_keep_last(df: DataFrame, key, value: str, seq: str, keep, out: str | None = None) -> DataFrame:
    """Sum ``value`` per key; the ``keep`` columns come from the latest row."""
    keys = [key] if isinstance(key, str) else list(key)
    keep = [keep] if isinstance(keep, str) else list(keep)
    kept = [F.max_by(c, seq).alias(c) for c in keep]
    return df.groupBy(*keys).agg(*kept, F.sum(value).alias(out or value))


def sum_keep_first(df: DataFrame, key, value: str, seq: str, keep, out: str | None = None) -> DataFrame:
    """Sum ``value`` per key; the ``keep`` columns come from the first-arriving row."""
    keys = [key] if isinstance(key, str) else list(key)
    keep = [keep] if isinstance(keep, str) else list(keep)
    kept = [F.min_by(c, seq).alias(c) for c in keep]
    return df.groupBy(*keys).agg(*kept, F.sum(value).alias(out or value))


def latest_per_key(df: DataFrame, key, seq: str, columns=None) -> DataFrame:
    """One row per key: the row with the greatest ``seq`` (a replacing table's merge)."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(seq)).alias("__row")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def changelog_of_sum(df: DataFrame, key: str, value: str, seq: str, out: str = "traffics",
                     **running_kwargs) -> DataFrame:
    """Retract/add changelog of a running per-key sum, in arrival order.

    A row of a key seen before emits ``(step 1, is_add false, old sum)`` and
    ``(step 2, is_add true, new sum)``; the first row of a key emits only
    ``(step 1, is_add true, sum)``.
    """
    prev = running(df, seq, [key], {"__prev": ("sum", value), "__n": ("count", value)},
                   exclusive=True, **running_kwargs)
    seen = F.col("__n") > 0
    new_sum = F.when(seen, F.col("__prev") + F.col(value)).otherwise(F.col(value))
    entries = F.when(
        seen,
        F.array(F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"), F.col("__prev").alias(out)),
                F.struct(F.lit(2).alias("step"), F.lit(True).alias("is_add"), new_sum.alias(out))),
    ).otherwise(F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), new_sum.alias(out))))
    return (prev.select(F.col(seq), F.col(key), F.inline(entries))
            .select(seq, "step", "is_add", key, out))
