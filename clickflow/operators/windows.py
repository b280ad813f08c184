"""Tumbling and sliding window aggregation on epoch-millisecond time columns.

A sliding window of ``size`` every ``slide`` puts each row in ``size / slide``
windows.  For small fan-outs each row is expanded into its windows and reduced
at once by map-side partial aggregation (one shuffle).  For large fan-outs
(more than ``PANE_FANOUT`` windows per row) and decomposable aggregates
(count, sum, max, min), rows are first reduced per pane (one ``slide``-long
slice) and only the pane results are fanned out, so raw rows are never
multiplied by a large factor.  Logs arrive roughly in time order, so a pane's
rows sit in few input splits and the extra stage only pays off for large
fan-outs (measured: 5 windows per row is faster expanded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.windows import duration_ms, floor_to, window_starts

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
PANE_FANOUT = 6
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def assign_windows(df: DataFrame, time_col: str, size, slide=None,
                   start_col: str = "win_start", end_col: str = "win_end") -> DataFrame:
    """One row per (row, window containing it), with epoch-ms bounds."""
    size_ms = duration_ms(size)
    slide_ms = duration_ms(slide) if slide else size_ms
    if slide_ms == size_ms:
        start = floor_to(F.col(time_col), size_ms)
        out = df.withColumn(start_col, start)
    else:
        out = df.withColumn(start_col, F.explode(window_starts(F.col(time_col), size_ms, slide_ms)))
    return out.withColumn(end_col, F.col(start_col) + F.lit(size_ms))


def windowed_agg(df: DataFrame, keys, time_col: str, size, slide=None, aggs: dict | None = None,
                 start_col: str = "win_start", end_col: str = "win_end",
                 pane_preaggregate: bool | None = None) -> DataFrame:
    """Aggregate per ``keys`` and window.

    ``aggs`` maps output names to ``(kind, column)`` with kind in count, sum,
    max, min (``("count", None)`` counts rows).  Only windows holding rows
    appear.  Output columns: keys, window bounds, aggregates.
    """
    keys = list(keys)
    aggs = aggs or {"cnt": ("count", None)}
    size_ms = duration_ms(size)
    slide_ms = duration_ms(slide) if slide else size_ms

    def first_level(kind, c):
        if kind == "count":
            return F.count(F.lit(1)) if c is None else F.count(c)
        return _AGG[kind](c)

    fan_out = size_ms // slide_ms if size_ms % slide_ms == 0 else 0
    if pane_preaggregate is None:
        pane_preaggregate = fan_out > PANE_FANOUT
    if pane_preaggregate and fan_out > 1:
        panes = (df.withColumn("__pane", floor_to(F.col(time_col), slide_ms))
                 .groupBy(*keys, "__pane")
                 .agg(*[first_level(k, c).alias(n) for n, (k, c) in aggs.items()]))
        starts = F.array(*[F.col("__pane") - F.lit(i * slide_ms) for i in range(fan_out)])
        expanded = panes.withColumn(start_col, F.explode(starts))
        result = expanded.groupBy(*keys, start_col).agg(
            *[_MERGE[k](F.col(n)).alias(n) for n, (k, _c) in aggs.items()])
    else:
        rows = assign_windows(df, time_col, size_ms, slide_ms, start_col, "__end")
        result = rows.groupBy(*keys, start_col).agg(
            *[first_level(k, c).alias(n) for n, (k, c) in aggs.items()])
    result = result.withColumn(end_col, F.col(start_col) + F.lit(size_ms))
    return result.select(*keys, start_col, end_col, *aggs.keys())


def windowed_count(df: DataFrame, keys, time_col: str, size, slide=None,
                   count_col: str = "cnt", **kwargs) -> DataFrame:
    """Row count per ``keys`` and window."""
    return windowed_agg(df, keys, time_col, size, slide, {count_col: ("count", None)}, **kwargs)
