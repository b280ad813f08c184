"""Running (prefix) aggregates in arrival order that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; with a key holding a third of the data, or with no key at all, that task
is the whole job.  Here the order column is cut into a two-level hierarchy of
fixed-width ranges:

* blocks of ``block_width`` consecutive ``seq`` values (at most that many rows,
  because ``seq`` is unique), and
* groups of ``fanout`` consecutive blocks.

The input is read once and shuffled once, by (key, block):

1. a window per ``(key, block)`` gives each row its running value inside the
   block;
2. an aggregation of those same windowed rows gives one total per
   ``(key, block)`` (Spark reuses the shuffle of step 1, see the comment
   there);
3. totals per ``(key, group)`` and an exclusive running total over groups per
   key run on a table ``block_width * fanout`` times smaller than the ``seq``
   span; a window per ``(key, group)`` turns them into one offset per block;
4. the block offsets (one row per block) are joined back on (key, block),
   which is how the rows are already partitioned, so the rows stay put.

Keys are wrapped in a struct, which is never null and compares nulls as
equal, so the join is null-safe and still matches the rows' partitioning.  The
plan is lazy (no statistics pass).  Sums, counts, maxima and minima are
associative, so the result equals the sequential one (floating-point sums may
differ from a left-to-right loop in the last bits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_WIDTH = 1 << 20
DEFAULT_FANOUT = 1 << 10

_K, _B1, _B2 = "__key", "__b1", "__b2"


def _floor_div(c, width: int):
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("bigint")


def _contribution(kind: str, value):
    """Per-row value whose running sum/max/min is the requested aggregate."""
    if kind == "count":
        return F.when(value.isNotNull(), F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return value


def _merge(kind: str):
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind]


def _combine(kind: str, offset, within):
    if kind in ("sum", "count"):
        return F.coalesce(offset, F.lit(0)) + F.coalesce(within, F.lit(0))
    return F.greatest(offset, within) if kind == "max" else F.least(offset, within)


def running(df: DataFrame, order_col, keys=(), aggs: dict | None = None,
            exclusive: bool = False, block_width: int | None = None,
            fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Add running aggregates per ``keys`` in ascending ``order_col``.

    ``aggs`` maps an output column name to ``(kind, value)`` where kind is one
    of ``sum``, ``count``, ``max``, ``min`` and value a column name or
    expression.  With ``exclusive`` the current row is left out (rows before
    it only); sums and counts are then 0, and maxima/minima null, for the
    first row of a key.  ``order_col`` (a name, or a list of names ordered
    lexicographically) must be unique within a key; blocks are cut on its
    first column, which must be a whole number.
    """
    keys = list(keys)
    aggs = aggs or {}
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    width = block_width or DEFAULT_BLOCK_WIDTH
    specs = [(name, kind, f"__c{i}") for i, (name, (kind, _v)) in enumerate(aggs.items())]
    contribs = [_contribution(kind, F.col(v) if isinstance(v, str) else v).alias(tmp)
                for (_name, kind, tmp), (_n, (_k, v)) in zip(specs, aggs.items())]
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0))

    tagged = df.select("*", key.alias(_K), _floor_div(F.col(order_cols[0]), width).alias(_B1), *contribs)
    shuffled = tagged.repartition(_K, _B1)

    # 1. running value inside each (key, block).  The remaining orderable
    # columns follow the (unique) order columns in the sort: that changes no
    # order, but makes both uses of these rows (here and the block totals
    # below) need the same shuffled columns, so Spark reuses the one shuffle
    # instead of reading and parsing the input a second time.
    orderable = (T.AtomicType,)
    tie_breakers = [f.name for f in df.schema.fields
                    if f.name not in order_cols and isinstance(f.dataType, orderable)]
    frame_end = -1 if exclusive else 0
    inner = (Window.partitionBy(_K, _B1).orderBy(*order_cols, *tie_breakers)
             .rowsBetween(Window.unboundedPreceding, frame_end))
    rows = shuffled.select(*df.columns, _K, _B1, *[F.col(tmp).alias(f"{tmp}_c") for _, _k, tmp in specs],
                           *[_merge(kind)(F.col(tmp)).over(inner).alias(tmp) for _, kind, tmp in specs])

    # 2. one total per (key, block), from the same windowed rows
    blocks = (rows.groupBy(_K, _B1)
              .agg(*[_merge(kind)(F.col(f"{tmp}_c")).alias(tmp) for _, kind, tmp in specs])
              .withColumn(_B2, _floor_div(F.col(_B1), fanout)))

    # 3. offsets: earlier groups of the key, then earlier blocks of the group
    groups = blocks.groupBy(_K, _B2).agg(*[_merge(kind)(F.col(tmp)).alias(tmp) for _, kind, tmp in specs])
    over_groups = Window.partitionBy(_K).orderBy(_B2).rowsBetween(Window.unboundedPreceding, -1)
    group_off = groups.select(_K, _B2, *[_merge(kind)(F.col(tmp)).over(over_groups).alias(f"{tmp}_g")
                                         for _, kind, tmp in specs])
    over_blocks = Window.partitionBy(_K, _B2).orderBy(_B1).rowsBetween(Window.unboundedPreceding, -1)
    in_group = blocks.select(_K, _B1, _B2, *[_merge(kind)(F.col(tmp)).over(over_blocks).alias(f"{tmp}_b")
                                            for _, kind, tmp in specs])
    block_off = in_group.join(group_off, [_K, _B2], "left").select(
        _K, _B1, *[_combine(kind, F.col(f"{tmp}_g"), F.col(f"{tmp}_b")).alias(f"{tmp}_off")
                   for _, kind, tmp in specs])

    # 4. join the block offsets back to the rows (already partitioned by key and block)
    joined = rows.join(block_off, [_K, _B1], "left")
    return joined.select(*df.columns, *[_combine(kind, F.col(f"{tmp}_off"), F.col(tmp)).alias(name)
                                        for name, kind, tmp in specs])


def previous_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prev_max",
                 block_width: int | None = None, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Add the greatest ``value_col`` among rows with smaller ``order_col``.

    Null for the first row and while no earlier row has a value.  This is the
    per-row event-time watermark of a stream replayed in arrival order.
    """
    return running(df, order_col, (), {out_col: ("max", value_col)}, exclusive=True,
                   block_width=block_width, fanout=fanout)
