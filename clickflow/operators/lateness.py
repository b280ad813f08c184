"""Event-time lateness of rows replayed in arrival order.

A stream's event-time watermark at a row is ``m - delay`` where ``m`` is the
greatest event time among rows that arrived earlier.  A window ``[s, e)`` has
closed for a row when ``e <= m - delay``; with allowed lateness ``L`` the row is
still accepted (late but allowed) while ``e + L > m - delay``.

``m`` is computed with ``operators.prefix.previous_max``: blocks of arrivals,
block maxima prefix-combined, joined back, so no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.prefix import previous_max

ON_TIME, ALLOWED, DROPPED = "on_time", "allowed", "dropped"


def with_watermark_before(df: DataFrame, seq: str, time_col: str, out_col: str = "m",
                          **prefix_kwargs) -> DataFrame:
    """Add ``out_col``: greatest ``time_col`` among earlier arrivals (null if none)."""
    return previous_max(df, seq, time_col, out_col, **prefix_kwargs)


def window_closed(win_end: Column, m: Column, delay_ms: int = 0) -> Column:
    """True when the watermark ``m - delay`` has reached the window end."""
    return m.isNotNull() & (win_end <= m - F.lit(delay_ms))


def lateness_status(win_end: Column, m: Column, delay_ms: int = 0, lateness_ms: int = 0) -> Column:
    """``on_time``, ``allowed`` (window closed but within lateness) or ``dropped``."""
    wm = m - F.lit(delay_ms)
    return (F.when(m.isNull(), F.lit(ON_TIME))
            .when(win_end + F.lit(lateness_ms) <= wm, F.lit(DROPPED))
            .when(win_end <= wm, F.lit(ALLOWED))
            .otherwise(F.lit(ON_TIME)))
