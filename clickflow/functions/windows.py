"""Epoch-aligned event-time windows on millisecond columns.

Windows are half-open ``[start, start + size)`` and start at every multiple of
``slide`` since the epoch.  Working on epoch milliseconds (``bigint``) keeps the
arithmetic exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import col_of


# Milliseconds per duration unit, by the names and abbreviations accepted.
_UNIT_MS = {
    "ms": 1, "milli": 1, "millis": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1_000, "sec": 1_000, "secs": 1_000, "second": 1_000, "seconds": 1_000,
    "m": 60_000, "min": 60_000, "mins": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(value) -> int:
    """Accept ``int`` milliseconds or text such as ``'5 minutes'``, ``'10 s'``, ``'250 ms'``."""
    if isinstance(value, int):
        return value
    amount, unit = str(value).strip().split(None, 1)
    unit = unit.strip().lower()
    if unit not in _UNIT_MS:
        raise ValueError(f"unknown duration unit in {value!r}")
    return int(float(amount) * _UNIT_MS[unit])


def floor_to(t_ms, step_ms: int) -> Column:
    """Greatest multiple of ``step_ms`` not above ``t_ms`` (also for negative times)."""
    t = col_of(t_ms)
    return t - F.pmod(t, F.lit(step_ms))


def window_starts(t_ms, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the starts of every window containing ``t_ms``, latest first."""
    slide_ms = slide_ms or size_ms
    t = col_of(t_ms)
    count = -(-size_ms // slide_ms)
    last = floor_to(t, slide_ms)
    starts = F.array(*[last - F.lit(i * slide_ms) for i in range(count)])
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t)


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a ``timestamp``; null outside the years 1 to 9999."""
    millis = col_of(c)
    return F.timestamp_millis(F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis))


def ts_to_millis(c) -> Column:
    """A ``timestamp`` to epoch milliseconds."""
    return F.unix_millis(col_of(c))


def utc_text(ts, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp in UTC whatever the session time zone is."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), fmt)
