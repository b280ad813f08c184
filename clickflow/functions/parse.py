"""Strict, null-on-failure parsers for numbers and times held in text.

Each parser returns null for text that is not exactly a value of the type, so a
caller can either drop those rows (lenient), route them to a quarantine, or
fail the job (strict, see ``operators.parsing.fail_on_reject``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import col_of

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Decimal as the JVM double parser reads it in these logs: digits with an
# optional fraction, optional exponent, or NaN / Infinity.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|^[+-]?(?:NaN|Infinity)\z"
TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def whole_number(c, bits: int = 64) -> Column:
    """Text that is exactly a signed whole number in range, else null."""
    c = col_of(c)
    target = "bigint" if bits == 64 else "int"
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(target))


def decimal_number(c) -> Column:
    """Text that is exactly a decimal number (NaN allowed) as a double, else null."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def text_time_utc(c, pattern_regex: str = TEXT_TIME) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; null unless the text is exactly a valid time.

    Second 61, impossible dates, a ``T`` separator or trailing text all give
    null.  The zone is fixed in the text, so the session time zone does not
    matter.
    """
    c = col_of(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(pattern_regex), parsed)
