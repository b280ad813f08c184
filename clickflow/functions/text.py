"""String column functions with the semantics of the log producers.

The producers split and trim the way the JVM string library does:

* ``trim`` removes every character up to and including U+0020 from both ends,
  not just spaces.
* ``split`` drops *trailing* empty strings but keeps leading and inner ones;
  an empty input yields one empty string.

All functions return ``Column`` expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: the set a JVM ``String.trim`` removes.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Blank: only white space (the inputs carry space, tab, vertical tab, CR, LF, FF).
BLANK_PATTERN = r"^[\s\x0B\p{javaWhitespace}\p{IsWhite_Space}]*\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Trim characters U+0000..U+0020 from both ends."""
    return F.btrim(col_of(c), F.lit(JAVA_TRIM_CHARS))


def is_blank(c) -> Column:
    """True when the value is null, empty or white space only."""
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def java_split(c, delimiter: str) -> Column:
    """Split like the JVM: trailing empty fields dropped, an empty input gives [""].

    ``delimiter`` is a literal string (not a pattern).
    """
    c = col_of(c)
    pattern = re.escape(delimiter)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def split_all(c, delimiter: str) -> Column:
    """Split keeping every field, trailing empty ones included."""
    return F.split(col_of(c), re.escape(delimiter), -1)


def tokenize(c, delimiter: str = ",", lower: bool = True, trim: bool = True) -> Column:
    """Tokens of a line as an array, with optional lower-casing and trimming.

    Dropping of empty or blank tokens is left to the caller (it needs the
    original positions, see ``operators.text.explode_tokens``).
    """
    tokens = java_split(c, delimiter)
    if lower or trim:
        def per_token(t):
            if lower:
                t = F.lower(t)
            if trim:
                t = java_trim(t)
            return t
        tokens = F.transform(tokens, per_token)
    return tokens
