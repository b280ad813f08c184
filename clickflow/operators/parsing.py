"""Line parsers for the raw log tables.

Every parser keeps the input columns, adds typed columns and a
``reject_reason`` column (null when the line parsed).  ``accepted`` and
``rejected`` split that one projection into the clean rows and the quarantine,
so a line is always in exactly one of them.  A strict job can instead call
``fail_on_reject`` to stop at the first bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.parse import decimal_number, text_time_utc, whole_number
from clickflow.functions.text import java_trim, split_all

REASON = "reject_reason"


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull())


def fail_on_reject(parsed: DataFrame, columns, label: str = "line") -> DataFrame:
    """Keep ``columns`` but make the job fail when any row was rejected.

    The check is a filter, which column pruning never removes, so even a
    bare ``count()`` fails on a bad line.
    """
    msg = F.concat(F.lit(f"unparsable {label}: "), F.col(REASON))
    guard = F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(F.raise_error(msg).cast("boolean"))
    return parsed.where(guard).select(*columns)


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row, whatever filters follow.

    The columns come out of a one-row generator, and filters on generator
    output are not pushed below it, so the optimizer cannot copy the
    expressions into every later predicate (it otherwise inlines them, and a
    parse used by three filters runs three times).
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    out = df.select("*", F.inline(F.array(F.struct(packed.alias("__once")))))
    return out.select(*[F.col(c) for c in df.columns],
                      *[F.col(f"__once.{n}").alias(n) for n in exprs])


def _first_reason(*pairs) -> Column:
    expr = None
    for cond, text in reversed(pairs):
        expr = F.when(cond, F.lit(text)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


# --------------------------------------------------------------------------- app events

PRODUCT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
])

APP_EVENT_FIELDS = [
    ("device", T.StringType()), ("deviceType", T.StringType()), ("os", T.StringType()),
    ("event", T.StringType()), ("net", T.StringType()), ("channel", T.StringType()),
    ("uid", T.StringType()), ("nu", T.StringType()), ("nu2", T.StringType()),
    ("ip", T.StringType()), ("time", T.LongType()), ("version", T.StringType()),
    ("province", T.StringType()), ("city", T.StringType()), ("product", PRODUCT_SCHEMA),
]
_CORRUPT = "_corrupt_record"
APP_EVENT_JSON_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in APP_EVENT_FIELDS] + [T.StructField(_CORRUPT, T.StringType())])

APP_EVENT_COLUMNS = ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "nu2",
                     "ip", "time", "version", "province", "city", "category", "product"]


def parse_app_events(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON event lines with a fixed schema.

    A line is an event when it is one JSON object whose fields have the
    declared types.  ``nu`` and ``nu2`` may be numbers or quoted whole numbers;
    absent or null means 0, anything else rejects the line.  Values are kept
    exactly as written; ``product`` is flattened to ``category`` and
    ``product`` (its name).  Unknown fields are ignored.
    """
    j = F.from_json(F.col(line_col), APP_EVENT_JSON_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    # The parser stops at the end of the first object; as a list, the line must hold that alone.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(line_col), F.lit("]"))) == 1
    # Parsed once per line (see evaluate_once): measured 5x faster than letting
    # the optimizer copy the parse into every later filter.
    with_json = evaluate_once(raw, __j=j, __alone=alone)
    nu_raw, nu2_raw = F.col("__j.nu"), F.col("__j.nu2")
    nu_i, nu2_i = whole_number(nu_raw, 32), whole_number(nu2_raw, 32)
    reason = _first_reason(
        (F.col(line_col).isNull() | (F.col(line_col) == ""), "empty line"),
        (F.col("__j").isNull() | F.col(f"__j.{_CORRUPT}").isNotNull()
         | ~F.coalesce(F.col("__alone"), F.lit(False)), "not one JSON object"),
        (nu_raw.isNotNull() & nu_i.isNull(), "nu is not a whole number"),
        (nu2_raw.isNotNull() & nu2_i.isNull(), "nu2 is not a whole number"),
    )
    fields = []
    for name, _ in APP_EVENT_FIELDS:
        if name == "product":
            fields.append(F.col("__j.product.category").alias("category"))
            fields.append(F.col("__j.product.name").alias("product"))
        elif name == "nu":
            fields.append(F.coalesce(nu_i, F.lit(0)).alias("nu"))
        elif name == "nu2":
            fields.append(F.coalesce(nu2_i, F.lit(0)).alias("nu2"))
        else:
            fields.append(F.col(f"__j.{name}").alias(name))
    return with_json.select(*[F.col(c) for c in raw.columns], *fields, reason.alias(REASON))


def app_events(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that are events."""
    return accepted(parse_app_events(raw, line_col))


# --------------------------------------------------------------------------- traffic

def parse_traffic(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``time,domain,traffic`` lines.

    At least three comma-separated fields, each trimmed of characters up to
    U+0020; time a whole number of epoch ms, traffic a decimal (``NaN``
    allowed); domain kept as written; further fields ignored.
    """
    parts = split_all(F.col(line_col), ",")
    parsed = evaluate_once(raw, __n=F.size(parts),
                           time=whole_number(java_trim(F.get(parts, 0))),
                           domain=java_trim(F.get(parts, 1)),
                           traffic=decimal_number(java_trim(F.get(parts, 2))))
    reason = _first_reason(
        (F.col("__n") < 3, "fewer than 3 fields"),
        (F.col("time").isNull(), "time is not a whole number"),
        (F.col("traffic").isNull(), "traffic is not a number"),
    )
    return parsed.select(*raw.columns, "time", "domain", "traffic", reason.alias(REASON))


def traffic_records(raw: DataFrame, line_col: str = "line") -> DataFrame:
    return accepted(parse_traffic(raw, line_col))


def positive(traffic: Column) -> Column:
    """Amount greater than zero; NaN is not (Spark orders NaN above every number)."""
    return (traffic > 0) & ~F.isnan(traffic)


# --------------------------------------------------------------------------- timed keys

def parse_ticks(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``key,yyyy-MM-dd HH:mm:ss`` lines: key trimmed (case kept), time strict UTC."""
    parts = split_all(F.col(line_col), ",")
    parsed = evaluate_once(raw, __n=F.size(parts), key=java_trim(F.get(parts, 0)),
                           ts=text_time_utc(java_trim(F.get(parts, 1))))
    reason = _first_reason(
        (F.col("__n") < 2, "fewer than 2 fields"),
        (F.col("ts").isNull(), "time is not yyyy-MM-dd HH:mm:ss"),
    )
    return parsed.select(*raw.columns, "key", "ts", reason.alias(REASON))


def tick_times(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Key before the first comma and the whole remainder read as a time.

    ``key`` is null for a line without a comma; ``ts`` is null unless the
    remainder (trimmed) is exactly a valid time.
    """
    line = F.col(line_col)
    has_comma = F.instr(line, ",") > 0
    key = F.when(has_comma, java_trim(F.substring_index(line, ",", 1)))
    rest = F.when(has_comma, F.expr(f"substr({line_col}, instr({line_col}, ',') + 1)"))
    return raw.select("*", key.alias("key"), text_time_utc(java_trim(rest)).alias("ts"))


# --------------------------------------------------------------------------- timed words

def parse_word_events(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``word,n,epoch_ms`` lines; ``n`` is ignored, word trimmed (case kept)."""
    parts = split_all(F.col(line_col), ",")
    time_text = java_trim(F.get(parts, 2))
    parsed = evaluate_once(raw, __n=F.size(parts), word=java_trim(F.get(parts, 0)),
                           time=whole_number(time_text), time_text=time_text)
    reason = _first_reason(
        (F.col("__n") < 3, "fewer than 3 fields"),
        (F.col("time").isNull(), "time is not a whole number"),
    )
    return parsed.select(*raw.columns, "word", "time", "time_text", reason.alias(REASON))


# --------------------------------------------------------------------------- numbers

def parse_numbers(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """One 32-bit signed whole number per line, trimmed of characters up to U+0020."""
    parsed = evaluate_once(raw, value=whole_number(java_trim(F.col(line_col)), 32))
    reason = F.when(F.col("value").isNull(), F.lit("not a 32-bit whole number"))
    return parsed.select(*raw.columns, "value", reason.alias(REASON))


# --------------------------------------------------------------------------- purchases

MONEY = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_purchases(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``time,user_id,book,money`` lines.

    Time is an untrimmed whole number of epoch ms, user_id is kept as written,
    money is a decimal after trimming; field 3 and later fields are ignored.
    """
    parts = split_all(F.col(line_col), ",")
    money_txt = java_trim(F.get(parts, 3))
    parsed = evaluate_once(raw, __n=F.size(parts), time=whole_number(F.get(parts, 0)),
                           user_id=F.get(parts, 1),
                           money=F.when(money_txt.rlike(MONEY), money_txt.try_cast("double")))
    reason = _first_reason(
        (F.col("__n") < 4, "fewer than 4 fields"),
        (F.col("time").isNull(), "time is not a whole number"),
        (F.col("money").isNull(), "money is not a decimal"),
    )
    return parsed.select(*raw.columns, "time", "user_id", "money", reason.alias(REASON))


# --------------------------------------------------------------------------- people

def parse_people(raw: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """``name;age;job`` lines of files whose line 1 is a header.

    The header line and empty lines are skipped (they are neither rows nor
    rejects).  A row needs exactly three fields, untrimmed, with a 32-bit whole
    number age.
    """
    line = F.col(line_col)
    body = raw.where((F.col(line_no_col) != 1) & (line != ""))
    parts = split_all(line, ";")
    parsed = evaluate_once(body, __n=F.size(parts), name=F.get(parts, 0),
                           age=whole_number(F.get(parts, 1), 32), job=F.get(parts, 2))
    reason = _first_reason(
        (F.col("__n") != 3, "not exactly 3 fields"),
        (F.col("age").isNull(), "age is not a 32-bit whole number"),
    )
    return parsed.select(*raw.columns, "name", "age", "job", reason.alias(REASON))


__all__ = [
    "REASON", "accepted", "rejected", "fail_on_reject", "parse_app_events", "app_events",
    "parse_traffic", "traffic_records", "positive", "parse_ticks", "tick_times",
    "parse_word_events", "parse_numbers", "parse_purchases", "parse_people", "evaluate_once",
]
