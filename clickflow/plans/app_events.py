"""Reports over the mobile-app JSON event log.

Every report takes either the raw log (``log_seq``, ``line``, ...) or the typed
event table that ingestion writes (``streaming.ingest``: one column per field,
partitioned by event date).  Raw lines are parsed with a fixed schema
(``operators.parsing.parse_app_events``) and malformed lines are left out; the
typed table is used as it is, so a deployment that ingests once reads only
the columns each report needs instead of parsing JSON again per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.windows import floor_to, millis_to_ts
from clickflow.operators.lateness import window_closed, with_watermark_before
from clickflow.operators.parsing import APP_EVENT_COLUMNS, REASON, accepted, parse_app_events, rejected
from clickflow.operators.prefix import running
from clickflow.operators.ranking import top_n
from clickflow.operators.windows import assign_windows, windowed_count

STARTUP = "startup"


def app_events(log: DataFrame) -> DataFrame:
    """Typed events of a raw log (parsed) or of an ingested event table (as is)."""
    if "event" in log.columns:
        return log
    return accepted(parse_app_events(log))


def is_startup():
    """``event`` exactly ``startup``; null never matches."""
    return F.col("event") == F.lit(STARTUP)


def not_startup():
    """Every event except exactly ``startup``; null events are kept."""
    return ~F.col("event").eqNullSafe(F.lit(STARTUP))


def product_events(raw: DataFrame) -> DataFrame:
    """Non-startup events that name a product and carry an event time."""
    ev = app_events(raw)
    return ev.where(not_startup() & F.col("product").isNotNull() & F.col("time").isNotNull())


def windowed_product_counts(raw: DataFrame, size="5 minutes", slide="1 minute") -> DataFrame:
    """Rows per (event, category, product, sliding window), bounds in epoch ms."""
    ev = product_events(raw).select("event", "category", "product", "time")
    counts = windowed_count(ev, ["event", "category", "product"], "time", size, slide)
    return counts.select("event", "category", "product", "cnt", "win_start", "win_end")


def rank_products(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products per (event, category, window): count desc, product asc."""
    ranked = top_n(counts, ["event", "category", "win_start"],
                   [F.col("cnt").desc(), F.col("product").asc()], n)
    return ranked.select("event", "category", "product", "cnt", "win_start", "win_end",
                         F.col("rnk").cast("int").alias("rnk"))


def top_products(raw: DataFrame, size="5 minutes", slide="1 minute", n: int = 3) -> DataFrame:
    """The ``n`` most frequent products per event type, category and window."""
    return rank_products(windowed_product_counts(raw, size, slide), n)


def top_products_watermarked(log: DataFrame, size="5 minutes", slide="1 minute", n: int = 3,
                             delay_ms: int = 20_000) -> DataFrame:
    """Top products where a row counts only in windows still open when it arrived.

    Rows arrive in ``log_seq`` order, and every event with a time moves the watermark
    on.  Windows close 1 ms early.
    """
    timed = (app_events(log).where(F.col("time").isNotNull())
             .select("log_seq", "event", "category", "product", "time"))
    arrived = with_watermark_before(timed, "log_seq", "time").where(not_startup() & F.col("product").isNotNull())
    rows = assign_windows(arrived, "time", size, slide).where(~window_closed(F.col("win_end") - 1, F.col("m"), delay_ms))
    return rank_products(rows.groupBy("event", "category", "product", "win_start", "win_end")
                         .agg(F.count(F.lit(1)).alias("cnt")), n)


def format_product_counts(counts: DataFrame) -> DataFrame:
    """Tab-separated text lines of windowed product counts; null written as ``null``."""
    cols = ["event", "category", "product", "cnt", "win_start", "win_end"]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return counts.select(F.concat_ws("\t", *parts).alias("line"))


# --------------------------------------------------------------------------- launches

def startups(raw: DataFrame) -> DataFrame:
    return app_events(raw).where(is_startup())


def launches_by_os_and_newness(raw: DataFrame) -> DataFrame:
    """Startup events (not distinct users) per os and new-user flag."""
    return startups(raw).groupBy("os", "nu").agg(F.count(F.lit(1)).alias("cnt"))


def new_user_launches_by_os(raw: DataFrame) -> DataFrame:
    """Startup events of new users (nu = 1) per os."""
    return (startups(raw).where(F.col("nu") == 1)
            .groupBy("os").agg(F.count(F.lit(1)).alias("cnt")))


def launches_by_newness(raw: DataFrame) -> DataFrame:
    """Startup events per new-user flag."""
    return startups(raw).groupBy("nu").agg(F.count(F.lit(1)).alias("cnt"))


def launch_running_counts(raw: DataFrame, **running_kwargs) -> DataFrame:
    """Running count of startups per (os, nu), one row per startup in log order."""
    ev = startups(raw).select("log_seq", "os", "nu")
    out = running(ev, "log_seq", ["os", "nu"], {"running_cnt": ("count", F.lit(1))},
                  **running_kwargs)
    return out.select("log_seq", "os", "nu", F.col("running_cnt").cast("bigint").alias("running_cnt"))


def startups_by_os_hourly(raw: DataFrame) -> DataFrame:
    """Startups per event-time hour, os and nu."""
    ev = startups(raw).where(F.col("time").isNotNull())
    hourly = ev.groupBy(floor_to(F.col("time"), 3_600_000).alias("hour_ms"), "os", "nu") \
               .agg(F.count(F.lit(1)).alias("cnt"))
    return hourly.select(millis_to_ts("hour_ms").alias("hour_start"), "os", "nu", "cnt")


def non_startup_events(raw: DataFrame) -> DataFrame:
    """Every event except exactly ``startup`` (null and other spellings kept)."""
    return (app_events(raw).where(not_startup())
            .select("log_seq", "event", "os", "uid", "time", "category", "product"))


def new_user_startups(raw: DataFrame) -> DataFrame:
    """Startup events of new users; a null field never matches."""
    return (app_events(raw).where(is_startup() & (F.col("nu") == 1))
            .select("log_seq", "os", "uid", "time"))


# --------------------------------------------------------------------------- ingestion

def ingest_events(raw: DataFrame) -> DataFrame:
    """Typed event rows: log_seq and the 15 fields with product flattened."""
    return accepted(parse_app_events(raw)).select("log_seq", *APP_EVENT_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines that are not events, unchanged, with the reason."""
    return rejected(parse_app_events(raw)).select(
        "log_seq", "source_file", "line", F.col(REASON).alias("reason"))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct line text: first log_seq and number of copies."""
    return raw.groupBy("line").agg(F.min("log_seq").alias("first_log_seq"),
                                   F.count(F.lit(1)).alias("copies"))


# --------------------------------------------------------------------------- jobs over a table folder

def _log(spark, data_dir):
    from clickflow.session import read_table
    return read_table(spark, data_dir, "app_event_log")


def top_products_job(spark, data_dir):
    return top_products(_log(spark, data_dir))


def windowed_product_counts_job(spark, data_dir):
    return windowed_product_counts(_log(spark, data_dir))


def format_product_counts_job(spark, data_dir):
    return format_product_counts(windowed_product_counts(_log(spark, data_dir)))


def launches_by_os_and_newness_job(spark, data_dir):
    return launches_by_os_and_newness(_log(spark, data_dir))


def new_user_launches_by_os_job(spark, data_dir):
    return new_user_launches_by_os(_log(spark, data_dir))


def launches_by_newness_job(spark, data_dir):
    return launches_by_newness(_log(spark, data_dir))


def launch_running_counts_job(spark, data_dir):
    return launch_running_counts(_log(spark, data_dir))


def startups_by_os_hourly_job(spark, data_dir):
    return startups_by_os_hourly(_log(spark, data_dir))


def non_startup_events_job(spark, data_dir):
    return non_startup_events(_log(spark, data_dir))


def new_user_startups_job(spark, data_dir):
    return new_user_startups(_log(spark, data_dir))


def quarantine_job(spark, data_dir):
    return quarantine(_log(spark, data_dir))


def distinct_lines_job(spark, data_dir):
    return distinct_lines(_log(spark, data_dir))
