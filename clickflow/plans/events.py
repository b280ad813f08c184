"""Event-time jobs over timed keys, timed words, numbers and purchases.

* tick lines ``key,yyyy-MM-dd HH:mm:ss``: sliding-window counts and top keys;
* word events ``word,n,epoch_ms``: tumbling counts, late-data side output,
  per-row early firing, allowed lateness and window contents;
* number lines: processing-time window max and sums;
* purchase lines: spend per user in tumbling windows.

Batch forms replay the input in its arrival column, so lateness is decided per
row exactly as a stream that sees one row at a time would decide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.windows import millis_to_ts, ts_to_millis, utc_text
from clickflow.operators.lateness import (ALLOWED, DROPPED, ON_TIME, lateness_status, window_closed,
                                          with_watermark_before)
from clickflow.operators.parsing import (accepted, parse_numbers, parse_purchases, parse_ticks,
                                         parse_word_events, tick_times)
from clickflow.operators.prefix import running
from clickflow.operators.ranking import top_n
from clickflow.operators.windows import assign_windows, windowed_agg, windowed_count
from clickflow.session import read_table

# --------------------------------------------------------------------------- timed keys


def parse_tick_times(raw: DataFrame) -> DataFrame:
    """Key and strict UTC time of every tick line (nulls where they do not parse)."""
    return tick_times(raw).select("tick_seq", "key", "ts")


def ticks(raw: DataFrame) -> DataFrame:
    """Used tick rows with the event time in epoch ms."""
    return accepted(parse_ticks(raw)).select("tick_seq", "key", "ts",
                                             ts_to_millis("ts").alias("t_ms"))


def _as_timestamps(df: DataFrame) -> DataFrame:
    return (df.withColumn("win_start", millis_to_ts("win_start"))
              .withColumn("win_end", millis_to_ts("win_end")))


def sliding_key_counts(raw: DataFrame, size="10 seconds", slide="5 seconds") -> DataFrame:
    """Rows per key in sliding windows."""
    counts = windowed_count(ticks(raw), ["key"], "t_ms", size, slide)
    return _as_timestamps(counts).select("win_start", "win_end", "key", "cnt")


def rank_keys(counts: DataFrame, n: int = 2) -> DataFrame:
    ranked = top_n(counts, ["win_start"], [F.col("cnt").desc(), F.col("key").asc()], n)
    return ranked.select("win_start", "win_end", "key", "cnt", F.col("rnk").cast("int").alias("rnk"))


def trending_keys(raw: DataFrame, size="10 seconds", slide="5 seconds", n: int = 2) -> DataFrame:
    """The ``n`` most frequent keys per sliding window (ties by key)."""
    return rank_keys(sliding_key_counts(raw, size, slide), n)


def on_time_window_rows(rows: DataFrame, seq: str, time_col: str, size, slide=None,
                        delay_ms: int = 0, close_early_ms: int = 0, **prefix_kwargs) -> DataFrame:
    """(row, window) pairs whose window was still open when the row arrived.

    The window closes for a row when ``win_end <= m - delay + close_early``
    where ``m`` is the greatest earlier event time.
    """
    with_m = with_watermark_before(rows, seq, time_col, "__m", **prefix_kwargs)
    win = assign_windows(with_m, time_col, size, slide)
    return win.where(~window_closed(F.col("win_end") - F.lit(close_early_ms), F.col("__m"), delay_ms)) \
              .drop("__m")


def trending_keys_watermarked(raw: DataFrame, size="10 seconds", slide="5 seconds", n: int = 2,
                              delay_ms: int = 0, **prefix_kwargs) -> DataFrame:
    """Top keys where a row counts only in windows still open at its arrival."""
    rows = ticks(raw)
    kept = on_time_window_rows(rows, "tick_seq", "t_ms", size, slide, delay_ms, **prefix_kwargs)
    counts = kept.groupBy("key", "win_start", "win_end").agg(F.count(F.lit(1)).alias("cnt"))
    return rank_keys(_as_timestamps(counts), n)


# --------------------------------------------------------------------------- timed words

WORD_WINDOW = 5_000


def word_events(raw: DataFrame) -> DataFrame:
    """Used word-event rows: arrival_seq, word, time (ms), time_text."""
    return accepted(parse_word_events(raw)).select("arrival_seq", "word", "time", "time_text")


def tumbling_word_count(raw: DataFrame, size=WORD_WINDOW) -> DataFrame:
    """Count per word and tumbling window, with the first-arriving row's time text."""
    rows = assign_windows(word_events(raw), "time", size)
    out = rows.groupBy("word", "win_start", "win_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.min_by("time_text", "arrival_seq").alias("first_time"))
    return out.select("word", "win_start", "win_end", "cnt", "first_time")


def classify_word_events(raw: DataFrame, size=WORD_WINDOW, delay_ms: int = 0, lateness_ms: int = 0,
                         close_early_ms: int = 0, **prefix_kwargs) -> DataFrame:
    """Word events with their tumbling window and lateness status."""
    with_m = with_watermark_before(word_events(raw), "arrival_seq", "time", "m", **prefix_kwargs)
    win = assign_windows(with_m, "time", size)
    status = lateness_status(F.col("win_end") - F.lit(close_early_ms), F.col("m"), delay_ms, lateness_ms)
    return win.withColumn("status", status)


def late_word_counts(raw: DataFrame, size=WORD_WINDOW, **prefix_kwargs) -> DataFrame:
    """Counts of on-time rows per word and window (windows close 1 ms early)."""
    rows = classify_word_events(raw, size, close_early_ms=1, **prefix_kwargs)
    return (rows.where(F.col("status") == ON_TIME)
            .groupBy("word", "win_start", "win_end").agg(F.count(F.lit(1)).alias("cnt")))


def late_word_rows(raw: DataFrame, size=WORD_WINDOW, **prefix_kwargs) -> DataFrame:
    """The late side output: rows whose window had closed before they arrived."""
    rows = classify_word_events(raw, size, close_early_ms=1, **prefix_kwargs)
    return rows.where(F.col("status") != ON_TIME).select("arrival_seq", "word", "time")


def format_window_counts(counts: DataFrame) -> DataFrame:
    """``[start==>end], word==>count`` with UTC ``yyyy-MM-dd HH:mm:ss`` bounds."""
    line = F.concat(F.lit("["), utc_text(millis_to_ts("win_start")), F.lit("==>"),
                    utc_text(millis_to_ts("win_end")), F.lit("], "), F.col("word"), F.lit("==>"),
                    F.col("cnt").cast("string"))
    return counts.select(line.alias("line"))


def window_early_fire(raw: DataFrame, size=WORD_WINDOW, delay_ms: int = 2_000,
                      **prefix_kwargs) -> DataFrame:
    """Per kept row, the running count of its (word, window), emitted on every row."""
    rows = classify_word_events(raw, size, delay_ms=delay_ms, **prefix_kwargs)
    kept = rows.where(F.col("status") == ON_TIME).select("arrival_seq", "word", "win_start", "time")
    out = running(kept, "arrival_seq", ["word", "win_start"], {"running_cnt": ("count", F.lit(1))},
                  **prefix_kwargs)
    return out.select("arrival_seq", "word", "win_start",
                      F.col("running_cnt").cast("bigint").alias("running_cnt"),
                      F.col("time").alias("last_time"))


def lateness_classification(raw: DataFrame, size=10_000, lateness_ms: int = 4_000,
                            **prefix_kwargs) -> DataFrame:
    """on_time / allowed / dropped per used row, for windows with allowed lateness."""
    rows = classify_word_events(raw, size, lateness_ms=lateness_ms, **prefix_kwargs)
    return rows.select("arrival_seq", "win_start", "status")


def allowed_lateness_firings(raw: DataFrame, size=10_000, lateness_ms: int = 4_000,
                             **prefix_kwargs) -> DataFrame:
    """Firings of global windows: once at close with the on-time rows, then once
    more per allowed late row with all rows so far."""
    rows = classify_word_events(raw, size, lateness_ms=lateness_ms, **prefix_kwargs) \
        .where(F.col("status") != DROPPED).select("arrival_seq", "win_start", "status")
    on_time = (rows.where(F.col("status") == ON_TIME).groupBy("win_start")
               .agg(F.count(F.lit(1)).alias("n_on")))
    closing = on_time.select("win_start", F.lit(1).alias("firing"), F.col("n_on").alias("n_rows"))
    late = rows.where(F.col("status") == ALLOWED).select("arrival_seq", "win_start")
    late = running(late, "arrival_seq", ["win_start"], {"j": ("count", F.lit(1))}, **prefix_kwargs)
    late = late.join(on_time, "win_start", "left").fillna(0, subset=["n_on"])
    refires = late.select(
        "win_start",
        (F.col("j") + F.when(F.col("n_on") > 0, 1).otherwise(0)).cast("int").alias("firing"),
        (F.col("n_on") + F.col("j")).cast("bigint").alias("n_rows"))
    return closing.select("win_start", F.col("firing").cast("int"), "n_rows").unionByName(refires)


def window_contents(raw: DataFrame, size=10_000) -> DataFrame:
    """Every used row with the bounds of its tumbling window."""
    rows = assign_windows(word_events(raw), "time", size)
    return rows.select("arrival_seq", "word", "time", "win_start", "win_end")


# --------------------------------------------------------------------------- numbers, processing time

def numbers(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Parsed numbers stamped with a processing-time clock (default: now)."""
    clock = clock if clock is not None else F.current_timestamp()
    return accepted(parse_numbers(raw)).select("value", ts_to_millis(clock).alias("clock_ms"))


def proctime_window_agg(raw: DataFrame, kind: str, out: str, size, slide=None,
                        clock: Column | None = None, cast: str | None = None) -> DataFrame:
    rows = numbers(raw, clock)
    value = F.col("value").cast(cast) if cast else F.col("value")
    agg = windowed_agg(rows.select("clock_ms", value.alias("value")), [], "clock_ms", size, slide,
                       {out: (kind, F.col("value"))})
    return _as_timestamps(agg).select("win_start", "win_end", out)


def proctime_window_max(raw: DataFrame, size="5 seconds", clock: Column | None = None) -> DataFrame:
    """Largest number per processing-time window over all keys."""
    return proctime_window_agg(raw, "max", "max_value", size, clock=clock)


def proctime_window_sum(raw: DataFrame, size="5 seconds", clock: Column | None = None) -> DataFrame:
    """64-bit sum of numbers per processing-time window."""
    return proctime_window_agg(raw, "sum", "total", size, clock=clock, cast="bigint")


def proctime_sliding_sum(raw: DataFrame, size="10 seconds", slide="1 second",
                         clock: Column | None = None) -> DataFrame:
    """64-bit sum over the last ``size`` of processing time, every ``slide``."""
    return proctime_window_agg(raw, "sum", "total", size, slide, clock=clock, cast="bigint")


# --------------------------------------------------------------------------- purchases

def spend_per_user_tumbling(raw: DataFrame, size="10 seconds") -> DataFrame:
    """Money per user in tumbling event-time windows, with timestamp bounds."""
    rows = accepted(parse_purchases(raw)).select("user_id", "time", "money")
    agg = windowed_agg(rows, ["user_id"], "time", size, None, {"total": ("sum", F.col("money"))})
    return _as_timestamps(agg).select("user_id", "win_start", "win_end", "total")


# --------------------------------------------------------------------------- jobs over a table folder

def parse_tick_times_job(spark, data_dir):
    return parse_tick_times(read_table(spark, data_dir, "tick_lines"))


def sliding_key_counts_job(spark, data_dir):
    return sliding_key_counts(read_table(spark, data_dir, "tick_lines"))


def trending_keys_job(spark, data_dir):
    return trending_keys(read_table(spark, data_dir, "tick_lines"))


def _word_events(spark, data_dir):
    return read_table(spark, data_dir, "word_events")


def tumbling_word_count_job(spark, data_dir):
    return tumbling_word_count(_word_events(spark, data_dir))


def late_word_counts_job(spark, data_dir):
    return late_word_counts(_word_events(spark, data_dir))


def late_word_rows_job(spark, data_dir):
    return late_word_rows(_word_events(spark, data_dir))


def format_window_counts_job(spark, data_dir):
    return format_window_counts(late_word_counts(_word_events(spark, data_dir)))


def window_early_fire_job(spark, data_dir):
    return window_early_fire(_word_events(spark, data_dir))


def lateness_classification_job(spark, data_dir):
    return lateness_classification(_word_events(spark, data_dir))


def allowed_lateness_firings_job(spark, data_dir):
    return allowed_lateness_firings(_word_events(spark, data_dir))


def window_contents_job(spark, data_dir):
    return window_contents(_word_events(spark, data_dir))


def _numbers(spark, data_dir):
    return read_table(spark, data_dir, "number_lines")


def proctime_window_max_job(spark, data_dir):
    return proctime_window_max(_numbers(spark, data_dir), clock=F.col("arrived_at"))


def proctime_window_sum_job(spark, data_dir):
    return proctime_window_sum(_numbers(spark, data_dir), clock=F.col("arrived_at"))


def proctime_sliding_sum_job(spark, data_dir):
    return proctime_sliding_sum(_numbers(spark, data_dir), clock=F.col("arrived_at"))


def spend_per_user_tumbling_job(spark, data_dir):
    return spend_per_user_tumbling(read_table(spark, data_dir, "purchase_log"))

