"""The streaming jobs over the raw tables.

Each ``<name>_stream`` function takes a stream and a folder for its results and
checkpoint; ``interval`` keeps it running at that pace until it is stopped.  The
jobs at the end run one over a table until it has caught up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.parsing import REASON, accepted, parse_ticks, parse_traffic, positive
from clickflow.operators.text import count_tokens, explode_tokens
from clickflow.plans import app_events, events, records, words
from clickflow.plans.traffic import SQL_SUM_BY_DOMAIN, folder_of, register_traffic_view
from clickflow.plans.words import BATCH_RULES, STORE_RULES, STREAM_RULES, paren_message
from clickflow.session import scratch_path
from clickflow.sinks.console import print_labelled
from clickflow.sinks.keyvalue import as_pairs, write_kv
from clickflow.sinks.topic import publish, read_topic
from clickflow.sources.streams import parquet_stream, table_stream
from clickflow.streaming import ingest
from clickflow.streaming.jobs import landed, latest_per_key, newest, run_stream, to_table
from clickflow.streaming.unpaid_orders import order_changes, unpaid

# --------------------------------------------------------------------------- results that depend on the rows' order


def top_products_stream(log: DataFrame, root: str, **pace) -> DataFrame:
    """Top products per window, without the rows that came after their window had closed."""
    columns = ["log_seq", "event", "category", "product", "time"]
    return landed(app_events.app_events(log).select(*columns), root, app_events.top_products_watermarked, **pace)


def late_rows_printed(stream: DataFrame, root: str, label: str | None = None, **pace) -> DataFrame:
    """Late word events, printed batch by batch to the error stream with a label."""
    late = landed(stream, root, events.late_word_rows, **pace)
    late.write.mode("append").parquet(f"{root}/late")
    run_stream(parquet_stream(late.sparkSession, f"{root}/late", late.schema).writeStream
               .foreachBatch(print_labelled(label, to_stderr=True)), f"{root}/late-checkpoint")
    return late.select(F.lit(label).cast("string").alias("label"), *late.columns)


# --------------------------------------------------------------------------- one aggregate per key

def user_profiles_stream(log: DataFrame, root: str, **pace) -> DataFrame:
    """A profile per user, upserted by uid: first and last event, counts, and the newest event's details."""
    details = ["os", "version", "province", "city"]
    profiles = (app_events.app_events(log).where(F.col("uid").isNotNull() & F.col("time").isNotNull()).groupBy("uid")
                .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), F.count(F.lit(1)).alias("events"),
                     F.count_if(app_events.is_startup()).alias("launches"),
                     F.max_by(F.struct(*details), F.struct("time", "log_seq")).alias("newest"))
                .select("uid", "first_seen", "last_seen", "events", "launches", *[F.col(f"newest.{c}").alias(c) for c in details]))
    return latest_per_key(profiles, root, ["uid"], **pace)


def word_count_stream(lines: DataFrame, root: str, line_col: str = "line", rules: dict = STREAM_RULES, also=None,
                      **pace) -> DataFrame:
    """Running word counts, upserted by word."""
    return latest_per_key(count_tokens(explode_tokens(lines, line_col, **rules)), root, ["word"], also, **pace)


def checkpointed_word_count(lines: DataFrame, root: str, mark: str = "A", restarts: int = 3,
                            restart_delay_s: float = 5.0, interval: str | None = None) -> DataFrame:
    """Word count that fails on a line containing ``mark``, after ``restarts`` further tries from its checkpoint.

    With ``interval``, such as ``5 seconds``, it runs and writes a checkpoint at
    that pace until it is stopped; the checkpoint stays.
    """
    line = F.col("line")
    forbidden = F.raise_error(F.concat(F.lit(f"forbidden line containing '{mark}': "), line))
    guarded = lines.select(F.when(F.instr(line, mark) > 0, forbidden).otherwise(line).alias("line"))
    return word_count_stream(guarded, root, rules=BATCH_RULES, restarts=restarts, restart_delay_s=restart_delay_s,
                             interval=interval)


def sliding_key_counts_stream(ticks: DataFrame, root: str, size="10 seconds", slide="5 seconds", delay="7 days",
                              **pace) -> DataFrame:
    """Count per key in sliding windows; a window's state is cleared ``delay`` after its end."""
    counts = (accepted(parse_ticks(ticks)).withWatermark("ts", delay)
              .groupBy(F.window("ts", size, slide).alias("w"), "key").agg(F.count(F.lit(1)).alias("cnt"))
              .select(F.col("w.start").alias("win_start"), F.col("w.end").alias("win_end"), "key", "cnt"))
    return latest_per_key(counts, root, ["win_start", "win_end", "key"], **pace)


def traffic_by_domain_stream(logs: list[DataFrame], root: str, **pace) -> tuple[DataFrame, DataFrame]:
    """Positive traffic and the latest row's time per domain over several logs, and the lines that do not parse."""
    parsed = parse_traffic(reduce(DataFrame.unionByName, logs))
    bad = parsed.where(F.col(REASON).isNotNull()).select("log_seq", "file_name", "line", F.col(REASON).alias("reason"))
    quarantine = to_table(bad, root, "quarantine", **pace)
    sums = (accepted(parsed).where(positive(F.col("traffic"))).groupBy("domain")
            .agg(F.max_by("time", "log_seq").alias("time"), F.sum("traffic").alias("traffic")))
    return latest_per_key(sums, root, ["domain"], **pace), quarantine


def traffic_sql_sum_stream(log: DataFrame, root: str, view: str = "traffic_stream", **pace) -> DataFrame:
    """The grouped sum in SQL, run over the traffic stream registered as a view."""
    register_traffic_view(log, view)
    return latest_per_key(log.sparkSession.sql(SQL_SUM_BY_DOMAIN.format(view=view)), root, ["domain"], **pace)


OUTPUT_TOPIC = "word-counts"


def word_count_topic(records: DataFrame, root: str, topic_options: dict, topic: str = OUTPUT_TOPIC, **pace) -> DataFrame:
    """Word counts of a topic's values; every batch publishes its changed words as ``(word cnt)``."""
    counts = word_count_stream(records, root, "value", also=lambda batch, _: publish(
        batch.select(paren_message().alias("value")), topic, topic_options), **pace)
    return counts.withColumn("message", paren_message())


def word_count_fanout(lines: DataFrame, root: str, client_factory=None, **pace) -> tuple[DataFrame, DataFrame]:
    """One running count kept as a table by word and as text pairs; both are returned.

    With ``client_factory`` the pairs also go to a key-value server, see ``write_kv``.
    """
    def pairs(batch: DataFrame, batch_id: int) -> None:
        rows = as_pairs(batch, "word", "cnt")
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/pairs")
        if client_factory:
            write_kv(rows, client_factory)

    counts = word_count_stream(lines, root, rules=STORE_RULES, also=pairs, **pace)
    written = lines.sparkSession.read.schema("key string, value string, batch_id long").parquet(f"{root}/pairs")
    return counts, newest(written, ["key"])


# --------------------------------------------------------------------------- jobs over a table folder

def top_products_stream_job(spark, data_dir):
    return top_products_stream(table_stream(spark, data_dir, "app_event_log"), scratch_path(spark, "top_products_stream"))


def trending_keys_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "tick_lines"), scratch_path(spark, "trending_keys_stream"),
                  events.trending_keys_watermarked)


def late_word_counts_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "word_events"), scratch_path(spark, "late_word_counts_stream"),
                  events.late_word_counts)


def late_word_rows_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "word_events"), scratch_path(spark, "late_word_rows_stream"),
                  events.late_word_rows)


def allowed_lateness_firings_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "word_events"), scratch_path(spark, "allowed_lateness_stream"),
                  events.allowed_lateness_firings)


def labelled_console_output_job(spark, data_dir, label=None):
    return late_rows_printed(table_stream(spark, data_dir, "word_events"), scratch_path(spark, "labelled_console_output"), label)


def running_avg_per_key_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "keyed_readings"), scratch_path(spark, "running_avg_stream"),
                  records.running_avg_per_key)


def running_word_counts_stream_job(spark, data_dir):
    return landed(table_stream(spark, data_dir, "word_lines"), scratch_path(spark, "running_word_counts_stream"),
                  words.running_word_counts)


def user_profiles_stream_job(spark, data_dir):
    return user_profiles_stream(table_stream(spark, data_dir, "app_event_log"), scratch_path(spark, "user_profiles_stream"))


def unpaid_orders_stream_job(spark, data_dir):
    return unpaid(to_table(order_changes(table_stream(spark, data_dir, "app_event_log")), scratch_path(spark, "unpaid_orders")))


def word_count_stream_job(spark, data_dir):
    return word_count_stream(table_stream(spark, data_dir, "word_lines"), scratch_path(spark, "word_count_stream"))


def checkpointed_word_count_job(spark, data_dir):
    return checkpointed_word_count(table_stream(spark, data_dir, "word_lines"), scratch_path(spark, "checkpointed_word_count"))


def app_events_ingest_job(spark, data_dir):
    root = scratch_path(spark, "app_events_ingest")
    table = ingest.ingest_stream(table_stream(spark, data_dir, "app_event_log"), root)
    return ingest.ingested_events(spark, table)


def sliding_key_counts_stream_job(spark, data_dir):
    return sliding_key_counts_stream(table_stream(spark, data_dir, "tick_lines"), scratch_path(spark, "sliding_key_counts_stream"))


def traffic_by_domain_stream_job(spark, data_dir):
    """The two traffic log folders read as one stream; totals per domain."""
    log = table_stream(spark, data_dir, "traffic_log")
    folders = [log.where(folder_of("file_name") == name) for name in ("access1", "access2")]
    return traffic_by_domain_stream(folders, scratch_path(spark, "traffic_by_domain_stream"))[0]


def traffic_sql_sum_stream_job(spark, data_dir):
    return traffic_sql_sum_stream(table_stream(spark, data_dir, "traffic_log"), scratch_path(spark, "traffic_sql_sum"))


def word_count_topic_job(spark, data_dir):
    root = scratch_path(spark, "word_count_topic")
    return word_count_topic(table_stream(spark, data_dir, "word_topic"), root, {"path": f"{root}/topics"})


def topic_publish_job(spark, data_dir):
    root = scratch_path(spark, "topic_publish")
    counts = word_count_topic(table_stream(spark, data_dir, "word_topic"), f"{root}/counts", {"path": f"{root}/scratch_topics"})
    options = {"path": f"{root}/topics"}
    publish(counts.select(F.col("message").alias("value")), OUTPUT_TOPIC, options)
    return read_topic(spark, options, OUTPUT_TOPIC).select("value")


def word_count_fanout_job(spark, data_dir):
    return word_count_fanout(table_stream(spark, data_dir, "word_lines"), scratch_path(spark, "word_count_fanout"))[0]
