"""Restartable ingestion of raw app-event lines into a typed, date-partitioned table.

One streaming query parses each line once and writes every line to exactly
one place: typed events under ``kind=event/event_date=...`` and rejected lines
(unchanged, with a reason) under ``kind=quarantine``.  The file sink records
each committed micro-batch in its metadata log, so a restarted query neither
loses nor duplicates rows, and a replayed batch replaces its own output.
Readers read the table root (which honours that log) and prune on ``kind``
and ``event_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.windows import millis_to_ts
from clickflow.operators.parsing import APP_EVENT_COLUMNS, REASON, parse_app_events
from clickflow.streaming.jobs import run_stream

EVENT, QUARANTINE = "event", "quarantine"


def ingest_rows(raw: DataFrame) -> DataFrame:
    """Every line tagged ``event`` (typed fields) or ``quarantine`` (line and reason)."""
    parsed = parse_app_events(raw)
    ok = F.col(REASON).isNull()
    typed = [F.when(ok, F.col(c)).alias(c) for c in APP_EVENT_COLUMNS]
    return parsed.select(
        F.when(ok, F.lit(EVENT)).otherwise(F.lit(QUARANTINE)).alias("kind"),
        "log_seq", "source_file", *typed,
        F.when(~ok, F.col("line")).alias("line"),
        F.col(REASON).alias("reason"),
        F.when(ok, F.to_date(millis_to_ts(F.col("time")))).alias("event_date"))


def ingest_stream(stream: DataFrame, root: str) -> str:
    """Run the ingestion stream until caught up; returns the table path."""
    table = f"{root}/table"
    writer = (ingest_rows(stream).writeStream.format("parquet")
              .partitionBy("kind", "event_date").option("path", table))
    run_stream(writer, f"{root}/checkpoint")
    return table


def ingested_events(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.parquet(table).where(F.col("kind") == EVENT)
            .select("log_seq", *APP_EVENT_COLUMNS))


def ingested_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.parquet(table).where(F.col("kind") == QUARANTINE)
            .select("log_seq", "source_file", "line", "reason"))
