"""Keyed readings, member inserts and people files.

* running and final mean per key, with sums kept exact (decimal) so values
  near 10^15 cannot overflow before the division;
* the latest member row per id, as a replacing table keeps it after merging;
* ``name;age;job`` files parsed with a declared schema and a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.aggregates import latest_per_key
from clickflow.operators.parsing import REASON, accepted, parse_people, rejected
from clickflow.operators.prefix import running
from clickflow.session import read_table

EXACT = "decimal(38,0)"


def _exact_mean(total, count):
    return total.cast("double") / count.cast("double")


def running_avg_per_key(readings: DataFrame, **running_kwargs) -> DataFrame:
    """Running mean per key in reading_seq order; null values are left out."""
    rows = readings.where(F.col("value").isNotNull()) \
        .select("reading_seq", "key", F.col("value").cast(EXACT).alias("v"))
    out = running(rows, "reading_seq", ["key"], {"s": ("sum", "v"), "n": ("count", "v")},
                  **running_kwargs)
    return out.select("reading_seq", "key", _exact_mean(F.col("s"), F.col("n")).alias("avg"))


def final_avg_per_key(readings: DataFrame) -> DataFrame:
    """Count and exact mean per key over non-null values."""
    rows = readings.where(F.col("value").isNotNull())
    agg = rows.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"),
                                  F.sum(F.col("value").cast(EXACT)).alias("s"))
    return agg.select("key", "cnt", _exact_mean(F.col("s"), F.col("cnt")).alias("avg"))


def latest_member_per_id(inserts: DataFrame) -> DataFrame:
    """One row per member_id: name and inserted_at of its greatest insert_seq."""
    return latest_per_key(inserts, "member_id", "insert_seq", ["name", "inserted_at"])


def people_rows(people_lines: DataFrame) -> DataFrame:
    """Typed people rows from ``;``-separated lines (header and empty lines skipped)."""
    return accepted(parse_people(people_lines)).select("file_name", "line_no", "name", "age", "job")


def people_quarantine(people_lines: DataFrame) -> DataFrame:
    """Malformed people lines with the reason."""
    return rejected(parse_people(people_lines)).select(
        "file_name", "line_no", "line", F.col(REASON).alias("reason"))


# --------------------------------------------------------------------------- jobs over a table folder

def running_avg_per_key_job(spark, data_dir):
    return running_avg_per_key(read_table(spark, data_dir, "keyed_readings"))


def final_avg_per_key_job(spark, data_dir):
    return final_avg_per_key(read_table(spark, data_dir, "keyed_readings"))


def latest_member_per_id_job(spark, data_dir):
    return latest_member_per_id(read_table(spark, data_dir, "member_inserts"))


def people_csv_scan_job(spark, data_dir, quarantine_dir: str | None = None):
    """Typed people rows; malformed lines are written to a quarantine folder first."""
    from clickflow.session import scratch_path
    lines = read_table(spark, data_dir, "people_lines")
    people_quarantine(lines).write.mode("errorifexists").parquet(
        quarantine_dir or scratch_path(spark, "people_quarantine"))
    return people_rows(lines)
