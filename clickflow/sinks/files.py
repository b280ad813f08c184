"""File sinks: text lines in a fixed number of parallel files, CSV snapshots,
and writes that report row counters collected while writing."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow import fsutil
from clickflow.functions.text import is_blank


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[1:]) for n in fsutil.list_children(spark, path)
                  if re.fullmatch(r"v\d+", n) and fsutil.exists(spark, f"{path}/{n}/_SUCCESS"))


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder that the last finished write to ``path`` made; it replaces all earlier ones for readers."""
    return f"{path}/v{_versions(spark, path)[-1]}"


def _next_version(path: str) -> str:
    """A new folder; earlier versions stay on disk."""
    return f"{path}/v{time.time_ns()}"


def write_text_files(lines: DataFrame, path: str, num_files: int = 2, line_col: str = "line") -> None:
    """Write lines as ``num_files`` text files in parallel, as the newest version below ``path``.

    The round-robin repartition gives files of equal size.
    """
    lines.select(F.col(line_col)).repartition(num_files).write.text(_next_version(path))


def write_csv_snapshot(df: DataFrame, path: str, header: bool = False) -> None:
    """Write the current result as one CSV snapshot, the newest version below ``path``."""
    df.write.option("header", header).csv(_next_version(path))


def write_counting_rows(lines: DataFrame, path: str, line_col: str = "line") -> dict:
    """Write lines unchanged and return counters gathered during the write.

    ``rows_written`` and ``blank_lines`` come from an ``Observation``: Spark
    aggregates them from the tasks that succeed, so retried or speculative
    tasks are not counted twice and partitioning does not matter.
    """
    obs = Observation("write_counters")
    observed = lines.observe(obs, F.count(F.lit(1)).alias("rows_written"),
                             F.count_if(is_blank(F.col(line_col))).alias("blank_lines"))
    observed.select(line_col).write.text(path)
    return obs.get
