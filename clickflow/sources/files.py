"""Batch file sources: text trees (plain or gzip), CSV tables with declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_tree(spark: SparkSession, root: str, glob: str | None = None,
                   recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``root``: ``path`` (relative to root), ``line``.

    ``.gz`` files are decompressed by extension (one task per gzip file, as
    gzip cannot be split); other files are split into blocks.  A line's end
    (``\\n``, ``\\r\\n`` or ``\\r``) is not part of the line.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(root)
    base = root.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    # file_path is a URI; keep what follows the root folder.
    rel = F.regexp_replace(full, r"^.*?" + re.escape(base.split("://")[-1].lstrip("/")), "")
    return df.select(rel.alias("path"), F.col("value").alias("line"))


def register_csv_table(spark: SparkSession, name: str, path: str, schema_ddl: str, sep: str = ",",
                       header: bool = False, mode: str = "DROPMALFORMED",
                       extra_options: dict | None = None) -> DataFrame:
    """Declare CSV files as a temporary table with a fixed schema (no inference)."""
    opts = {"path": path, "sep": sep, "header": str(header).lower(), "mode": mode}
    opts.update(extra_options or {})
    rendered = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema_ddl}) USING csv OPTIONS ({rendered})")
    return spark.table(name)


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """``name;age;job`` files with a header, typed by a declared schema."""
    return (spark.read.schema("name STRING, age INT, job STRING")
            .option("sep", ";").option("header", True).option("mode", "DROPMALFORMED")
            .csv(path))
