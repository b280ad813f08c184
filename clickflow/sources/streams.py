"""Streaming sources: tables, text folders and message topics read as streams.

File-backed streams replay in file order and are restartable from a
checkpoint; ``max_bytes_per_trigger`` or ``max_files_per_trigger`` bounds each
micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import fsutil


#: Bytes of a table's files that a batch takes, or one file if that is larger.  Each batch has a fixed cost in
#: time, small files and reports to Spark's driver, so their number follows the data, not how many files hold it.
BYTES_PER_BATCH = 256 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_bytes_per_trigger: int = BYTES_PER_BATCH) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its rows.

    Works for both layouts: a folder ``<name>.parquet/`` of part files, or a
    single file ``<name>.parquet`` (then the folder is filtered to that file).
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fsutil.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_stream(spark: SparkSession, path: str, recursive: bool = True,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as a stream (column ``line``)."""
    reader = spark.readStream.option("recursiveFileLookup", recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


# Column layout of a message-queue topic (the same names the Kafka source uses).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def topic_stream(spark: SparkSession, topic: str, options: dict) -> DataFrame:
    """Records of a topic from the earliest offset, offsets tracked by the checkpoint.

    With ``kafka.bootstrap.servers`` in ``options`` this is Spark's Kafka
    source (offsets are never committed back: ``enable.auto.commit`` stays off
    and progress lives in the checkpoint).  Otherwise ``options['path']`` is a
    folder holding the topic in the same column layout.
    """
    if "kafka.bootstrap.servers" in options:
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in options.items():
            reader = reader.option(k, v)
        df = reader.load()
        return df.selectExpr("key", "CAST(value AS STRING) AS value", "topic", "partition",
                             "offset", "timestamp")
    records = parquet_stream(spark, options["path"], TOPIC_SCHEMA, options.get("maxFilesPerTrigger"),
                             recursive=True)
    return records.where(F.col("topic") == topic)
