"""Intermediate tables in shared storage, and joins that broadcast only what is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import scratch_path

#: Most rows of one id column that are sent to every executor (about 100 MB as a hash table).
BROADCAST_IDS = 2_000_000
#: Bytes of rows that a Python worker gets at a time; texts can be long.
BATCH_BYTES = 4 << 20


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Bound the memory of Python workers by the size of their batches, not the number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and continue from the files.

    The files survive lost executors, and later steps neither recompute ``df``
    nor see a different order of its rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(ids: DataFrame) -> DataFrame:
    """Mark a stored table of ids for broadcast if it has few rows; else Spark shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
