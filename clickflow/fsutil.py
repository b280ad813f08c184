"""Small file-system queries through Hadoop's FileSystem API.

Going through the JVM keeps these correct for any storage Spark can read
(local disk, HDFS, object stores), not just the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names (not paths) of the entries directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a Spark output folder (no markers or checksums)."""
    return [n for n in list_children(spark, path)
            if not n.startswith(("_", ".")) and not n.endswith(".crc")]
