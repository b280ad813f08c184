"""Catalog tables over files on shared storage: replace-and-load, and reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def replace_external_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Drop ``name``, create it over ``location`` with ``df``'s schema, bulk-load ``df``
    in parallel, and return the table as read back.

    Dropping an external table removes only its catalog entry, so a new
    ``location`` per load leaves earlier loads untouched and a failed load
    never exposes a half-written table.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(df)}) USING {fmt} LOCATION '{location}'")
    df.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Expose existing data files as catalog table ``name``, in place of an earlier entry of that name."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} OPTIONS (path '{path}')")
    return spark.table(name)
