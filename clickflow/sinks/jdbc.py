"""Relational database connectors through JDBC.

* ``read_ranges``: one-shot scan split into parallel ranges of a numeric column;
* ``bulk_load``: drop/create/load with parallel batched inserts;
* ``upsert``: stage a batch with a parallel write, then one ``MERGE`` statement
  (in one transaction) updates matching keys and inserts new ones.  Values are
  absolute, so replaying a batch changes nothing.

The caller passes URL, credentials and driver options; nothing is hard-coded.
These need a JDBC driver on the classpath and a reachable database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Parallel scan: bounds from one MIN/MAX query, then ``num_partitions`` range reads."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def bulk_load(df: DataFrame, url: str, table: str, properties: dict | None = None,
              create_options: str | None = None, column_types: str | None = None,
              batch_size: int = 10_000, num_writers: int | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` (drop, create, parallel insert) and read it back."""
    writer = df if num_writers is None else df.repartition(num_writers)
    w = writer.write.mode("overwrite").option("batchsize", batch_size)
    if create_options:
        w = w.option("createTableOptions", create_options)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))
    return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements in one transaction on the driver (metadata-sized work only)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert(df: DataFrame, url: str, table: str, key_cols, value_cols, staging_table: str,
           properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Stage ``df`` in parallel, then merge it into ``table`` by key in one statement."""
    props = dict(properties or {})
    df.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, staging_table, properties=props)
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    vals = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    on = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
    sets = ", ".join(f'"{v}" = s."{v}"' for v in vals)
    cols = ", ".join(f'"{c}"' for c in keys + vals)
    src = ", ".join(f's."{c}"' for c in keys + vals)
    merge = (f"MERGE INTO {table} t USING {staging_table} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({src})")
    _execute(df.sparkSession, url, props, [merge])
