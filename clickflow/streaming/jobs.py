"""Running streams: from a checkpoint, once or at a pace, with three ways to keep results.

* ``landed``: rows are appended to a table as they come, and a batch rule reads it.
  For results that depend on the rows' own order, whatever order files arrive in.
* ``latest_per_key``: Spark's state store holds one aggregate per key, and every
  batch appends the keys it changed, with their new values, to a table.  For
  results that do not depend on order.
* ``to_table``: the rows that a stream puts out are appended to a table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.query import StreamingQuery


#: Most parts of a stream's keyed state.  They stay for the life of its checkpoint, and every task of a
#: batch reports on all of them to Spark's driver, which therefore gets their square.
STATE_PARTS = 64
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, which timers need, in at most ``STATE_PARTS`` parts."""
    before = {name: spark.conf.get(name) for name in (PARTITIONS, STATE_STORE)}
    spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), STATE_PARTS))
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_stream(writer: DataStreamWriter, checkpoint: str, interval: str | None = None,
               restarts: int = 0, restart_delay_s: float = 5.0, state_in: SparkSession | None = None) -> StreamingQuery:
    """Start ``writer`` and wait until it ends.

    Without ``interval`` the query takes all input there is, in batches, and
    ends.  With one, such as ``5 seconds``, it starts a batch and writes a
    checkpoint at that pace until it is stopped.  A failed query is started again
    from its checkpoint up to ``restarts`` times, ``restart_delay_s`` apart; then
    its last failure is raised.  ``state_in`` is the session of a query that may
    hold keyed state, see ``keyed_state``.
    """
    pace = {"processingTime": interval} if interval else {"availableNow": True}
    for attempt in range(restarts + 1):
        with keyed_state(state_in) if state_in else nullcontext():
            query = writer.option("checkpointLocation", checkpoint).trigger(**pace).start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException:
            if attempt == restarts:
                raise
            time.sleep(restart_delay_s)


def to_table(rows: DataFrame, root: str, name: str = "rows", **pace) -> DataFrame:
    """Append the rows of a stream to a table below ``root``, each once, and return the table."""
    run_stream(rows.writeStream.format("parquet").option("path", f"{root}/{name}"), f"{root}/{name}-checkpoint",
               state_in=rows.sparkSession, **pace)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")


def landed(stream: DataFrame, root: str, rule: Callable[[DataFrame], DataFrame], **pace) -> DataFrame:
    """Land a stream's rows and return what ``rule`` makes of all that have arrived so far.

    The rule puts rows in order by their own sequence numbers, so the result does
    not depend on the order of files, on batches or on restarts.
    """
    return rule(to_table(stream, root, **pace))


def persisted_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` body so the batch is computed once and reused."""
    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return body


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row of each key."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
            .select(*keys, *[F.col(f"row.{c}").alias(c) for c in values]))


def latest_per_key(totals: DataFrame, root: str, keys: list[str], also: Callable[[DataFrame, int], None] | None = None,
                   **pace) -> DataFrame:
    """Keep a streaming aggregation's newest row per key and return all of them.

    Every batch appends its changed keys with whole values, never increments, so a
    batch that is written again after a failure changes nothing.  ``also`` gets
    each batch too, for further outputs.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/changes")
        if also:
            also(batch, batch_id)

    run_stream(totals.writeStream.outputMode("update").foreachBatch(persisted_batch(append)), f"{root}/checkpoint",
               state_in=totals.sparkSession, **pace)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in totals.schema.fields)
    return newest(totals.sparkSession.read.schema(f"{schema}, batch_id long").parquet(f"{root}/changes"), keys) \
        .select(*totals.columns)
