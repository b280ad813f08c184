"""Key-value server sink: ``SET key value`` or ``HSET name field value`` per row.

Rows are written from the executors, one client per partition (opened once,
closed in ``finally``), in pipelined batches.  Values are absolute, one row
per key per batch, so a replayed batch writes the same values again.

``client_factory`` builds the client inside the task (it must be picklable).  A
Redis client fits the ``KeyValueClient`` shape.
"""

from __future__ import annotations

from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyValueClient(Protocol):
    def set_many(self, pairs: list[tuple[str, str]]) -> None: ...
    def hset_many(self, name: str, pairs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def as_pairs(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """The rows as a key-value store holds them: two texts, ``key`` and ``value``."""
    return df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))


def write_kv(pairs: DataFrame, client_factory, hash_name: str | None = None, pipeline_size: int = 1000) -> None:
    """Write each row of ``as_pairs`` as one SET (or HSET into ``hash_name``) from the executors."""
    def write_partition(rows):
        client = client_factory()
        try:
            while batch := [(row["key"], row["value"]) for row in islice(rows, pipeline_size)]:
                if hash_name is None:
                    client.set_many(batch)
                else:
                    client.hset_many(hash_name, batch)
        finally:
            client.close()

    pairs.foreachPartition(write_partition)
