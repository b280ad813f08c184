"""Publishing text messages to a topic, and reading a file-layout topic back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources.streams import TOPIC_SCHEMA


def publish(messages: DataFrame, topic: str, options: dict, value_col: str = "value",
            key_col: str | None = None) -> None:
    """Publish each row's ``value_col`` as one message (at-least-once).

    With ``kafka.bootstrap.servers`` this is Spark's Kafka writer.  Otherwise
    ``options['path']`` is a folder holding the topic in the Kafka column
    layout; each publish adds files, as a producer appends records.
    """
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    rows = messages.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))
    if "kafka.bootstrap.servers" in options:
        w = rows.write.format("kafka").option("topic", topic)
        for k, v in options.items():
            w = w.option(k, v)
        w.save()
        return
    stamped = rows.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    stamped.select(*[f.name for f in TOPIC_SCHEMA.fields]).write.mode("append") \
        .parquet(f"{options['path'].rstrip('/')}/publish-{uuid.uuid4().hex[:12]}")


def read_topic(spark, options: dict, topic: str) -> DataFrame:
    """All records of a file-layout topic (batch read)."""
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", True).parquet(options["path"]) \
        .where(F.col("topic") == topic)
