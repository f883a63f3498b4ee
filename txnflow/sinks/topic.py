"""Writing keyed messages to a transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def producer_options(servers: str, acks: str = "1", compression: str = "snappy", retries: int = 3) -> dict[str, str]:
    """Options of the Kafka writer: who acknowledges, how batches are compressed and how often sends are retried."""
    return {"kafka.bootstrap.servers": servers, "kafka.acks": str(acks),
            "kafka.compression.type": compression, "kafka.retries": str(retries)}


def write_topic(messages: DataFrame, topic: str, options: dict[str, str] | None = None, folder: str | None = None) -> None:
    """Send ``key`` and ``value`` to a Kafka topic, or append them to a Parquet topic ``folder``."""
    rows = messages.select("key", "value")
    if folder:
        rows.withColumn("topic", F.lit(topic)).write.mode("append").parquet(folder)
    else:
        rows.write.format("kafka").options(**(options or {})).option("topic", topic).save()
