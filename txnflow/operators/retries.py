"""Producer retries: messages sent again with the same key and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def without_retries(messages: DataFrame, window_seconds: float = 60) -> DataFrame:
    """Messages except those that repeat an earlier one within ``window_seconds``.

    Messages are ordered by time, then partition, then offset, over all
    partitions.  A repeat is measured against the nearest equal message, whether
    or not that one is a retry itself, so a longer pause starts a new purchase.
    Null keys are equal; a message without a value is never a retry.

    The hash leads the sort, so whole messages are compared only where it repeats.
    """
    same = Window.partitionBy("_hash", "key", "value").orderBy("timestamp", "partition", "offset")
    age = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(same))
    kept = (messages.where("value is not null").withColumn("_hash", F.xxhash64("key", "value"))
            .withColumn("_age", age).where(F.col("_age").isNull() | (F.col("_age") > int(window_seconds * 1_000_000)))
            .drop("_hash", "_age"))
    return kept.unionByName(messages.where("value is null"))
