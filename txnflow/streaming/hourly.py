"""Running message counts and VND totals per ingest hour of the topic.

A stateful streaming aggregation keyed by the UTC hour of the ingest
timestamp.  Every micro-batch emits the hours it changed (update mode),
written under its batch id; the current result is the latest emitted row
per hour.  State holds one small row per hour, and since rows are grouped by
ingest time none is ever late.  The checkpoint keeps counts exact across a
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from txnflow.functions import convert_amount
from txnflow.layouts import DEFAULT_USD_VND_RATE
from txnflow.operators.messages import decode_messages, is_valid
from txnflow.operators.rates import attach_rate


def hourly_counts(messages: DataFrame, rates: DataFrame,
                  default_rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """Per ingest hour: all messages, curated ones and their VND total.

    Works on a batch or a streaming DataFrame of topic rows.
    """
    decoded = decode_messages(messages, keep=["timestamp"])
    priced = attach_rate(decoded, rates, F.to_date("timestamp"), default_rate)
    kept = F.coalesce(is_valid(), F.lit(False))
    rows = priced.select(F.date_trunc("hour", "timestamp").alias("hour_start"), kept.alias("_kept"),
                         F.when(kept, convert_amount(F.col("Amount"), F.col("usd_vnd"))).alias("_vnd"))
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("_kept").alias("n_curated"),
        F.coalesce(F.sum("_vnd"), F.lit(0.0)).alias("amount_vnd"))


def start_hourly_counts(messages: DataFrame, rates: DataFrame, output_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stateful hourly aggregation; updates go under ``output_path``."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (hourly_counts(messages, rates).writeStream.outputMode("update")
              .foreachBatch(commit).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The current count of every hour: its most recently emitted row."""
    try:
        updates = spark.read.parquet(output_path)
    except AnalysisException:
        return spark.createDataFrame([], "hour_start timestamp, n_messages long, n_curated long, amount_vnd double")
    latest = updates.groupBy("hour_start").agg(
        F.max_by(F.struct("n_messages", "n_curated", "amount_vnd"), "batch_id").alias("_r"))
    return latest.select("hour_start", "_r.n_messages", "_r.n_curated", "_r.amount_vnd")
