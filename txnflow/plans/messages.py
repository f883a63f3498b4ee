"""Queries over the transaction topic: curation, rejections, retries, lateness.

The topic table has one row per delivered message.  Decoding and the keep
filter are narrow; every query here is one scan plus at most one grouped
aggregation (partial aggregation absorbs hot keys such as one busy
partition or user) and a broadcast of the small per-day rate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions import build_event_time, error_flag, fraud_flag
from txnflow.functions.numbers import strip_ws
from txnflow.operators.curate import curate_messages
from txnflow.operators.messages import decode_messages, is_valid, rejection_reason, valid_messages
from txnflow.operators.rates import attach_rate, resolve_daily_rates
from txnflow.session import use_utc
from txnflow.sources.tables import card_messages, rate_responses, rate_store

_HOUR_MICROS = 3_600_000_000


def daily_rates(spark: SparkSession, folder: str, span: tuple[str, str] | None = None) -> DataFrame:
    """The resolved USD/VND rate per day from the stored tables."""
    return resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder), span)


def decode_card_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the 15 raw fields, with its position and time."""
    use_utc(spark)
    return decode_messages(card_messages(spark, folder), keep=["partition", "offset", "timestamp"])


def valid_card_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages the stream keeps (not fraud, no error, full date)."""
    return valid_messages(decode_card_messages(spark, folder))


def curate_card_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages as curated rows: VND amount, event time, hour, weekday.

    The batch form of the curation stream, over the stored topic rows.
    """
    use_utc(spark)
    return curate_messages(card_messages(spark, folder), daily_rates(spark, folder))


def attach_processing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept message with the rate (and its source) of its ingest day."""
    use_utc(spark)
    valid = valid_messages(decode_messages(card_messages(spark, folder), keep=["partition", "offset", "timestamp"]))
    with_rate = attach_rate(valid, daily_rates(spark, folder), F.to_date("timestamp"))
    return with_rate.select("partition", "offset", "rate_date", "usd_vnd", "rate_source")


def rejected_message_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped messages counted under the first reason that drops them."""
    use_utc(spark)
    decoded = decode_messages(card_messages(spark, folder), keep=[])
    return (decoded.select(rejection_reason().alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages")))


def suspected_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of messages with identical key and value bytes (two or more).

    Reports the first copy (earliest time, then partition, then offset), the
    number of copies and the seconds between first and last.  Nothing is
    removed: equal purchases look the same as retries.  The SHA-256 digest of a
    value stands for its bytes, so whole messages are not shuffled.
    """
    use_utc(spark)
    msgs = card_messages(spark, folder).filter(F.col("value").isNotNull())
    groups = (msgs.groupBy("key", F.unhex(F.sha2("value", 256)).alias("_digest"))
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
                   F.max("timestamp").alias("_last"))
              .filter(F.col("copies") >= 2))
    span = (F.unix_micros("_last") - F.unix_micros(F.col("_first.timestamp"))) / F.lit(1e6)
    return groups.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                         "copies", span.alias("span_s"))


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest day: messages, valid ones, those without time, late ones, max lag.

    A valid message is late when its event time is more than 24 hours before
    its ingest time.
    """
    use_utc(spark)
    decoded = decode_messages(card_messages(spark, folder), keep=["timestamp"])
    et = build_event_time(F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time"))
    rows = decoded.select(F.to_date("timestamp").alias("ingest_date"),
                          F.coalesce(is_valid(), F.lit(False)).alias("valid"),
                          ((F.unix_micros("timestamp") - F.unix_micros(et)) / F.lit(float(_HOUR_MICROS))).alias("lag_h"),
                          et.isNull().alias("no_time"))
    v = F.col("valid")
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(v).alias("n_valid"),
        F.count_if(v & F.col("no_time")).alias("n_no_time"),
        F.count_if(v & (F.col("lag_h") > 24)).alias("n_late"),
        F.max(F.when(v, F.col("lag_h"))).alias("max_lag_hours"))


def error_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per reported error type, splitting comma-joined lists."""
    use_utc(spark)
    decoded = decode_messages(card_messages(spark, folder), keep=[])
    flagged = decoded.filter(error_flag(F.col("`Errors?`")) == 1)
    parts = F.array_distinct(F.filter(F.transform(F.split(F.col("`Errors?`"), ",", -1), strip_ws),
                                      lambda p: p != ""))
    exploded = flagged.select(F.explode(parts).alias("error_type"),
                              fraud_flag(F.col("`Is Fraud?`")).alias("_fraud"))
    return exploded.groupBy("error_type").agg(F.count(F.lit(1)).alias("n_messages"),
                                               F.sum("_fraud").cast("bigint").alias("n_fraud"))


def distinct_cards_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest day: exact valid messages and estimated distinct (user, card).

    The estimate is a HyperLogLog++ sketch with 1% relative standard error,
    so the cost per day stays constant however many cards are active.
    """
    use_utc(spark)
    valid = valid_messages(decode_messages(card_messages(spark, folder), keep=["timestamp"]))
    return (valid.groupBy(F.to_date("timestamp").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.approx_count_distinct(F.struct("User", "Card"), 0.01).cast("double").alias("n_cards_est")))


def mcc_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """VND spend, share of the total and rank per merchant category code."""
    use_utc(spark)
    curated = curate_messages(card_messages(spark, folder), daily_rates(spark, folder), keep=["MCC"])
    per_mcc = curated.groupBy("MCC").agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd"))
    total = F.sum("amount_vnd").over(Window.partitionBy())
    order = Window.orderBy(F.col("amount_vnd").desc(), F.col("MCC").asc_nulls_last())
    return per_mcc.select("MCC", "n_txn", "amount_vnd",
                          F.when(total != 0, F.col("amount_vnd") / total).alias("share"),
                          F.row_number().over(order).alias("rank"))


# DuckDB statement of the same result, over the stored tables as views; the
# test compares the query with it.
SUSPECTED_RETRY_DUPLICATES_SQL = """
SELECT struct_extract(arg_min({'p': "partition", 'o': "offset"}, ("timestamp", "partition", "offset")), 'p')
           AS "partition",
       struct_extract(arg_min({'p': "partition", 'o': "offset"}, ("timestamp", "partition", "offset")), 'o')
           AS "offset",
       count(*) AS copies,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_s
FROM card_messages WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) >= 2
"""
