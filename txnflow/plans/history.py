"""Queries that look across time: backfills, card history, retries and past rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import build_event_time, convert_amount, fraud_flag, report_amount
from txnflow.layouts import DEFAULT_USD_VND_RATE
from txnflow.operators.curate import curate_history
from txnflow.operators.messages import decode_messages, valid_messages
from txnflow.operators.rates import attach_known_rate, rate_periods, resolve_daily_rates
from txnflow.operators.retries import without_retries
from txnflow.operators.velocity import card_velocity
from txnflow.session import use_utc
from txnflow.sources.tables import card_messages, rate_responses, rate_store, raw_transactions

# The card file's local time, and the rate of days for which none is known.
BACKFILL_ZONE = "Asia/Ho_Chi_Minh"
BACKFILL_DEFAULT_RATE = 24000


def plain_names(df: DataFrame) -> DataFrame:
    """Column names without spaces, ``&`` and ``?``, as SQL tools prefer them."""
    return df.toDF(*[c.translate(str.maketrans("", "", " &?")) for c in df.columns])


def backfill_curated_history(spark: SparkSession, folder: str, source_tz: str = BACKFILL_ZONE,
                             default_rate: float = BACKFILL_DEFAULT_RATE) -> DataFrame:
    """The raw card file curated at each transaction day's own rate."""
    use_utc(spark)
    rates = resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder), default_rate=default_rate)
    return plain_names(curate_history(raw_transactions(spark, folder), rates, source_tz, default_rate))


def card_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its card's activity in the hour and day before it."""
    use_utc(spark)
    decoded = decode_messages(card_messages(spark, folder), keep=["partition", "offset"])
    txns = decoded.select("partition", "offset", "User", "Card",
                          build_event_time(F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time")).alias("event_time"),
                          fraud_flag(F.col("`Is Fraud?`")).alias("IsFraudFlag"), report_amount(F.col("Amount")).alias("usd"))
    return card_velocity(txns.dropna(subset=["User", "Card", "event_time"])).drop("User", "Card", "usd")


def republish_without_retries(spark: SparkSession, folder: str, window_seconds: float = 60) -> DataFrame:
    """The messages that a clean copy of the topic holds, without producer retries."""
    use_utc(spark)
    messages = card_messages(spark, folder).select("partition", "offset", "key", "value", "timestamp")
    return without_retries(messages, window_seconds)


def live_rate_conversion(spark: SparkSession, folder: str, default_rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """Each valid message's amount in VND at the rate known when it arrived."""
    use_utc(spark)
    valid = valid_messages(decode_messages(card_messages(spark, folder), keep=["partition", "offset", "timestamp"]))
    rated = attach_known_rate(valid, rate_periods(rate_store(spark, folder), rate_responses(spark, folder)), default_rate=default_rate)
    return rated.select("partition", "offset", "usd_vnd", "rate_source", convert_amount(F.col("Amount"), F.col("usd_vnd")).alias("amount_vnd"))
