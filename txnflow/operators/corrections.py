"""Amounts that were converted before their day's final rate was known, put right.

The stream converts a message at the rate known when it arrives.  A rate that is stored
or fetched later holds for the whole day, so amounts converted earlier differ from it.
``rated_amounts`` keeps what a later correction needs beside the curated fields: the
message's place in the topic, its amount in USD and the rate used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import convert_amount
from txnflow.layouts import CURATED_TYPES, DEFAULT_USD_VND_RATE
from txnflow.operators.curate import curated_columns, enrich
from txnflow.operators.messages import decode_messages, valid_messages
from txnflow.operators.rates import attach_known_rate, attach_rate
from txnflow.session import kept_table
from txnflow.sinks.days import read_days, replace_days

RATED = f"{CURATED_TYPES}, partition int, offset long, usd string, usd_vnd double"


def rated_amounts(messages: DataFrame, periods: DataFrame, default_rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """Curated rows at the rate known on arrival, with ``partition``, ``offset``, ``usd``, ``usd_vnd`` and the ``day`` of arrival."""
    valid = valid_messages(decode_messages(messages, keep=["partition", "offset", "timestamp"]))
    rated = enrich(attach_known_rate(valid, periods, default_rate=default_rate))
    return rated.select(*curated_columns(), "partition", "offset", F.col("Amount").alias("usd"), "usd_vnd", F.to_date("timestamp").alias("day"))


def correct_amounts(table: str, rates: DataFrame, default_rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """Convert the amounts of a day table again at each day's final rate; returns one row for each amount that changed.

    ``table`` is the folder of a day table with the columns of ``rated_amounts``.  Only days with a
    changed amount are written, and readers see all corrections or none.  Rows whose amount stays as it
    was, such as unreadable ones (0.0), are left as they are.  A second run finds nothing to correct.
    """
    spark = rates.sparkSession
    final = kept_table(rates, "final-rates")

    def again(rows: DataFrame) -> DataFrame:
        rated = attach_rate(rows.withColumnRenamed("usd_vnd", "rate_before"), final, F.col("day"), default_rate, stored=True)
        return rated.withColumn("amount_after", convert_amount(F.col("usd"), F.col("usd_vnd")))

    changed = F.col("amount_after") != F.col("Amount")
    found = kept_table(again(read_days(spark, table, RATED)).where(changed).select(
        "partition", "offset", "rate_before", F.col("usd_vnd").alias("rate_after"), F.col("Amount").alias("amount_before"), "amount_after", "day"), "corrections")
    days = [row.day for row in found.select("day").distinct().collect()]
    if days:
        rows = again(read_days(spark, table, RATED, days))
        right = {"Amount": F.col("amount_after"), "usd_vnd": F.when(changed, F.col("usd_vnd")).otherwise(F.col("rate_before"))}
        names = spark.createDataFrame([], RATED).columns
        replace_days(rows.select(*[right.get(c, F.col(f"`{c}`")).alias(c) for c in names], "day"), table)
    return found.drop("day")
