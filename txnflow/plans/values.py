"""Value-level views of the raw card file: how each text field is read.

Each query lists the distinct texts of a field (or field combination) next
to the value the pipeline derives from it, which makes parsing rules easy
to audit.  Distinct is a shuffle with partial aggregation on each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import (
    amount_cleaned,
    build_event_time,
    convert_amount,
    display_date,
    display_time,
    error_flag,
    fraud_flag,
    hour_from_text,
    report_amount,
    report_user,
    weekday_label,
)
from txnflow.layouts import DEFAULT_USD_VND_RATE, RAW_FIELDS
from txnflow.operators.messages import encode_messages
from txnflow.operators.report import event_time_rule, report_rows
from txnflow.session import use_utc
from txnflow.sources.tables import raw_transactions, read_table


def _source(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "source_txn")


def amount_cleaned_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount text with its ``$``-stripped signed float value."""
    amounts = _source(spark, folder).select("amount").distinct()
    return amounts.select("amount", amount_cleaned(F.col("amount")).alias("amount_cleaned"))


def convert_amounts_vnd(spark: SparkSession, folder: str, rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """Each amount text with its whole VND value at ``rate``."""
    amounts = _source(spark, folder).select("amount").distinct()
    return amounts.select("amount", convert_amount(F.col("amount"), rate).alias("amount_vnd"))


def report_amount_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount text with the signed, unconverted report amount."""
    amounts = _source(spark, folder).select("amount").distinct()
    return amounts.select("amount", report_amount(F.col("amount")).alias("report_amount"))


def report_user_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each user text with its report number and whether report rows keep it."""
    users = _source(spark, folder).select("user_id").distinct()
    value = report_user(F.col("user_id"))
    return users.select("user_id", value.alias("report_user"), value.isNotNull().alias("kept"))


def error_fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each (errors, is_fraud) text pair with its 0/1 report flags."""
    pairs = _source(spark, folder).select("errors", "is_fraud").distinct()
    return pairs.select("errors", "is_fraud", error_flag(F.col("errors")).alias("HasErrorFlag"),
                        fraud_flag(F.col("is_fraud")).alias("IsFraudFlag"))


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return _source(spark, folder).select("txn_year", "txn_month", "txn_day", "txn_time").distinct()


def event_time_from_parts(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    """Each date/time part combination with event time, hour and weekday label."""
    parts = _parts(spark, folder)
    et = build_event_time(F.col("txn_year"), F.col("txn_month"), F.col("txn_day"), F.col("txn_time"), source_tz)
    return parts.select("*", et.alias("event_time"), hour_from_text(F.col("txn_time")).alias("Hour")) \
        .withColumn("DayOfWeek", weekday_label(F.col("event_time")))


def display_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each date/time part combination as dd/mm/yyyy and HH:mm:ss text."""
    parts = _parts(spark, folder)
    return parts.select("*", display_date(F.col("txn_year"), F.col("txn_month"), F.col("txn_day"))
                        .alias("display_date"), display_time(F.col("txn_time")).alias("display_time"))


def refund_totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day of the raw file: refunds, their USD total and users.

    A refund is a row whose signed report amount is below 0; its day is the
    UTC date of the event time the report resolves from the date parts.
    """
    use_utc(spark)
    raw = raw_transactions(spark, folder)
    rows = raw.select(report_amount(F.col("Amount")).alias("usd"),
                      F.to_date(event_time_rule(set(RAW_FIELDS))).alias("event_date"), "User")
    return (rows.filter(F.col("usd") < 0).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_refunds"), F.sum("usd").alias("usd_total"),
                 F.countDistinct("User").alias("n_users")))


def raw_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full report rows of the raw card file (USD amounts, times from date parts)."""
    use_utc(spark)
    return report_rows(raw_transactions(spark, folder), full=True)


def produce_card_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw card file as keyed JSON messages, one per source row."""
    use_utc(spark)
    return encode_messages(raw_transactions(spark, folder))


# DuckDB statements of the same results, over the stored tables as views;
# the tests compare each query with its statement.
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _decimal_sql(x: str) -> str:
    s = _STRIP.format(x=x)
    return f"CASE WHEN regexp_matches({s}, {_NUM}) THEN CAST({s} AS DOUBLE) END"


CONVERT_AMOUNTS_VND_SQL = f"""
SELECT amount, coalesce(round_even(abs({_decimal_sql("replace(replace(amount, '$', ''), ',', '')")}) * 25000.0, 0),
                        0.0) AS amount_vnd
FROM (SELECT DISTINCT amount FROM source_txn)
"""

REPORT_AMOUNT_VALUES_SQL = f"""
SELECT amount, coalesce({_decimal_sql("replace(replace(amount, '$', ''), ',', '')")}, 0.0) AS report_amount
FROM (SELECT DISTINCT amount FROM source_txn)
"""

REPORT_USER_VALUES_SQL = f"""
SELECT user_id,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 0.0 ELSE {_decimal_sql("user_id")} END AS report_user,
       (user_id IS NULL OR user_id = '' OR {_decimal_sql("user_id")} IS NOT NULL) AS kept
FROM (SELECT DISTINCT user_id FROM source_txn)
"""

ERROR_FRAUD_FLAGS_SQL = """
SELECT errors, is_fraud,
       CAST(CASE WHEN lower(regexp_replace(coalesce(errors, ''), '^\\s+|\\s+$', '', 'g'))
                      IN ('', 'no', 'none', 'false') THEN 0 ELSE 1 END AS INTEGER) AS "HasErrorFlag",
       CAST(CASE WHEN lower(regexp_replace(coalesce(is_fraud, ''), '^\\s+|\\s+$', '', 'g'))
                      IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS "IsFraudFlag"
FROM (SELECT DISTINCT errors, is_fraud FROM source_txn)
"""

DISPLAY_DATE_TIME_SQL = """
SELECT txn_year, txn_month, txn_day, txn_time,
       CASE WHEN regexp_matches(txn_day, '^\\s*[+-]?[0-9]+\\s*$') AND regexp_matches(txn_month, '^\\s*[+-]?[0-9]+\\s*$')
            THEN printf('%02d/%02d/%s', CAST(trim(txn_day) AS BIGINT), CAST(trim(txn_month) AS BIGINT), txn_year)
            ELSE '' END AS display_date,
       CASE WHEN txn_time IS NULL THEN ''
            WHEN len(string_split(txn_time, ':')) = 2 THEN txn_time || ':00'
            ELSE txn_time END AS display_time
FROM (SELECT DISTINCT txn_year, txn_month, txn_day, txn_time FROM source_txn)
"""
