"""Dashboard series over the curated transactions.

All are grouped aggregations with map-side partial aggregation, so a hot
user, merchant or city costs one pre-aggregated row per task before the
shuffle.  Series built from report fields use the same report rows the
endpoint receives (UTC calendar fields, VND amounts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions import bucket_minutes, iso_z
from txnflow.operators.report import report_rows
from txnflow.session import use_utc
from txnflow.sources.tables import curated_layout, curated_table


def report_rows_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full report rows (16 fields and the resolved event time) of the curated data."""
    use_utc(spark)
    return report_rows(curated_layout(curated_table(spark, folder)), full=True)


def curated_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full report rows of the curated data that have an event time."""
    return report_rows_full(spark, folder).filter(F.col("event_time").isNotNull())


def hourly_spend_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, VND spend and distinct users per hourly time bucket."""
    return (curated_report_rows(spark, folder).groupBy("TimeBucket60Min")
            .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd"),
                 F.countDistinct("User").alias("n_users")))


def two_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, VND spend and mean amount per two-hour bucket."""
    agg = (curated_report_rows(spark, folder).groupBy("TimeBucket2H")
           .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd")))
    return agg.withColumn("mean_amount", F.col("amount_vnd") / F.col("n_txn"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday: transactions, spend, active days and spend per active day."""
    agg = (curated_report_rows(spark, folder)
           .groupBy("DayOfWeekNum", "DayOfWeekName", "IsWeekend")
           .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd"),
                F.countDistinct("TxnDate").alias("n_days")))
    return agg.withColumn("amount_per_day", F.col("amount_vnd") / F.col("n_days"))


def hour_weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Heat map cells: transactions and VND spend per UTC weekday and hour."""
    return (curated_report_rows(spark, folder).groupBy("DayOfWeekNum", "Hour")
            .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd")))


def daily_totals_with_change(spark: SparkSession, folder: str) -> DataFrame:
    """Daily VND spend and its change against the previous day with data.

    The window runs over the daily aggregate (one row per calendar day), so
    its single ordered partition stays small however large the input is.
    """
    daily = (curated_report_rows(spark, folder).groupBy("TxnDate")
             .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("Amount").alias("amount_vnd")))
    prev = F.lag("amount_vnd").over(Window.orderBy("TxnDate"))
    out = daily.withColumn("prev_amount", prev)
    change = F.when(F.col("prev_amount").isNull() | (F.col("prev_amount") == 0), F.lit(None)) \
        .otherwise(100.0 * (F.col("amount_vnd") - F.col("prev_amount")) / F.col("prev_amount"))
    return out.withColumn("change_pct", change.cast("double"))


def top_merchants_by_spend(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the highest VND spend, ranked 1..k.

    A top-k sort keeps only ``k`` rows per task before merging, so no task
    ever sorts the whole merchant list.
    """
    use_utc(spark)
    per_merchant = (curated_table(spark, folder).groupBy("merchant_name")
                    .agg(F.sum("amount").alias("amount_vnd"), F.count(F.lit(1)).alias("n_txn")))
    order = [F.col("amount_vnd").desc(), F.col("merchant_name").asc_nulls_last()]
    top = per_merchant.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "merchant_name", "amount_vnd", "n_txn")


def user_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day: transactions, VND spend and distinct cards."""
    use_utc(spark)
    return (curated_table(spark, folder).filter(F.col("event_time").isNotNull())
            .groupBy("user_id", F.to_date("event_time").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").alias("amount_vnd"),
                 F.countDistinct("card").alias("n_cards")))


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card of each user: count, spend, first and last time, merchants."""
    use_utc(spark)
    return (curated_table(spark, folder).groupBy("user_id", "card")
            .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").alias("amount_vnd"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
                 F.countDistinct("merchant_name").alias("n_merchants")))


def city_merchant_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per city and merchant, per city, and in total, in one rollup."""
    use_utc(spark)
    agg = (curated_table(spark, folder).rollup("merchant_city", "merchant_name")
           .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").alias("amount_vnd"),
                F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "merchant").when(F.col("_gid") == 1, "city").otherwise("total")
    return agg.select(level.alias("level"), "merchant_city", "merchant_name", "n_txn", "amount_vnd")


def approx_distinct_merchants_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: exact transactions and an estimate (1% error) of merchants."""
    use_utc(spark)
    return (curated_table(spark, folder).groupBy("merchant_city")
            .agg(F.count(F.lit(1)).alias("n_txn"),
                 F.approx_count_distinct("merchant_name", 0.01).cast("double").alias("n_merchants_est")))


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day: rows and approximate p50, p95 and p99 VND amounts."""
    use_utc(spark)
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], 10000)
    agg = (curated_table(spark, folder).filter(F.col("event_time").isNotNull())
           .groupBy(F.to_date("event_time").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")))
    return agg.select("event_date", "n_rows", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def minute_buckets(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (60, 25)) -> DataFrame:
    """Each distinct event time with its within-hour bucket for each size."""
    use_utc(spark)
    times = curated_table(spark, folder).select("event_time").filter(F.col("event_time").isNotNull()).distinct()
    return times.select("event_time", *[iso_z(bucket_minutes(F.col("event_time"), m)).alias(f"bucket_m{m}")
                                        for m in sizes])


def count_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows per Parquet data file and in total (file_name null)."""
    use_utc(spark)
    agg = (curated_table(spark, folder).rollup("file_name")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.max("batch_id").alias("_batch"),
                F.grouping_id().alias("_gid")))
    return agg.select("file_name", F.when(F.col("_gid") == 0, F.col("_batch")).alias("batch_id"), "n_rows")


# DuckDB statements of the same results, over the stored tables as views;
# the tests compare each query with its statement.
_REPORT_BASE = """
  SELECT coalesce(try_cast(user_id AS DOUBLE), 0.0) AS "User", amount AS "Amount",
         (event_time AT TIME ZONE 'UTC') AS t
  FROM curated_rows
  WHERE event_time IS NOT NULL
    AND (user_id IS NULL OR user_id = '' OR try_cast(trim(user_id) AS DOUBLE) IS NOT NULL)
"""

HOURLY_SPEND_BUCKETS_SQL = f"""
SELECT strftime(date_trunc('hour', t), '%Y-%m-%dT%H:%M:%SZ') AS "TimeBucket60Min",
       count(*) AS n_txn, sum("Amount") AS amount_vnd, count(DISTINCT "User") AS n_users
FROM ({_REPORT_BASE}) GROUP BY 1
"""

TWO_HOUR_ACTIVITY_SQL = f"""
SELECT strftime(date_trunc('day', t) + to_hours(CAST(floor(hour(t) / 2) * 2 AS BIGINT)),
                '%Y-%m-%dT%H:%M:%SZ') AS "TimeBucket2H",
       count(*) AS n_txn, sum("Amount") AS amount_vnd, sum("Amount") / count(*) AS mean_amount
FROM ({_REPORT_BASE}) GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(t) - 1 AS INTEGER) AS "DayOfWeekNum", dayname(t) AS "DayOfWeekName",
       CAST(CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS "IsWeekend",
       count(*) AS n_txn, sum("Amount") AS amount_vnd, count(DISTINCT CAST(t AS DATE)) AS n_days,
       sum("Amount") / count(DISTINCT CAST(t AS DATE)) AS amount_per_day
FROM ({_REPORT_BASE}) GROUP BY 1, 2, 3
"""

HOUR_WEEKDAY_MATRIX_SQL = f"""
SELECT CAST(isodow(t) - 1 AS INTEGER) AS "DayOfWeekNum", CAST(hour(t) AS INTEGER) AS "Hour",
       count(*) AS n_txn, sum("Amount") AS amount_vnd
FROM ({_REPORT_BASE}) GROUP BY 1, 2
"""

DAILY_TOTALS_WITH_CHANGE_SQL = f"""
WITH d AS (SELECT strftime(t, '%Y-%m-%d') AS "TxnDate", count(*) AS n_txn, sum("Amount") AS amount_vnd
           FROM ({_REPORT_BASE}) GROUP BY 1),
p AS (SELECT *, lag(amount_vnd) OVER (ORDER BY "TxnDate") AS prev_amount FROM d)
SELECT "TxnDate", n_txn, amount_vnd, prev_amount,
       CASE WHEN prev_amount IS NULL OR prev_amount = 0 THEN NULL
            ELSE 100.0 * (amount_vnd - prev_amount) / prev_amount END AS change_pct
FROM p
"""

TOP_MERCHANTS_BY_SPEND_SQL = """
WITH m AS (SELECT merchant_name, sum(amount) AS amount_vnd, count(*) AS n_txn
           FROM curated_rows GROUP BY merchant_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY amount_vnd DESC, merchant_name ASC NULLS LAST) AS INTEGER)
             AS rank, merchant_name, amount_vnd, n_txn FROM m)
SELECT * FROM r WHERE rank <= 20
"""

USER_DAILY_SPEND_SQL = """
SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS txn_date, count(*) AS n_txn,
       sum(amount) AS amount_vnd, count(DISTINCT card) AS n_cards
FROM curated_rows WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

CARD_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, card, count(*) AS n_txn, sum(amount) AS amount_vnd,
       min(event_time) AT TIME ZONE 'UTC' AS first_event, max(event_time) AT TIME ZONE 'UTC' AS last_event,
       count(DISTINCT merchant_name) AS n_merchants
FROM curated_rows GROUP BY 1, 2
"""

CITY_MERCHANT_ROLLUP_SQL = """
SELECT CASE grouping(merchant_city, merchant_name) WHEN 0 THEN 'merchant' WHEN 1 THEN 'city' ELSE 'total' END
           AS level,
       merchant_city, merchant_name, count(*) AS n_txn, sum(amount) AS amount_vnd
FROM curated_rows GROUP BY ROLLUP (merchant_city, merchant_name)
"""

MINUTE_BUCKETS_SQL = """
SELECT event_time AT TIME ZONE 'UTC' AS event_time,
       strftime(date_trunc('hour', event_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ') AS bucket_m60,
       strftime(date_trunc('hour', event_time AT TIME ZONE 'UTC')
                + to_minutes(CAST(floor(minute(event_time AT TIME ZONE 'UTC') / 25) * 25 AS BIGINT)),
                '%Y-%m-%dT%H:%M:%SZ') AS bucket_m25
FROM (SELECT DISTINCT event_time FROM curated_rows WHERE event_time IS NOT NULL)
"""

COUNT_ROWS_PER_FILE_SQL = """
SELECT file_name, CASE WHEN grouping(file_name) = 0 THEN max(batch_id) END AS batch_id, count(*) AS n_rows
FROM curated_rows GROUP BY ROLLUP (file_name)
"""
