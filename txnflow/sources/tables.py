"""Readers of the stored Parquet tables, renamed to the record layouts.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
rename columns, so filters and projections written later still reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.layouts import CURATED_TABLE_COLUMNS, SOURCE_TABLE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename table columns to layout names; other columns are kept."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw card file (``source_txn``) under the 15 raw field names."""
    return rename(read_table(spark, folder, "source_txn"), SOURCE_TABLE_COLUMNS)


def curated_table(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows (``curated_rows``) as stored, snake-case columns."""
    return read_table(spark, folder, "curated_rows")


def curated_layout(df: DataFrame) -> DataFrame:
    """Curated table columns renamed to the curated layout field names."""
    return rename(df, CURATED_TABLE_COLUMNS)


def card_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction topic as delivered: key, value, topic, partition, ..."""
    return read_table(spark, folder, "card_messages")


def rate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched rate payloads: fetched_at, source, status, body."""
    return read_table(spark, folder, "rate_responses")


def rate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily rates: date (dd/mm/yyyy), usd_sell, written_at."""
    return read_table(spark, folder, "rate_store")


def push_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request of past export runs."""
    return read_table(spark, folder, "push_receipts")


def batch_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file in the batch CSV folder: file_name, line_no, line."""
    return read_table(spark, folder, "batch_file_lines")
