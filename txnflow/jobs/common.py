"""Session setup shared by the command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnflow.session import use_utc


def session(app: str) -> SparkSession:
    """The job's session (settings come from spark-submit), pinned to UTC."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    use_utc(spark)
    return spark
