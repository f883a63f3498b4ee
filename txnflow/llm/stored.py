"""Intermediate tables kept in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnflow.session import work_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost.  Each call writes a new folder.  With ``free_shuffles``, Spark
    removes the shuffle files of the write at its end, not at some later time.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
