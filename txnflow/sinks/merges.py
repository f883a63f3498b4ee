"""New curated Parquet files as CSV batches, each file once.

The batch folder keeps a record of the files that every run took.  A run first records
its files with the name of its batch, then writes the batch under that name.  If it
crashes in between, the next run finds a recorded batch that isn't complete and writes
it again in the same place, so its rows are there once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnflow.layouts import CURATED_FIELDS
from txnflow.sinks.files import write_batch_csv
from txnflow.streaming.checkpoints import is_written

TAKEN = "file_name string, batch string, run int"
# Hidden from readers of the folder's batches by its first character.
RECORD = "_merged_files"


def taken_files(spark: SparkSession, batch_folder: str) -> DataFrame:
    """The files that earlier runs took: ``file_name``, ``batch`` and ``run``."""
    try:
        return spark.read.schema(TAKEN).parquet(f"{batch_folder.rstrip('/')}/{RECORD}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], TAKEN)


def merge_new_files(names: DataFrame, read: Callable[[list[str]], DataFrame], batch_folder: str, num_files: int | None = None) -> str | None:
    """Write the rows of all files that no earlier run took as one CSV batch; returns its name, or None without new rows.

    ``names`` lists the ``file_name`` of every file that is there now, and ``read`` gives the
    curated rows of those asked for.
    """
    spark = names.sparkSession
    taken = taken_files(spark, batch_folder)

    def write(files: list[str], batch: str) -> None:
        rows = read(files).select(*[f"`{f}`" for f in CURATED_FIELDS])
        write_batch_csv(rows, batch_folder, batch, num_files)

    last = taken.select("run", "batch").orderBy(F.desc("run")).first()
    if last and last.batch and not is_written(spark, f"{batch_folder.rstrip('/')}/{last.batch}.csv"):
        write([row.file_name for row in taken.where(F.col("run") == last.run).collect()], last.batch)
    new = [row.file_name for row in names.select("file_name").distinct().join(taken, "file_name", "left_anti").collect()]  # this run's files
    if not new:
        return None
    batch = None if read(new).isEmpty() else f"batch_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    record = spark.createDataFrame([(name, batch, last.run + 1 if last else 1) for name in new], TAKEN)
    record.coalesce(1).write.mode("append").parquet(f"{batch_folder.rstrip('/')}/{RECORD}")
    if batch:
        write(new, batch)
    return batch
