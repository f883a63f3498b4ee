"""Tables split by day, where a run writes only the days that it changes.

The rows of a day lie in one folder, ``<root>/part=<run>/day=<date>``.  A version lists
the folder of every day and the source files whose rows it holds.  A run writes its days
to new folders and then commits a new version with them; all other days stay where they
are.  Readers open the folders of one version, so they see all changes of a run or none,
and what a crashed run left behind is never read.  Folders of earlier versions stay, for
readers that began before; a storage rule can expire them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sinks.tables import latest_version, version_path, write_version

HELD = "day date, part string, file_name string"
# Spark's folder name for rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def held(spark: SparkSession, root: str) -> DataFrame:
    """What the newest version holds: rows with ``day`` and ``part``, and rows with the ``file_name`` of a source file."""
    version = latest_version(spark, root)
    return spark.createDataFrame([], HELD) if version is None else spark.read.schema(HELD).parquet(version_path(spark, root, version))


def read_days(spark: SparkSession, root: str, schema: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The rows of ``days`` (all by default; None stands for rows without one), with their ``day`` as last column.

    Only the files of these days are opened.  ``schema`` names the table's other columns.
    """
    root, wanted = root.rstrip("/"), None if days is None else set(days)
    folders = [f"{root}/part={row.part}/day={row.day or NO_DAY}" for row in held(spark, root).where("part is not null").collect()  # one row per day
               if wanted is None or row.day in wanted]
    if not folders:
        return spark.createDataFrame([], f"{schema}, day date")
    return spark.read.option("basePath", root).schema(f"{schema}, part string, day date").parquet(*folders).drop("part")


def replace_days(rows: DataFrame, root: str, files: Iterable[str] = ()) -> None:
    """Make ``rows`` the whole content of the days in their column ``day``, and record ``files`` as held.

    Each day ends up in few files: small ones are joined, and a day with very many rows is split.
    """
    spark, root, part = rows.sparkSession, root.rstrip("/"), f"p{uuid.uuid4().hex[:12]}"
    before = held(spark, root)
    spark.sql("SELECT /*+ REBALANCE(day) */ * FROM {rows}", rows=rows).write.partitionBy("day").parquet(f"{root}/part={part}")
    written = spark.read.schema("day date").parquet(f"{root}/part={part}").distinct().select("day", F.lit(part).alias("part"))
    kept = before.join(written.select(F.col("day").alias("_day"), F.lit(True).alias("_new")), F.col("day").eqNullSafe(F.col("_day")) & F.col("part").isNotNull(), "left")
    added = spark.createDataFrame([(name,) for name in files], "file_name string")
    write_version(kept.where("_new is null").select("day", "part", "file_name").unionByName(written, allowMissingColumns=True)
                  .unionByName(added, allowMissingColumns=True).coalesce(1), root)


def add_new_files(names: DataFrame, read: Callable[[list[str]], DataFrame], root: str, schema: str) -> list[str]:
    """Add the rows of all files that the table doesn't hold yet to their days; returns the names of these files.

    ``names`` lists the ``file_name`` of every file that is there now, and ``read`` gives the rows
    of those asked for, with their ``day``.
    """
    spark = names.sparkSession
    new = [row.file_name for row in names.select("file_name").distinct().join(held(spark, root), "file_name", "left_anti").collect()]  # this run's files
    if new:
        rows = read(new)
        days = [row.day for row in rows.select("day").distinct().collect()]
        replace_days(rows.unionByName(read_days(spark, root, schema, days)), root, new)
    return new
