"""The compacted snapshot as parts that stay, and versions that list them.

Each compaction adds one part with the rows of new batch files and commits a version:
the list of all files that it holds, with their part.  Earlier parts are neither parsed
nor written again, so a cycle costs as much as its new files.  Readers open the parts of
one committed version; a part whose version was never committed is not read.

When many small parts have come together, a cycle joins the smallest ones into its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.compaction import BATCH_NAME, SNAPSHOT_FIELDS, compact_lines
from txnflow.operators.report import event_time_by_layout
from txnflow.session import kept_table
from txnflow.sinks.tables import latest_version, version_path, write_version

MANIFEST = "file_name string, part string, cycle int, n_rows long"
ROWS = ", ".join(["cycle int", "layout string", "source_file string", "line_no int", "resolved_time timestamp", *[f"`{f}` string" for f in SNAPSHOT_FIELDS]])
# Parts that a version lists before the smaller half of them is joined.
MAX_PARTS = 64


def held_files(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The files of a snapshot version (the newest by default): ``file_name``, ``part``, ``cycle`` and ``n_rows``."""
    chosen = latest_version(spark, root) if version is None else version
    if chosen is None:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(version_path(spark, root, chosen))


def snapshot_rows(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All rows of a snapshot version, with the cycle that added them and their resolved event time.

    Filters on ``resolved_time`` reach the stored files, so an export skips those that are older than its mark.
    """
    return _read_parts(spark, root, [row.part for row in held_files(spark, root, version).select("part").distinct().collect()])


def _read_parts(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    return spark.read.schema(ROWS).parquet(*[f"{root.rstrip('/')}/{part}" for part in parts]) if parts else spark.createDataFrame([], ROWS)


def compact_new_files(names: DataFrame, read: Callable[[list[str]], DataFrame], root: str, cycle: int | None = None) -> int | None:
    """Add the rows of batch files that no earlier version holds; returns the new version, or None if there are no new rows.

    ``names`` lists the ``file_name`` and ``path`` of all files in the batch folder.  ``read`` gives the
    lines of those whose paths it is given.  ``cycle`` labels the new rows (the version's number by default).
    """
    spark = names.sparkSession
    held, before = held_files(spark, root), latest_version(spark, root)
    number = cycle if cycle is not None else 0 if before is None else before + 1
    new = (names.where(F.col("file_name").rlike(BATCH_NAME)).select("file_name", "path").distinct()
           .join(held, "file_name", "left_anti").collect())  # one row per file of this cycle
    if not new:
        return None
    lines = kept_table(read([row.path for row in new]), "new-lines")  # headers and records are found in several reads
    rows = (compact_lines(lines).withColumn("cycle", F.lit(number)).withColumn("resolved_time", event_time_by_layout("layout")))
    part = f"part-{uuid.uuid4().hex[:12]}"
    rows.select("cycle", "layout", "source_file", "line_no", "resolved_time", *[f"`{f}`" for f in SNAPSHOT_FIELDS]).write.parquet(f"{root.rstrip('/')}/{part}")
    counts = _read_parts(spark, root, [part]).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("n_rows"))
    if counts.isEmpty():
        return None
    added = (spark.createDataFrame([(row.file_name,) for row in new], "file_name string").join(counts, "file_name", "left")
             .select("file_name", F.lit(part).alias("part"), F.lit(number).alias("cycle"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
    write_version(_with_fewer_parts(held, root).unionByName(added).coalesce(1), root)
    return latest_version(spark, root)


def _with_fewer_parts(held: DataFrame, root: str) -> DataFrame:
    """The manifest after the smaller half of many parts has been joined into one."""
    sizes = held.groupBy("part").agg(F.sum("n_rows").alias("n")).orderBy("n", "part").collect()
    if len(sizes) < MAX_PARTS:
        return held
    small, joined = [row.part for row in sizes[:MAX_PARTS // 2]], f"part-{uuid.uuid4().hex[:12]}"
    _read_parts(held.sparkSession, root, small).write.parquet(f"{root.rstrip('/')}/{joined}")
    return held.withColumn("part", F.when(F.col("part").isin(small), F.lit(joined)).otherwise(F.col("part")))
