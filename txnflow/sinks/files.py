"""File sinks: compacted snapshot versions and batch CSV files.

CSV is written with a header, backslash escapes and untrimmed values, so
``""`` (empty text) and an empty field (null) stay distinct on read-back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnflow.sinks.tables import attempt_path, commit_version, next_version

CSV_WRITE_OPTIONS = {"header": "true", "escape": "\\", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_snapshot(rows: DataFrame, root: str, num_files: int | None = None) -> int:
    """Write all compacted rows as the next snapshot version; return its number.

    The version is readable once its commit marker is written; older
    versions stay readable until removed by retention.
    ``num_files`` sets the number of part files (parallel by default).
    """
    spark = rows.sparkSession
    version = next_version(spark, root)
    out = rows if num_files is None else rows.repartition(num_files)
    path = attempt_path(root, version)
    out.write.options(**CSV_WRITE_OPTIONS).csv(path)
    commit_version(spark, root, version, path)
    return version


def write_batch_csv(rows: DataFrame, folder: str, name: str, num_files: int | None = None) -> str:
    """Write rows as batch CSV folder ``<folder>/<name>.csv`` and return its path.

    Writing the same name again replaces it, so a retried batch leaves one copy.
    Tasks write their files in parallel unless ``num_files`` is given.
    """
    path = f"{folder.rstrip('/')}/{name}.csv"
    (rows if num_files is None else rows.coalesce(num_files)).write.options(**CSV_WRITE_OPTIONS).mode("overwrite").csv(path)
    return path
