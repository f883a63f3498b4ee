"""Batch folder queries: inventory, compaction snapshots and the export cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.layouts import REPORT_CHUNK_SIZE
from txnflow.operators.compaction import batch_inventory, compact_lines
from txnflow.operators.export import AcceptAllTransport, export_since_mark
from txnflow.operators.report import report_rows
from txnflow.session import use_utc, work_dir
from txnflow.sinks.files import write_snapshot
from txnflow.sinks.tables import latest_version, version_path
from txnflow.sources.batch_folder import read_snapshot
from txnflow.sources.tables import batch_file_lines


def batch_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch-folder file: compacted or not, layout, kept and malformed lines."""
    use_utc(spark)
    return batch_inventory(batch_file_lines(spark, folder))


def compact_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """All compactable batch rows, bound by header name and tagged by layout."""
    use_utc(spark)
    return compact_lines(batch_file_lines(spark, folder))


def compact_to_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> tuple[str, int]:
    """Compact the batch folder into a new snapshot version; (root, version)."""
    root = root or work_dir(spark, "snapshots")
    return root, write_snapshot(compact_batch_files(spark, folder), root)


def latest_snapshot_pick(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The newest complete snapshot version under ``root`` (one row, or none).

    Without ``root`` the batch folder is first compacted into a fresh root.
    Versions without a commit marker (incomplete writes) are ignored.
    """
    if root is None:
        root, _ = compact_to_snapshot(spark, folder)
    version = latest_version(spark, root)
    newest = [] if version is None else [(version, version_path(spark, root, version))]
    return spark.createDataFrame(newest, "version long, path string")


def snapshot_report_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full report rows of every row of the newest snapshot, any layout."""
    if root is None:
        root, _ = compact_to_snapshot(spark, folder)
    use_utc(spark)
    return report_rows(read_snapshot(spark, root), full=True, layout_col="layout",
                       keep=["layout", "source_file"])


def export_snapshot_cycle(spark: SparkSession, folder: str, state_root: str | None = None,
                          transport=None, size: int = REPORT_CHUNK_SIZE) -> DataFrame:
    """The scheduled cycle: compact the batch folder, then export past the mark.

    Compaction writes a new snapshot version; the export reads the newest
    complete one, sends report rows newer than the stored mark (the epoch on
    a first run) and advances the mark only when every request succeeded.
    Returns the run summary.  Without a ``transport`` nothing is sent
    (a dry run that accepts every request).
    """
    use_utc(spark)
    base = work_dir(spark, "cycle")
    root, version = compact_to_snapshot(spark, folder, f"{base}/snapshots")
    report = report_rows(read_snapshot(spark, root, version), full=True, layout_col="layout")
    summary = export_since_mark(report, state_root or f"{base}/state", f"{base}/receipts",
                                transport or AcceptAllTransport())
    return summary.withColumn("snapshot_version", F.lit(version).cast("bigint"))
