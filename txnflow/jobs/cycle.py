"""One cycle of the whole chain: topic messages to curated rows, batches, snapshot and report.

Takes the messages of a stored topic that arrived from ``--since`` until before ``--until``.
Every step keeps a record of what it has done in the base folder, so a cycle that was
stopped anywhere can be started again with the same times and goes on at the first
unfinished step.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs.common import session
from txnflow.operators.curate import curate_messages
from txnflow.operators.delivery import deliver_since_mark
from txnflow.operators.export import HttpTransport, rows_since_mark
from txnflow.operators.rates import resolve_daily_rates
from txnflow.operators.report import report_rows
from txnflow.sinks.merges import merge_new_files
from txnflow.sinks.snapshots import compact_new_files, snapshot_rows
from txnflow.sources.batch_folder import list_batches, read_lines
from txnflow.sources.listing import list_files
from txnflow.streaming.checkpoints import is_written


def run_cycle(spark: SparkSession, base: str, name: str, messages: DataFrame, rates: DataFrame, transport) -> bool:
    """Curate, merge, compact and deliver the cycle ``name``; returns whether the endpoint accepted all."""
    curated, batches, snapshot = f"{base}/curated", f"{base}/batches", f"{base}/snapshot"
    if not is_written(spark, f"{curated}/cycle={name}"):
        curate_messages(messages, rates).write.mode("overwrite").parquet(f"{curated}/cycle={name}")
    files = list_files(spark, curated, "*.parquet").select(F.col("path").alias("file_name"))
    merge_new_files(files, lambda paths: spark.read.parquet(*paths), batches)
    compact_new_files(list_batches(spark, batches), lambda paths: read_lines(spark, paths), snapshot)

    def report(mark: dt.datetime) -> DataFrame:
        newer = rows_since_mark(snapshot_rows(spark, snapshot), mark, "resolved_time")
        return report_rows(newer, full=True, layout_col="layout", time_col="resolved_time")

    return deliver_since_mark(spark, report, f"{base}/delivery", transport, label=name)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("topic_folder", help="Parquet topic folder")
    ap.add_argument("base", help="folder of curated rows, batches, snapshot and delivery records")
    ap.add_argument("--since", required=True, help="ISO time of the first message")
    ap.add_argument("--until", required=True, help="ISO time behind the last message")
    ap.add_argument("--rate-store", required=True, help="Parquet table of stored rates")
    ap.add_argument("--rate-responses", required=True, help="Parquet table of fetched rate payloads")
    ap.add_argument("--url", required=True, help="reporting endpoint")
    args = ap.parse_args(argv)
    spark = session("deliver-topic-cycle")
    time = F.col("timestamp")
    messages = spark.read.parquet(args.topic_folder).where((time >= F.lit(args.since).cast("timestamp")) & (time < F.lit(args.until).cast("timestamp")))
    rates = resolve_daily_rates(spark.read.parquet(args.rate_store), spark.read.parquet(args.rate_responses))
    name = "".join(c for c in f"{args.since}-{args.until}" if c.isalnum() or c == "-")
    if not run_cycle(spark, args.base.rstrip("/"), name, messages, rates, HttpTransport(args.url)):
        raise SystemExit("some requests were not accepted; run the cycle again")


if __name__ == "__main__":
    main()
