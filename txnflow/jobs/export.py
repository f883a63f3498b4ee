"""The scheduled cycle: compact new batch files, then export new report rows.

Adds every ``batch_*.csv`` that no earlier cycle held to the snapshot and sends report rows
newer than the stored mark to ``--url`` in requests of 100 rows.  Every request is logged,
so a run after a crash sends only what was not accepted; the mark advances when all
requests were.  Without ``--url`` it only shows the requests that it would send.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.jobs.common import session
from txnflow.operators.delivery import deliver_since_mark, request_log
from txnflow.operators.export import HttpTransport, chunk_limits, read_mark, rows_since_mark
from txnflow.operators.report import report_rows
from txnflow.sinks.snapshots import compact_new_files, snapshot_rows
from txnflow.sources.batch_folder import list_batches, read_lines


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("batch_folder")
    ap.add_argument("snapshot_root")
    ap.add_argument("delivery_root", help="planned requests, their log and the mark")
    ap.add_argument("--url", help="reporting endpoint; omitted means a dry run")
    ap.add_argument("--basic", action="store_true", help="send the 9 basic report fields only")
    ap.add_argument("--size", type=int, default=100)
    args = ap.parse_args(argv)
    spark = session("export-report-rows")
    compact_new_files(list_batches(spark, args.batch_folder), lambda paths: read_lines(spark, paths), args.snapshot_root)

    def report(mark: dt.datetime) -> DataFrame:
        newer = rows_since_mark(snapshot_rows(spark, args.snapshot_root), mark, "resolved_time")
        return report_rows(newer, full=not args.basic, layout_col="layout", time_col="resolved_time")

    if not args.url:
        chunk_limits(report(read_mark(spark, f"{args.delivery_root}/mark")), args.size).orderBy("chunk").show()
        return
    done = deliver_since_mark(spark, report, args.delivery_root, HttpTransport(args.url), args.size)
    request_log(spark, args.delivery_root).where("event = 'answered'").groupBy("run", "attempt", "status").agg(
        F.count("*").alias("requests"), F.sum("elapsed_s").alias("seconds")).orderBy("run", "attempt", "status").show()
    if not done:
        raise SystemExit("some requests were not accepted; the next run sends them again")


if __name__ == "__main__":
    main()
