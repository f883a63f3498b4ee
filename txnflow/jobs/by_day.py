"""Gather curated Parquet files that no earlier run took into a table split by event day."""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from txnflow.jobs.common import session
from txnflow.layouts import CURATED_FIELDS, CURATED_TYPES
from txnflow.sinks.days import add_new_files
from txnflow.sources.listing import list_files


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("parquet_path")
    ap.add_argument("table", help="folder of the table; also keeps the record of the files that it holds")
    args = ap.parse_args(argv)
    spark = session("curated-by-day")
    files = list_files(spark, args.parquet_path, "*.parquet").select(F.col("path").alias("file_name"))
    columns = [*[f"`{f}`" for f in CURATED_FIELDS], F.to_date("event_time").alias("day")]
    taken = add_new_files(files, lambda paths: spark.read.parquet(*paths).select(*columns), args.table, CURATED_TYPES)
    print(f"{len(taken)} new files")
    return len(taken)


if __name__ == "__main__":
    main()
