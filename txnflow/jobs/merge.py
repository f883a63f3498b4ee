"""Write curated Parquet files that no earlier run took as one CSV batch."""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from txnflow.jobs.common import session
from txnflow.sinks.merges import merge_new_files
from txnflow.sources.listing import list_files


def main(argv: list[str] | None = None) -> str | None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("parquet_path")
    ap.add_argument("batch_folder", help="also keeps the record of the files that were taken")
    args = ap.parse_args(argv)
    spark = session("merge-curated-to-csv")
    files = list_files(spark, args.parquet_path, "*.parquet").select(F.col("path").alias("file_name"))
    batch = merge_new_files(files, lambda paths: spark.read.parquet(*paths), args.batch_folder)
    print(batch or "no new rows")
    return batch


if __name__ == "__main__":
    main()
