"""Backfill: add a raw card CSV to the batch folder unchanged.

The file lands as ``batch_manual_<time>.csv`` in the raw layout (USD text,
no filtering); compaction tags its rows as raw, so the report reads them by
their own columns.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from pyspark.sql import SparkSession

from txnflow.jobs.common import session
from txnflow.layouts import RAW_FIELDS
from txnflow.sinks.files import write_batch_csv
from txnflow.sources.batch_folder import read_card_file


def land_card_file(spark: SparkSession, csv_path: str, batch_folder: str) -> str:
    """Add a card file to the batch folder under a new name and return its path; fails first if a column is missing."""
    raw = read_card_file(spark, csv_path, RAW_FIELDS)
    name = f"batch_manual_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    return write_batch_csv(raw, batch_folder, name)


def main(argv: list[str] | None = None) -> str:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("csv_path")
    ap.add_argument("batch_folder")
    args = ap.parse_args(argv)
    path = land_card_file(session("land-raw-csv"), args.csv_path, args.batch_folder)
    print(path)
    return path


if __name__ == "__main__":
    main()
