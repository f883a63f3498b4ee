"""Curate a raw card CSV file at each transaction day's own rate, as new batch files.

Compaction reads the new files together with those of the curation stream.
"""

from __future__ import annotations

import argparse
import datetime as dt

from txnflow.jobs.common import session
from txnflow.layouts import DEFAULT_USD_VND_RATE, RAW_FIELDS
from txnflow.operators.curate import curate_history
from txnflow.operators.rates import resolve_daily_rates
from txnflow.sinks.files import write_batch_csv
from txnflow.sources.batch_folder import read_card_file


def main(argv: list[str] | None = None) -> str:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("csv_path", help="raw card CSV file or folder (header row)")
    ap.add_argument("batch_folder")
    ap.add_argument("--rate-store", required=True, help="Parquet table of stored rates")
    ap.add_argument("--rate-responses", required=True, help="Parquet table of fetched rate payloads")
    ap.add_argument("--source-tz", default="UTC", help="time zone of the file's dates and times")
    ap.add_argument("--default-rate", type=float, default=DEFAULT_USD_VND_RATE)
    args = ap.parse_args(argv)
    spark = session("backfill-curated-history")
    raw = read_card_file(spark, args.csv_path, RAW_FIELDS)
    rates = resolve_daily_rates(spark.read.parquet(args.rate_store), spark.read.parquet(args.rate_responses),
                                default_rate=args.default_rate)
    name = "batch_backfill_" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    path = write_batch_csv(curate_history(raw, rates, args.source_tz, args.default_rate), args.batch_folder, name)
    print(path)
    return path


if __name__ == "__main__":
    main()
