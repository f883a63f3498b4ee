"""Replay a raw card CSV file as keyed JSON messages on the transaction topic.

Checks that all 15 raw columns exist before sending, writes one message per
row keyed by card (to Kafka, or to a topic folder with ``--folder``) and
prints the delivery summary: total, sent, failed, success %, rows/s.
"""

from __future__ import annotations

import argparse
import json
import time

from pyspark.sql import Observation
from pyspark.sql import functions as F

from txnflow.jobs.common import session
from txnflow.layouts import RAW_FIELDS
from txnflow.operators.messages import encode_messages
from txnflow.sinks.topic import producer_options, write_topic
from txnflow.sources.batch_folder import read_card_file


def main(argv: list[str] | None = None) -> dict:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("csv_path", help="raw card CSV file or folder (header row)")
    ap.add_argument("topic")
    ap.add_argument("--servers", help="Kafka bootstrap servers")
    ap.add_argument("--folder", help="write messages as Parquet here instead of Kafka")
    ap.add_argument("--acks", default="1", help="replicas that must acknowledge a message: 0, 1 or all")
    ap.add_argument("--compression", default="snappy")
    ap.add_argument("--retries", type=int, default=3)
    args = ap.parse_args(argv)
    spark = session("produce-card-messages")
    raw = read_card_file(spark, args.csv_path, RAW_FIELDS)
    messages = encode_messages(raw).select(F.col("message_key").alias("key"), F.col("message_value").alias("value"))
    written = Observation("messages")
    start = time.perf_counter()
    try:
        write_topic(messages.observe(written, F.count(F.lit(1)).alias("rows")), args.topic,
                    producer_options(args.servers, args.acks, args.compression, args.retries), args.folder)
        total = sent = written.get["rows"]
    except Exception as err:  # the whole write failed; report it as such
        print(f"delivery failed: {err}")
        total, sent = messages.count(), 0
    elapsed = time.perf_counter() - start
    summary = {"total": total, "sent": sent, "failed": total - sent,
               "success_pct": 100.0 * sent / total if total else 0.0,
               "rows_per_s": total / elapsed if elapsed > 0 else None}
    print(json.dumps(summary))
    if sent < total:
        raise SystemExit(1)
    return summary


if __name__ == "__main__":
    main()
