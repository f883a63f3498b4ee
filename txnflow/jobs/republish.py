"""Copy the transaction topic to a clean topic without producer retries."""

from __future__ import annotations

import argparse

from txnflow.jobs.common import session
from txnflow.operators.retries import without_retries
from txnflow.sinks.topic import producer_options, write_topic


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("source", help="topic to read, or with --folder a Parquet topic folder")
    ap.add_argument("target", help="topic to write")
    ap.add_argument("--servers", help="Kafka bootstrap servers")
    ap.add_argument("--folder", help="write messages as Parquet here instead of Kafka")
    ap.add_argument("--window", type=float, default=60, help="seconds within which an equal message is a retry")
    ap.add_argument("--acks", default="1", help="replicas that must acknowledge a message: 0, 1 or all")
    ap.add_argument("--compression", default="snappy")
    ap.add_argument("--retries", type=int, default=3)
    args = ap.parse_args(argv)
    spark = session("republish-without-retries")
    if args.folder:
        messages = spark.read.parquet(args.source)
    else:
        messages = (spark.read.format("kafka").option("kafka.bootstrap.servers", args.servers)
                    .option("subscribe", args.source).load())
    clean = without_retries(messages, args.window)
    write_topic(clean, args.target, producer_options(args.servers, args.acks, args.compression, args.retries), args.folder)


if __name__ == "__main__":
    main()
