"""Run the curation stream: topic messages to curated Parquet, a quarantine (and the console).

Reads Kafka (``--servers``) or a topic dump folder (``--dump``), converts amounts at
the USD/VND rate that was known when each message arrived, and appends curated rows and
rejected messages every ``--trigger`` seconds.  With a new checkpoint, a Kafka stream
goes on at the positions that earlier ones stored in the output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from txnflow.jobs.common import session
from txnflow.layouts import DEFAULT_USD_VND_RATE
from txnflow.operators.rates import rate_periods
from txnflow.sources.topic import kafka_stream, topic_dump_stream
from txnflow.streaming.curation import start_curation
from txnflow.streaming.offsets import stored_start
from txnflow.streaming.outputs import POSITIONS


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("output_path")
    ap.add_argument("checkpoint")
    ap.add_argument("--rate-store", required=True, help="Parquet table of stored daily rates")
    ap.add_argument("--rate-responses", required=True, help="Parquet table of fetched rate payloads")
    ap.add_argument("--source-tz", default="UTC", help="time zone of the messages' date parts")
    ap.add_argument("--default-rate", type=float, default=DEFAULT_USD_VND_RATE, help="rate of days without a stored or fetched one")
    ap.add_argument("--servers")
    ap.add_argument("--topic", default="credit-card-transactions")
    ap.add_argument("--partitions", type=int, help="partitions of the topic, so that a new checkpoint can start at stored positions")
    ap.add_argument("--dump", help="topic dump folder instead of Kafka")
    ap.add_argument("--trigger", type=float, default=30)
    ap.add_argument("--console", action="store_true")
    ap.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = ap.parse_args(argv)
    spark = session("curate-card-stream")

    def rates() -> DataFrame:
        return rate_periods(spark.read.parquet(args.rate_store), spark.read.parquet(args.rate_responses))

    messages = topic_dump_stream(spark, args.dump) if args.dump else kafka_stream(
        spark, args.servers, args.topic, stored_start(spark, f"{args.output_path.rstrip('/')}/{POSITIONS}"), args.partitions and list(range(args.partitions)))
    start_curation(messages, rates, args.output_path, args.checkpoint, args.trigger,
                             available_now=args.once, console=args.console, source_tz=args.source_tz, default_rate=args.default_rate).awaitTermination()


if __name__ == "__main__":
    main()
