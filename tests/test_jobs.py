"""Command-line jobs on small made-up folders."""

import csv
import datetime as dt
import json
import os
import tempfile

from txnflow.jobs import backfill, land, produce, republish
from txnflow.layouts import RAW_FIELDS
from txnflow.operators.compaction import compact_lines
from txnflow.sinks.topic import producer_options
from txnflow.sources.batch_folder import read_lines

# made-up raw card rows for the test
RAW_ROWS = [["7", "1", "2024", "1", "7", "06:21", "$10.00", "Chip Transaction", "55", "Hollin, North", "QC", "01234",
             "5411", "", "No"],
            ["7", "2", "2024", "1", "8", "07:00", "$-3.50", "Swipe Transaction", "56", "Irongate", "QC", "01234",
             "5411", "Bad PIN", "No"]]


def raw_csv():
    folder = tempfile.mkdtemp(prefix="raw-")
    path = os.path.join(folder, "cards.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(RAW_FIELDS)
        w.writerows(RAW_ROWS)
    return path


def test_produce_to_a_topic_folder(spark, capsys):
    out = tempfile.mkdtemp(prefix="topic-")
    summary = produce.main([raw_csv(), "cards", "--folder", out])
    assert summary["total"] == summary["sent"] == 2 and summary["success_pct"] == 100.0
    values = [json.loads(r["value"]) for r in spark.read.parquet(out).collect()]
    assert sorted(v["Card"] for v in values) == ["1", "2"] and values[0]["Errors?"] == ""


def test_quotes_commas_and_backslashes_survive(spark):
    names = ['Joe "Big" Diner, Inc', '"', "back\\slash, x", 'x' * 20_000 + '"']
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(f"{folder}/batch_manual_1.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([RAW_FIELDS, *[[*RAW_ROWS[0][:9], name, *RAW_ROWS[0][10:]] for name in names]])
    topic, landed = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="landed-")
    produce.main([f"{folder}/batch_manual_1.csv", "cards", "--folder", topic])
    land.main([f"{folder}/batch_manual_1.csv", landed])
    sent = [json.loads(r["value"]) for r in spark.read.parquet(topic).collect()]
    assert sorted(x["Merchant City"] for x in sent) == sorted(names) and {x["Is Fraud?"] for x in sent} == {"No"}
    for batches in (folder, landed):
        rows = compact_lines(read_lines(spark, batches)).collect()
        assert sorted(r["Merchant City"] for r in rows) == sorted(names) and {r["Is Fraud?"] for r in rows} == {"No"}


def test_backfill_adds_files_that_compaction_reads(spark):
    folder, stored = tempfile.mkdtemp(prefix="batches-"), tempfile.mkdtemp(prefix="rates-")
    # made-up rates for the test
    spark.createDataFrame([("07/01/2024", 25500.0, dt.datetime(2024, 1, 7))], "date string, usd_sell double, written_at timestamp").write.parquet(f"{stored}/store")
    spark.createDataFrame([], "fetched_at timestamp, source string, status int, body string").write.parquet(f"{stored}/responses")
    backfill.main([raw_csv(), folder, "--rate-store", f"{stored}/store", "--rate-responses", f"{stored}/responses"])
    rows = compact_lines(read_lines(spark, folder)).collect()
    assert [(r["User"], float(r["Amount"]), r["Merchant City"]) for r in rows] == [("7", 255000.0, "Hollin, North")]


def test_republish_drops_retries_and_passes_writer_settings(spark):
    source, target = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="clean-")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, b"1", b"{}", start + dt.timedelta(seconds=s)) for i, s in enumerate([0, 5, 600])]
    spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, timestamp timestamp").write.mode("append").parquet(source)
    republish.main([source, "clean", "--folder", target])
    assert [(bytes(r.key), bytes(r.value), r.topic) for r in spark.read.parquet(target).collect()] == [(b"1", b"{}", "clean")] * 2
    assert producer_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1",
                                               "kafka.compression.type": "snappy", "kafka.retries": "3"}
