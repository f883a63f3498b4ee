"""Jobs that run again and again take every file and row once, also after a crash."""

import collections
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from txnflow.layouts import CURATED_FIELDS
from txnflow.operators.compaction import compact_lines
from txnflow.plans import cycles
from txnflow.sinks import merges
from txnflow.sinks.merges import merge_new_files
from txnflow.sources.batch_folder import read_lines
from txnflow.sources.tables import batch_file_lines, curated_table

CURATED = "User string, Card string, event_time timestamp, Hour int, DayOfWeek string, Amount double, `Merchant Name` string, `Merchant City` string, Errors string, `Is Fraud` string"


def same_rows(a, b):
    return collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_compaction_equals_a_full_rebuild(spark, scale):
    got = cycles.compact_new_batches(spark, data_dir(scale))
    rebuilt = compact_lines(batch_file_lines(spark, data_dir(scale)))
    same = ["layout", "User", "Card", "event_time", "Amount", "Year", "Transaction_Date"]
    assert same_rows(got.select("file_name", *same), rebuilt.select("source_file", *same))
    assert {r.cycle for r in got.select("cycle", "file_name").distinct().collect() if r.file_name >= "batch_20240401"} <= {2}


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_batches_hold_every_curated_row_once(spark, scale):
    got = cycles.merge_curated_to_batches(spark, data_dir(scale))
    rows = curated_table(spark, data_dir(scale))
    assert same_rows(got.drop("run"), rows.drop("file_name", "batch_id"))
    even = rows.groupBy("file_name").agg(F.min("batch_id").alias("b")).where("b % 2 = 0").select("file_name")
    assert {r.run for r in got.select("run").distinct().collect()} <= {1, 2}
    assert got.where("run = 1").count() == rows.join(even, "file_name").count()


def test_values_survive_a_merge_and_a_crash(spark, monkeypatch):
    odd = ["", None, " x ", 'q"q', "a,b", "back\\", "\\\",", "two\nlines", "\r\n", "é 😀", "#", "\t"]
    at = dt.datetime(2024, 1, 5, 6, 21, 0, 123456)
    rows = spark.createDataFrame([(v, v, at, None, v, 1 / 3, v, v, v, v) for v in odd], CURATED)
    files, folder = spark.createDataFrame([("a",)], "file_name string"), tempfile.mkdtemp(prefix="batches-")

    def crash(*args):
        raise RuntimeError("the executor is gone")

    with monkeypatch.context() as broken:
        broken.setattr(merges, "write_batch_csv", crash)
        with pytest.raises(RuntimeError):
            merge_new_files(files, lambda new: rows, folder)
    for _ in range(2):  # the first run completes the batch, the second finds nothing to do
        assert merge_new_files(files, lambda new: rows, folder) is None
    back = compact_lines(read_lines(spark, folder)).select(*[f"`{f}`" for f in CURATED_FIELDS])
    typed = back.withColumn("event_time", F.col("event_time").cast("timestamp")).withColumn("Hour", F.col("Hour").cast("int")).withColumn("Amount", F.col("Amount").cast("double"))
    assert same_rows(typed, rows)
