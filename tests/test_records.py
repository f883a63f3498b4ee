"""CSV records with line breaks inside fields, against readers that go through a file character by character."""

import csv
import io
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from txnflow.jobs import land, produce
from txnflow.layouts import RAW_FIELDS
from txnflow.operators import records as records_module
from txnflow.operators.compaction import compact_lines
from txnflow.operators.records import DOUBLED, fields, in_blocks, records
from txnflow.sources.batch_folder import read_card_file, read_lines


def _quoted(text, i):
    """The value of the quoted field that begins at ``i``, and where it ends; None if it is never closed."""
    value, i = "", i + 1
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text):
            value, i = value + (text[i + 1] if text[i + 1] in '"\\' else text[i:i + 2]), i + 2
        elif text[i:i + 2] == '""':
            value, i = value + '"', i + 2
        elif text[i] == '"':
            return value, i + 1
        else:
            value, i = value + text[i], i + 1
    return None, i


def _plain_records(text):
    """All records of a file whose quotes may be escaped by a backslash."""
    out, record, i = [], [], 0
    while True:
        value = None
        if text[i:i + 1] == '"':
            value, i = _quoted(text, i)
            if value is None:
                return out
        end = min((at for at in (text.find(",", i), text.find("\n", i), len(text)) if at >= 0))
        record.append(text[i:end] or None if value is None else value + text[i:end])
        if end == len(text):
            return [*out, record]
        if text[end] == "\n":
            out, record = [*out, record], []
        i = end + 1


def _read(spark, files, *dialect):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    found = records(in_blocks(spark.createDataFrame(rows, "file_name string, line_no int, line string")), *dialect)
    out = {name: [] for name in files}
    for r in sorted(found.select("file_name", "line_no", fields(F.col("record"), *dialect).alias("v")).collect(), key=lambda r: r.line_no):
        out[r.file_name].append(list(r.v))
    return out


@pytest.mark.parametrize("block_lines", [2, 100_000])
def test_records_of_made_up_files(spark, monkeypatch, block_lines):
    monkeypatch.setattr(records_module, "BLOCK_LINES", block_lines)
    rng = random.Random(1)
    parts = ['"', '"', "a", "\n", ",", "\\", '""', "b c", "\n", '",', '\n"', ',"', "é"]
    files = {f"f{k}": "".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for k in range(300)}
    assert _read(spark, files) == {name: _plain_records(text) for name, text in files.items()}


def test_doubled_quotes_as_the_csv_module_writes_them(spark, monkeypatch):
    monkeypatch.setattr(records_module, "BLOCK_LINES", 3)
    rng = random.Random(2)
    rows = [["".join(rng.choice(['"', "\\", "\n", "\r\n", ",", " ", "x"]) for _ in range(rng.randint(1, 8))) for _ in range(3)] for _ in range(200)]
    out = io.StringIO(newline="")
    csv.writer(out, quoting=csv.QUOTE_ALL).writerows(rows)
    assert _read(spark, {"f": out.getvalue()[:-2]}, DOUBLED) == {"f": rows}


def test_line_breaks_survive_produce_land_and_compaction(spark):
    # made-up card rows; the file is large enough for several splits
    names = ["Tea\nHouse", "Bar\r\n\"12\"\n", "back\\", "\n", "plain", " two  \n\n lines, "]
    rows = [["7", "1", "2024", "1", "7", "06:21", "$1.00", "Chip", str(i), names[i % len(names)], "QC", "01234", "5411", "", "No"] for i in range(3000)]
    folder, topic, batches = (tempfile.mkdtemp(prefix=f"{x}-") for x in ("card", "topic", "batches"))
    with open(f"{folder}/cards.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([RAW_FIELDS, *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert read_lines(spark, folder).select("block").distinct().count() > 5
        assert produce.main([f"{folder}/cards.csv", "cards", "--folder", topic])["total"] == len(rows)
        land.main([f"{folder}/cards.csv", batches])
        sent = spark.read.parquet(topic).select(F.from_json(F.col("value"), "`Merchant Name` string, `Merchant City` string").alias("v")).select("v.*")
        landed = compact_lines(read_lines(spark, batches)).select("Merchant Name", "Merchant City")
        for got in (sent, landed):
            assert sorted(tuple(r) for r in got.collect()) == sorted((row[8], row[9]) for row in rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_card_file_without_a_field_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="card-")
    with open(f"{folder}/cards.csv", "w", encoding="utf-8") as f:
        f.write(",".join(RAW_FIELDS[1:]) + "\n")
    with pytest.raises(ValueError, match="User"):
        read_card_file(spark, folder, RAW_FIELDS)
