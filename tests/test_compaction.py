"""Batch folder compaction, inventory, snapshot versions and folder reading."""

import csv
import os
import tempfile

from pyspark.sql import functions as F

from compare import data_dir
from txnflow.layouts import CURATED_FIELDS, RAW_FIELDS
from txnflow.operators.compaction import SNAPSHOT_FIELDS, batch_inventory, compact_lines
from txnflow.sources.batch_folder import read_lines
from txnflow.sources.tables import batch_file_lines

CURATED_HEADER = ",".join(CURATED_FIELDS)
RAW_REORDERED = list(reversed(RAW_FIELDS))

# made-up batch folder: good rows, a reordered raw file, CR line ends, a cut-off
# line, a junk line, an empty line and files whose names are not batches
FILES = {
    "batch_20240101_000000.csv": [CURATED_HEADER + "\r",
                                  '1,0,2024-01-05T06:21:00.000+07:00,6,Thứ 6,100.0,77,"Port, North","",No\r',
                                  "2,1,,7,,3.08625E7,78,Irongate,,No\r", "3,1,2024-01", "\x01PAR1,,,", ""],
    "batch_manual_1.csv": [",".join(RAW_REORDERED),
                           ",".join(reversed(["5", "2", "2024", "1", "7", "06:21", "$1.00", "Chip", "9", "A",
                                              "ST", "1", "5411", "", "No"]))],
    "legacy_batch_1.csv": ["Card,Transaction_Date,Transaction_Time,Amount_VND,Merchant_Name,Merchant_City,Errors,Is Fraud",
                           "1,05/01/2024,06:21:00,1000,5,X,,No"],
    "batch_legacy_1.csv": ["Card,Transaction_Date,Transaction_Time,Amount_VND,Merchant_Name,Merchant_City,Errors,Is Fraud",
                           "1,05/01/2024,06:21:00,1000,5,X,,No"],
    "batch_2.csv._COPYING_": [CURATED_HEADER, "1,0,,6,,1.0,7,Y,,No"],
    "notes_1.txt": ["hello"],
}


def lines_df(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_inventory_of_a_made_up_folder(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in batch_inventory(lines_df(spark)).collect()}
    assert got == {
        "batch_20240101_000000.csv": (True, "curated", 2, 2),
        "batch_manual_1.csv": (True, "raw", 1, 0),
        "legacy_batch_1.csv": (False, None, 0, 0),
        "batch_legacy_1.csv": (True, "legacy", 1, 0),
        "batch_2.csv._COPYING_": (False, None, 0, 0),
        "notes_1.txt": (False, None, 0, 0),
        None: (True, None, 4, 2),
    }


def test_rows_bind_by_header_name(spark):
    rows = {r["source_file"]: r for r in compact_lines(lines_df(spark)).collect()}
    raw = rows["batch_manual_1.csv"]
    assert (raw["User"], raw["Card"], raw["Amount"], raw["Errors?"], raw["layout"]) == ("5", "2", "$1.00", None, "raw")
    cur = [r for r in compact_lines(lines_df(spark)).collect() if r["layout"] == "curated"]
    assert sorted((r["User"], r["Merchant City"], r["Errors"]) for r in cur) == [("1", "Port, North", ""),
                                                                                 ("2", "Irongate", None)]


def python_rows(folder):
    """Brute force: parse every batch file with the csv module."""
    import pandas as pd

    lines = pd.read_parquet(os.path.join(folder, "batch_file_lines.parquet")).sort_values(["file_name", "line_no"])
    out = []
    for name, grp in lines.groupby("file_name"):
        text = [x[:-1] if x.endswith("\r") else x for x in grp["line"]]
        header = text[0].split(",")
        if not (name.startswith("batch_") and name.endswith(".csv")):
            continue
        if sorted(header) not in (sorted(CURATED_FIELDS), sorted(RAW_FIELDS), sorted(
                ["Card", "Transaction_Date", "Transaction_Time", "Amount_VND", "Merchant_Name", "Merchant_City",
                 "Errors", "Is Fraud"])):
            continue
        for line in text[1:]:
            if line == "":
                continue
            try:
                vals = next(csv.reader([line], escapechar="\\"))
            except csv.Error:
                continue
            if len(vals) == len(header) and line.count('"') % 2 == 0:
                rec = dict(zip(header, vals))
                out.append(tuple(rec.get(f) or None for f in SNAPSHOT_FIELDS))
    return sorted(out, key=str)


def test_compaction_matches_a_csv_module_parse(spark):
    folder = data_dir("sf0.01")
    got = compact_lines(batch_file_lines(spark, folder)).select(
        *[F.when(F.col(f"`{f}`") == "", None).otherwise(F.col(f"`{f}`")) for f in SNAPSHOT_FIELDS]).collect()
    assert sorted((tuple(r) for r in got), key=str) == python_rows(folder)


def test_reading_a_folder_gives_the_same_inventory(spark):
    folder = tempfile.mkdtemp(prefix="batch-folder-")
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines))
    got = {r["file_name"]: tuple(r)[1:] for r in batch_inventory(read_lines(spark, folder)).collect()}
    expected = {r["file_name"]: tuple(r)[1:] for r in batch_inventory(lines_df(spark)).collect()}
    # Spark's file listing hides files still being copied in (``._COPYING_``)
    del expected["batch_2.csv._COPYING_"]
    assert got == expected
