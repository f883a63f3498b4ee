"""Batch CSV folders and compacted snapshots on storage.

``read_lines`` turns a batch folder into the line table the compaction
works on.  Files are read as text in parallel splits; a file's header is the
first line of its first split, found from the split start offset and the
row order within the split, so no file has to be read by one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.compaction import CSV_OPTIONS, SNAPSHOT_FIELDS, _EMPTY, bound_rows
from txnflow.operators.records import DOUBLED, fields
from txnflow.sinks.tables import latest_version, version_path
from txnflow.sources.listing import list_files


def _batch_name(path: Column) -> Column:
    """A file's name, behind that of the batch folder it lies in, if it does."""
    in_batch_dir = F.regexp_extract(path, r"(batch_[^/]*\.csv/[^/]+)$", 1)
    return F.when(in_batch_dir != "", in_batch_dir).otherwise(F.regexp_extract(path, "([^/]+)$", 1))


def list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and ``path`` of every file in a batch folder."""
    return list_files(spark, folder, "*").select(_batch_name(F.col("path")).alias("file_name"), "path")


def read_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Lines of every file in ``folder``, or of the given files: file_name, line_no, line, and their block and order.

    Part files inside a batch folder written by Spark are named
    ``batch_<id>.csv/<part file>``, so they count as batch files.

    ``line_no`` is exact within a file's first split (the header is 1) and
    null for lines of later splits, which the compaction treats as data.
    Each file's header is found by a grouped minimum over its first split,
    which pre-aggregates per task.
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
            .select(_batch_name(F.col("_metadata.file_path")).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_start"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    first = (text.filter(F.col("_start") == 0).groupBy(F.col("file_name").alias("_f"))
             .agg(F.min("_id").alias("_hid")))
    joined = text.join(first, text["file_name"] == first["_f"], "left")
    line_no = F.when(F.col("_start") == 0, F.col("_id") - F.col("_hid") + 1).cast("int")
    return joined.select("file_name", line_no.alias("line_no"), "line", F.col("_start").alias("block"), F.col("_id").alias("at"))


def read_card_file(spark: SparkSession, path: str, wanted: list[str]) -> DataFrame:
    """The fields ``wanted`` of a raw card CSV file or folder, by header name, as text; empty cells are ``""``.

    Quotes inside a field are doubled there, and a backslash is ordinary text.  Fails if
    a file lacks one of the fields.
    """
    lines = read_lines(spark, path)
    header = fields(F.regexp_replace("line", "^\ufeff|\r$", ""), DOUBLED)
    places = F.array(*[F.nullif(F.array_position("_header", f), F.lit(0)).cast("int") - 1 for f in wanted])
    files = lines.where("line_no = 1").select("file_name", header.alias("_header")).select("file_name", F.size("_header").alias("n_fields"), places.alias("places"))
    headers = files.select("places").distinct().collect()  # one row for each order of columns
    missing = sorted({f for row in headers for f, place in zip(wanted, row.places, strict=True) if place is None})
    if missing or not headers:
        raise ValueError(f"missing required columns: {missing or wanted}")
    rows = bound_rows(lines, files, wanted, DOUBLED)
    return rows.select(*[F.coalesce(f"`{f}`", F.lit("")).alias(f) for f in wanted])


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Rows of a compacted snapshot version (the newest complete by default)."""
    chosen = latest_version(spark, root) if version is None else version
    if chosen is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    schema = "layout string, source_file string, line_no int, " + ", ".join(
        f"`{f}` string" for f in SNAPSHOT_FIELDS)
    df = spark.read.options(header="true", multiLine="true", **CSV_OPTIONS).schema(schema).csv(
        version_path(spark, root, chosen))
    return df.select("layout", "source_file", "line_no", *[
        F.when(F.col(f"`{f}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{f}`")).alias(f)
        for f in SNAPSHOT_FIELDS])
