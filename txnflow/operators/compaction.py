"""Batch CSV compaction over the lines of the batch folder.

Input is one row per file line (file_name, line_no, line), as
``sources.batch_folder.read_lines`` reads a folder or as a line table stores
it.  A file is compacted when its name matches ``batch_*.csv`` and its
header names one of the stored layouts in any column order.  Data lines are
bound to columns by the file's own header, so files with reordered columns
union correctly by name; each row is tagged with its layout.  A quoted field may
hold line breaks, so a record can take several lines.  Records whose field count
differs from the header (cut-off lines, junk, short rows) are dropped as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.layouts import CURATED_FIELDS, LAYOUTS, LEGACY_FIELDS, RAW_FIELDS
from txnflow.operators.records import BACKSLASH, fields, in_blocks, records

# Every column any layout has, in a stable order: curated, then raw, then legacy.
SNAPSHOT_FIELDS = list(dict.fromkeys(CURATED_FIELDS + RAW_FIELDS + LEGACY_FIELDS))

# Names of files the compaction reads: batch_*.csv, or a part file inside a
# batch_*.csv folder written by Spark.
BATCH_NAME = r"^batch_[^/]*\.csv(/[^/]+)?$"

# Marks a quoted empty field while parsing, so "" stays distinct from null.
_EMPTY = "\u0002"
_QUOTED = r'"(?:[^"\\]++|\\.|"")*+"'
CSV_OPTIONS = {"escape": "\\", "emptyValue": _EMPTY, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _clean(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Fields in a CSV line; null when a quote is left open."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.when(F.instr(unquoted, '"') == 0, F.size(F.split(unquoted, ",", -1)))


def _layout_of(header: Column) -> Column:
    sorted_header = F.array_sort(header)
    expr = None
    for name, fields in LAYOUTS.items():
        cond = sorted_header == F.array_sort(F.array(*[F.lit(f) for f in fields]))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def compacted_files(lines: DataFrame) -> DataFrame:
    """One row per compacted file: its layout, field count and where each snapshot field stands in its lines."""
    header = F.transform(F.split(_clean(F.col("line")), ",", -1), lambda h: F.regexp_replace(h, r'^"|"$', ""))
    files = (lines.filter((F.col("line_no") == 1) & F.col("file_name").rlike(BATCH_NAME))
             .select("file_name", header.alias("header")).withColumn("layout", _layout_of(F.col("header"))))
    places = F.array(*[F.nullif(F.array_position("header", f), F.lit(0)).cast("int") - 1 for f in SNAPSHOT_FIELDS])
    return files.filter(F.col("layout").isNotNull()).select("file_name", "layout", F.size("header").alias("n_fields"), places.alias("places"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's layout and a kind.

    ``kind`` is ``data`` or ``malformed``, and null for headers, empty lines and
    lines of files that are not compacted, whose ``layout`` is null too.
    """
    text = lines.select("file_name", "line_no", _clean(F.col("line")).alias("text"))
    joined = text.join(compacted_files(lines), "file_name", "left")
    counts = F.col("layout").isNotNull() & (F.coalesce(F.col("line_no"), F.lit(2)) > 1) & (F.col("text") != "")
    ok = F.coalesce(field_count(F.col("text")) == F.col("n_fields"), F.lit(False))
    return joined.withColumn("kind", F.when(counts, F.when(ok, F.lit("data")).otherwise(F.lit("malformed"))))


def bound_rows(lines: DataFrame, files: DataFrame, wanted: list[str], inside: str = BACKSLASH) -> DataFrame:
    """Data records with the fields ``wanted`` as text columns, each bound by its own file's header.

    ``files`` has ``file_name``, ``n_fields`` and ``places``, where each wanted field stands in
    the file's records (null where it has none).  Records with more or fewer fields
    and empty lines are left out.  Other columns of ``files`` are kept.
    """
    blocks = lines if "block" in lines.columns else in_blocks(lines)
    found = records(blocks.join(files.select("file_name"), "file_name", "left_semi"), inside)
    data = found.where((F.coalesce("line_no", F.lit(2)) > 1) & (F.col("record") != ""))
    rows = data.select("file_name", "line_no", fields(F.col("record"), inside).alias("_values")).join(files, "file_name")
    keep = [c for c in files.columns if c not in ("file_name", "n_fields", "places")]
    return rows.where(F.size("_values") == F.col("n_fields")).select(
        "file_name", "line_no", *keep, *[F.get("_values", F.get("places", F.lit(i))).alias(f) for i, f in enumerate(wanted)])


def compact_lines(lines: DataFrame) -> DataFrame:
    """All well-formed batch records, bound by name and tagged with their layout.

    Columns: layout, source_file, line_no (of the record's first line), then every snapshot
    field as text (null where the layout lacks it).  Repeated rows are kept.
    """
    rows = bound_rows(lines, compacted_files(lines), SNAPSHOT_FIELDS)
    return rows.select("layout", F.col("file_name").alias("source_file"), "line_no", *[f"`{f}`" for f in SNAPSHOT_FIELDS])


def batch_inventory(lines: DataFrame) -> DataFrame:
    """Per file: compacted or not, layout, kept and malformed data lines; plus a total row."""
    per_file = classify_lines(lines).groupBy("file_name", "layout").agg(
        F.col("layout").isNotNull().alias("kept"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"))
    total = per_file.rollup("file_name").agg(
        F.first("kept").alias("kept"), F.first("layout").alias("layout"),
        F.sum("data_lines").alias("data_lines"), F.sum("malformed_lines").alias("malformed_lines"),
        F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") == 1
    return total.select("file_name", F.when(is_total, F.lit(True)).otherwise(F.col("kept")).alias("kept"),
                        F.when(is_total, F.lit(None)).otherwise(F.col("layout")).alias("layout"),
                        F.col("data_lines").cast("bigint"), F.col("malformed_lines").cast("bigint"))
