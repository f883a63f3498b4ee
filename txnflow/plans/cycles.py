"""Repeated runs of the scheduled jobs over stored history, each seeing what had arrived by then.

They show that a job which runs again and again takes every file or row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import parse_instant
from txnflow.layouts import CURATED_FIELDS, CURATED_TYPES, LAYOUTS
from txnflow.operators.compaction import compact_lines
from txnflow.operators.corrections import correct_amounts, rated_amounts
from txnflow.operators.rates import rate_periods, resolve_daily_rates
from txnflow.plans.history import plain_names
from txnflow.session import use_utc, work_dir
from txnflow.sinks.days import add_new_files, read_days, replace_days
from txnflow.sinks.merges import merge_new_files, taken_files
from txnflow.sinks.snapshots import compact_new_files, snapshot_rows
from txnflow.sources.batch_folder import read_lines
from txnflow.sources.tables import batch_file_lines, card_messages, curated_layout, curated_table, rate_responses, rate_store


def compact_new_batches(spark: SparkSession, folder: str, first_until: str = "batch_20240401") -> DataFrame:
    """The snapshot after three compactions: the first sees files named before ``first_until``, the others all files."""
    use_utc(spark)
    root, lines = work_dir(spark, "snapshot"), batch_file_lines(spark, folder)
    for cycle in (1, 2, 3):
        seen = lines.where(F.col("file_name") < first_until) if cycle == 1 else lines
        names = seen.select("file_name", F.col("file_name").alias("path"))
        compact_new_files(names, lambda new, seen=seen: seen.where(F.col("file_name").isin(new)), root, cycle)
    # legacy columns differ from the others only by their underscores, which stay
    fields = dict.fromkeys(f for layout in ("curated", "raw", "legacy") for f in LAYOUTS[layout])
    rows = snapshot_rows(spark, root)
    merged = {"Errors": F.coalesce("Errors", "`Errors?`"), "Is Fraud": F.coalesce("Is Fraud", "`Is Fraud?`")}
    columns = [merged.get(f, F.col(f"`{f}`")).alias(f) for f in fields if f not in ("Errors?", "Is Fraud?")]
    return plain_names(rows.select("cycle", F.col("source_file").alias("file_name"), "layout", *columns))


def _curated_files_in_three_runs(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The curated files each run sees: at first those whose first micro-batch has an even number, then all."""
    files = rows.groupBy("file_name").agg(F.min("batch_id").alias("first_batch"))
    return files.where("first_batch % 2 = 0"), files, files


def merge_curated_to_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV batches of three merges, read back with the run that wrote them.

    The first run sees every other curated file (those whose first micro-batch has an even
    number), the second and third see all files.
    """
    use_utc(spark)
    batches, rows = work_dir(spark, "batches"), curated_table(spark, folder)
    for seen in _curated_files_in_three_runs(rows):
        merge_new_files(seen, lambda new: curated_layout(rows.where(F.col("file_name").isin(new))), batches)
    runs = taken_files(spark, batches).select("run", "batch").distinct().where("batch is not null")
    read_back = compact_lines(read_lines(spark, batches)).withColumn("batch", F.regexp_extract("source_file", r"^(.*)\.csv/", 1))
    typed = {"event_time": parse_instant(F.col("event_time")), "Hour": F.col("Hour").cast("int"), "Amount": F.col("Amount").cast("double")}
    return plain_names(read_back.join(runs, "batch").select("run", *[typed.get(f, F.col(f"`{f}`")).alias(f) for f in CURATED_FIELDS]))


def curated_table_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The curated rows as a table split by UTC event day, after three runs that see the same files as the merges."""
    use_utc(spark)
    root, rows = work_dir(spark, "curated-days"), curated_table(spark, folder)

    def read(new: list[str]) -> DataFrame:
        curated = curated_layout(rows.where(F.col("file_name").isin(new)))
        return curated.select(*[f"`{f}`" for f in CURATED_FIELDS], F.to_date("event_time").alias("day"))

    for seen in _curated_files_in_three_runs(rows):
        add_new_files(seen, read, root, CURATED_TYPES)
    return plain_names(read_days(spark, root, CURATED_TYPES).select(F.col("day").alias("event_day"), *[f"`{f}`" for f in CURATED_FIELDS]))


def correct_converted_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each message whose VND amount changes once its day's final rate is known, with both rates and amounts.

    The curated table is first written as the stream does, at the rates known on arrival, and then corrected.
    """
    use_utc(spark)
    root, store, responses = work_dir(spark, "rated-days"), rate_store(spark, folder), rate_responses(spark, folder)
    replace_days(rated_amounts(card_messages(spark, folder), rate_periods(store, responses)), root)
    return correct_amounts(root, resolve_daily_rates(store, responses))
