"""Tables split by day: repeated runs, late rows, crashes, and amounts corrected at final rates."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from test_cycles import same_rows
from txnflow.jobs import by_day
from txnflow.layouts import CURATED_TYPES
from txnflow.operators.corrections import RATED, correct_amounts
from txnflow.operators.rates import resolve_daily_rates
from txnflow.plans import cycles
from txnflow.plans.history import live_rate_conversion
from txnflow.plans.messages import curate_card_stream
from txnflow.sinks import days
from txnflow.sinks.days import add_new_files, held, read_days, replace_days
from txnflow.sources.tables import card_messages, curated_table, rate_responses, rate_store

JAN = [dt.date(2024, 1, day) for day in range(1, 6)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_day_table_holds_every_curated_row_once(spark, scale):
    got = cycles.curated_table_by_day(spark, data_dir(scale))
    rows = curated_table(spark, data_dir(scale))
    assert same_rows(got.drop("event_day"), rows.drop("file_name", "batch_id"))
    assert got.where(~F.col("event_day").eqNullSafe(F.to_date("event_time"))).isEmpty()


def test_a_run_writes_only_its_days_and_survives_a_crash(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="days-")
    files = {"a": [(1, JAN[0]), (1, JAN[0]), (2, JAN[1]), (3, None)], "b": [(4, JAN[1]), (5, JAN[2])], "c": [], "d": [(6, None)]}

    def run(names):
        return add_new_files(spark.createDataFrame([(n,) for n in names], "file_name string"),
                             lambda new: spark.createDataFrame([row for n in new for row in files[n]], "x int, day date"), root, "x int")

    def parts():
        return {row.day: row.part for row in held(spark, root).where("part is not null").collect()}

    def content(*args):
        return sorted((r.x, r.day) for r in read_days(spark, root, "x int", *args).collect())

    assert run("a") == ["a"]
    first = parts()
    with monkeypatch.context() as broken:
        broken.setattr(days, "write_version", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run("ab")
    assert content() == sorted(files["a"], key=lambda r: r[0]) and parts() == first
    assert run("ab") == ["b"] and run("ab") == []
    second = parts()
    assert {day for day in second if second[day] != first.get(day)} == {JAN[1], JAN[2]}
    assert run("abc") == ["c"] and run("abc") == [] and parts() == second
    assert run("abcd") == ["d"]
    assert content() == [(1, JAN[0]), (1, JAN[0]), (2, JAN[1]), (3, None), (4, JAN[1]), (5, JAN[2]), (6, None)]
    assert content([JAN[1]]) == [(2, JAN[1]), (4, JAN[1])] and content([None]) == [(3, None), (6, None)] and content([JAN[4]]) == []
    opened = read_days(spark, root, "x int", [JAN[1]]).inputFiles()
    assert len(opened) == 1 and "day=2024-01-02" in opened[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_lead_from_the_rate_on_arrival_to_the_final_one(spark, scale):
    folder = data_dir(scale)
    final = {r.rate_date: r.usd_vnd for r in resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder)).collect()}
    day = {(r.partition, r.offset): r.day for r in card_messages(spark, folder).select("partition", "offset", F.to_date("timestamp").alias("day")).collect()}
    before = {(r.partition, r.offset): r for r in live_rate_conversion(spark, folder).collect()}
    got = {(r.partition, r.offset): r for r in cycles.correct_converted_amounts(spark, folder).collect()}
    assert got
    for key, r in before.items():
        rate = final.get(day[key], 25000.0)
        if key in got:
            c = got[key]
            assert (c.rate_before, c.amount_before, c.rate_after) == (r.usd_vnd, r.amount_vnd, rate) and c.amount_after != c.amount_before
            assert c.amount_after == pytest.approx(r.amount_vnd * rate / r.usd_vnd, abs=2)
        else:
            assert rate == r.usd_vnd or r.amount_vnd * abs(rate / r.usd_vnd - 1) <= 1
    assert got.keys() <= before.keys()


def test_the_corrected_table_equals_one_converted_at_final_rates(spark, monkeypatch):
    folder, roots = data_dir("sf0.001"), []
    monkeypatch.setattr(cycles, "correct_amounts", lambda root, rates: roots.append(root) or correct_amounts(root, rates))
    assert cycles.correct_converted_amounts(spark, folder).count() > 0
    want = curate_card_stream(spark, folder)
    table = read_days(spark, roots[0], RATED)
    assert same_rows(table.select(*[f"`{c}`" for c in table.columns[:10]]), want.select(*[f"`{c}`" for c in want.columns[:10]]))
    assert correct_amounts(roots[0], resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder))).isEmpty()


def test_only_days_with_changed_amounts_are_written_again(spark):
    # made-up transactions at a rate of 25000
    root, row = tempfile.mkdtemp(prefix="rated-"), ("1", "2", None, 6, "x", 25000.0, "m", "", None, "No", 0)
    rows = [(*row, 1, "$1.00", 25000.0, JAN[0]), (*row, 2, "$1.00", 25000.0, JAN[1]), (*row[:5], 0.0, *row[6:], 3, "?", 25000.0, JAN[2]), (*row, 4, "$1.00", 25000.0, None)]
    replace_days(spark.createDataFrame(rows, f"{RATED}, day date"), root)
    before = {r.day: r.part for r in held(spark, root).collect()}
    rates = spark.createDataFrame([(JAN[1], 26000.0, "stored"), (JAN[2], 26000.0, "stored")], "rate_date date, usd_vnd double, rate_source string")
    assert [tuple(r) for r in correct_amounts(root, rates).collect()] == [(0, 2, 25000.0, 26000.0, 25000.0, 26000.0)]
    after = {r.day: r.part for r in held(spark, root).collect()}
    assert [day for day in after if after[day] != before[day]] == [JAN[1]]
    assert sorted((r.offset, r.Amount) for r in read_days(spark, root, RATED).collect()) == [(1, 25000.0), (2, 26000.0), (3, 0.0), (4, 25000.0)]


def test_the_job_takes_new_files_of_a_folder(spark):
    lake, table = tempfile.mkdtemp(prefix="lake-"), tempfile.mkdtemp(prefix="table-")
    rows = spark.createDataFrame([("1", "2", dt.datetime(2024, 1, 5, 6, 21), 6, "x", 1.0, "m", "", None, "No")], CURATED_TYPES)
    for n in (1, 1, 0):
        if n:
            rows.coalesce(1).write.mode("append").parquet(f"{lake}/curated")
        assert by_day.main([f"{lake}/curated", table]) == n
    assert [r.day for r in read_days(spark, table, CURATED_TYPES).collect()] == [JAN[4]] * 2
