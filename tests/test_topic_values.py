"""Queries over the topic, raw file and curated rows against results worked out by hand.

All messages, cards and merchants here are made up for the test.
"""

import datetime as dt
import json

import pytest

from txnflow.layouts import SOURCE_TABLE_COLUMNS
from txnflow.plans import dashboards, messages, values

UTC = dt.timezone.utc
BASE = {"User": "7", "Card": "0", "Year": "2024", "Month": "2", "Day": "5", "Time": "06:21", "Amount": "$10.00",
        "Use Chip": "Chip Transaction", "Merchant Name": "11", "Merchant City": "Huế", "Merchant State": "", "Zip": "",
        "MCC": "5411", "Errors?": "", "Is Fraud?": "No"}


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two days of messages at the rates 26000 (stored) and 25000 (none known), a raw file and curated rows."""
    root = str(tmp_path_factory.mktemp("topic-values"))
    sent = [
        ("2024-02-05 07:00:00", BASE),
        ("2024-02-05 08:00:00", BASE | {"Amount": "$-2.50", "MCC": "5812", "Card": "1"}),
        ("2024-02-05 09:00:00", BASE | {"Errors?": "Bad PIN,Insufficient Balance"}),
        ("2024-02-06 07:21:00", BASE | {"Amount": "n/a", "MCC": "5812"}),  # 25 hours after its event
        ("2024-02-06 08:00:00", BASE | {"Month": "2", "Day": "30", "Amount": "$1.00"}),  # no such date
        ("2024-02-06 09:00:00", BASE | {"Is Fraud?": "Yes", "Errors?": "Bad PIN"}),
    ]
    rows = [(b"0", json.dumps(v).encode(), "cards", 0, i, at(t), 0) for i, (t, v) in enumerate(sent)]

    def write(name, data, schema):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    write("card_messages", rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    write("rate_store", [("05/02/2024", 26000.0, at("2024-02-05 01:00:00"))], "date string, usd_sell double, written_at timestamp")
    write("rate_responses", [(at("2024-03-01 01:00:00"), "api", None, None)], "fetched_at timestamp, source string, status int, body string")
    raw = [BASE | {"Amount": "$-2.50"}, BASE | {"Amount": "$-1,000.00", "User": "8"}, BASE, BASE | {"Amount": "$-4.00", "Day": "6"}]
    write("source_txn", [tuple(r[f] for f in SOURCE_TABLE_COLUMNS.values()) for r in raw], ", ".join(f"{c} string" for c in SOURCE_TABLE_COLUMNS))
    curated = [(at("2024-02-05 00:00:00"), float(i), str(i % 4), "Huế" if i % 2 else None) for i in range(1, 101)] + [(None, 9.0, "9", None)]
    write("curated_rows", curated, "event_time timestamp, amount double, merchant_name string, merchant_city string")
    return root


def test_curated_messages(spark, folder):
    got = sorted(((r["Card"], r["event_time"], r["Hour"], r["DayOfWeek"], r["Amount"]) for r in messages.curate_card_stream(spark, folder).collect()), key=str)
    seen = [(g[0], g[1] and g[1].strftime("%d %H:%M"), *g[2:]) for g in got]
    assert sorted(seen, key=str) == sorted([
        ("0", "05 06:21", 6, "Thứ 2", 260000.0), ("1", "05 06:21", 6, "Thứ 2", 65000.0),
        ("0", "05 06:21", 6, "Thứ 2", 0.0), ("0", None, 6, None, 25000.0)], key=str)


def test_rate_of_the_processing_day(spark, folder):
    got = {r["offset"]: (str(r["rate_date"]), r["usd_vnd"], r["rate_source"]) for r in messages.attach_processing_rate(spark, folder).collect()}
    stored, default = ("2024-02-05", 26000.0, "stored"), ("2024-02-06", 25000.0, "default")
    assert got == {0: stored, 1: stored, 3: default, 4: default}


def test_spend_share_per_category(spark, folder):
    got = {r["MCC"]: (r["n_txn"], r["amount_vnd"], pytest.approx(r["share"]), r["rank"]) for r in messages.mcc_spend_share(spark, folder).collect()}
    assert got == {"5411": (2, 285000.0, 285 / 350, 1), "5812": (2, 65000.0, 65 / 350, 2)}


def test_late_events(spark, folder):
    got = {str(r["ingest_date"]): tuple(r)[1:] for r in messages.late_event_profile(spark, folder).collect()}
    assert got == {"2024-02-05": (3, 2, 0, 0, pytest.approx(1.65)), "2024-02-06": (3, 2, 1, 1, pytest.approx(25.0))}


def test_errors_by_type(spark, folder):
    got = {r["error_type"]: (r["n_messages"], r["n_fraud"]) for r in messages.error_type_breakdown(spark, folder).collect()}
    assert got == {"Bad PIN": (2, 1), "Insufficient Balance": (1, 0)}


def test_distinct_cards(spark, folder):
    got = {str(r["ingest_date"]): (r["n_messages"], r["n_cards_est"]) for r in messages.distinct_cards_per_day_approx(spark, folder).collect()}
    assert got == {"2024-02-05": (2, 2.0), "2024-02-06": (2, 1.0)}


def test_refunds_by_day(spark, folder):
    got = {str(r["event_date"]): tuple(r)[1:] for r in values.refund_totals_by_day(spark, folder).collect()}
    assert got == {"2024-02-05": (2, -1002.5, 2), "2024-02-06": (1, -4.0, 1)}


def test_amount_quantiles(spark, folder):
    assert [tuple(r)[1:] for r in dashboards.amount_quantiles_approx(spark, folder).collect()] == [(100, 50.0, 95.0, 99.0)]


def test_merchants_by_city(spark, folder):
    got = {r["merchant_city"]: (r["n_txn"], r["n_merchants_est"]) for r in dashboards.approx_distinct_merchants_by_city(spark, folder).collect()}
    assert got == {"Huế": (50, 2.0), None: (51, 3.0)}
