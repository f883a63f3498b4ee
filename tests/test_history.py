"""Card history, retries, past rates and backfills against plain Python over the same rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from txnflow.functions import build_event_time, report_amount
from txnflow.operators.messages import decode_messages
from txnflow.operators.rates import attach_known_rate, rate_periods, resolve_daily_rates
from txnflow.operators.retries import without_retries
from txnflow.operators.velocity import card_velocity
from txnflow.plans import history
from txnflow.sources.tables import card_messages, rate_responses, rate_store, raw_transactions

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_card_velocity_equals_a_scan_of_all_earlier_messages(spark, scale):
    decoded = decode_messages(card_messages(spark, data_dir(scale)), keep=["partition", "offset"])
    rows = decoded.select("partition", "offset", "User", "Card", report_amount(F.col("Amount")).alias("usd"), F.unix_micros(
        build_event_time(F.col("Year"), F.col("Month"), F.col("Day"), F.col("Time"))).alias("at")).dropna().collect()
    cards = defaultdict(list)
    for r in rows:
        cards[r.User, r.Card].append(r)
    got = {(r.partition, r.offset): r for r in history.card_velocity_features(spark, data_dir(scale)).collect()}
    assert len(got) == len({(r.partition, r.offset) for r in rows})
    for r in rows:
        day = [x for x in cards[r.User, r.Card] if 0 < r.at - x.at <= 86_400_000_000]
        out = got[r.partition, r.offset]
        assert out.n_prev_24h == len(day)
        assert out.n_prev_1h == sum(r.at - x.at <= 3_600_000_000 for x in day)
        assert out.usd_prev_24h == pytest.approx(sum(x.usd for x in day if x.usd > 0))
        assert out.minutes_since_prev == (pytest.approx((r.at - max(x.at for x in day)) / 6e7) if day else None)


def test_card_velocity_at_the_edges_of_its_spans(spark):
    times = ["2024-01-01 10:00:00", "2024-01-02 09:00:00", "2024-01-02 10:00:00", "2024-01-02 10:00:00", "2024-01-04 00:00:00"]
    df = spark.createDataFrame([("1", "2", at(t), 2.5) for t in times], "User string, Card string, event_time timestamp, usd double")
    got = sorted((r.n_prev_1h, r.n_prev_24h, r.usd_prev_24h, r.minutes_since_prev or 0) for r in card_velocity(df).collect())
    assert got == [(0, 0, 0.0, 0), (0, 0, 0.0, 0), (0, 1, 2.5, 1380.0), (1, 2, 5.0, 60.0), (1, 2, 5.0, 60.0)]


def test_retries_are_measured_against_the_nearest_equal_message(spark):
    # made-up messages: offset, key, value, second
    rows = [(1, b"k", b"v", 0), (2, b"k", b"v", 50), (3, b"k", b"v", 110), (4, b"k", b"v", 171), (5, None, b"v", 0), (6, None, b"v", 60),
            (7, b"k", None, 0), (8, b"k", None, 1), (9, b"other", b"v", 1), (10, b"k", b"v", 171)]
    df = spark.createDataFrame([(0, o, k, v, at("2024-01-01") + dt.timedelta(seconds=s)) for o, k, v, s in rows],
                               "partition int, offset long, key binary, value binary, timestamp timestamp")
    clean = without_retries(df)
    assert sorted(r.offset for r in clean.collect()) == [1, 4, 5, 7, 8, 9]
    assert without_retries(clean).count() == 6


def test_republished_topic_equals_a_scan_in_time_order(spark):
    rows = card_messages(spark, data_dir("sf0.001")).withColumn("at", F.unix_micros("timestamp")).collect()
    last, kept = {}, set()
    for r in sorted(rows, key=lambda r: (r.at, r.partition, r.offset)):
        message = (r.key and bytes(r.key), r.value and bytes(r.value))
        if r.value is None or r.at - last.get(message, -10**18) > 60_000_000:
            kept.add((r.partition, r.offset))
        last[message] = r.at
    got = history.republish_without_retries(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(kept) < len(rows) and {(r.partition, r.offset) for r in got} == kept


def test_a_rate_serves_its_day_from_when_it_was_known(spark):
    # made-up payloads and stored rates
    usd = [json.dumps({"Data": [{"currencyCode": "USD", "sell": rate}]}) for rate in ("25100", "25200")]
    responses = spark.createDataFrame([(at("2024-01-05 08:00:00"), "api", 200, usd[0]), (at("2024-01-05 09:00:00"), "api", 200, usd[1])],
                                      "fetched_at timestamp, source string, status int, body string")
    store = spark.createDataFrame([("05/01/2024", 25300.0, at("2024-01-05 10:00:00")), ("05/01/2024", 0.0, at("2024-01-05 11:00:00")),
                                   ("06/01/2024", 25400.0, at("2024-01-05 12:00:00"))], "date string, usd_sell double, written_at timestamp")
    times = ["2024-01-05 07:59:59", "2024-01-05 08:00:00", "2024-01-05 09:30:00", "2024-01-05 10:00:00", "2024-01-05 23:00:00",
             "2024-01-06 00:00:00", "2024-01-07 00:00:00"]
    messages = spark.createDataFrame([(at(t),) for t in times], "timestamp timestamp")
    got = attach_known_rate(messages, rate_periods(store, responses)).orderBy("timestamp").collect()
    assert [(r.usd_vnd, r.rate_source) for r in got] == [
        (25000.0, "default"), (25100.0, "api"), (25100.0, "api"), (25300.0, "stored"), (25100.0, "api"), (25400.0, "stored"), (25000.0, "default")]


def test_known_rates_equal_resolving_what_had_arrived(spark):
    folder = data_dir("odd")
    got = history.live_rate_conversion(spark, folder).join(
        card_messages(spark, folder).select("partition", "offset", "timestamp"), ["partition", "offset"]).orderBy("offset").collect()
    assert got
    for r in got[::max(1, len(got) // 6)]:
        then = F.timestamp_micros(F.lit(int(r.timestamp.timestamp() * 1_000_000 + 0.5)))
        known = resolve_daily_rates(rate_store(spark, folder).where(F.col("written_at") <= then), rate_responses(spark, folder).where(F.col("fetched_at") <= then))
        day = known.where(F.col("rate_date") == F.to_date(then)).collect()
        assert (r.usd_vnd, r.rate_source) == ((day[0].usd_vnd, day[0].rate_source) if day else (25000.0, "default"))


def test_backfill_uses_the_local_transaction_day(spark):
    folder = data_dir("odd")
    raw = [r for r in raw_transactions(spark, folder).collect()
           if r["Is Fraud?"] == "No" and r["Errors?"] == "" and all(r[c] for c in ("Year", "Month", "Day", "Time"))]
    rates = {r.rate_date: r.usd_vnd for r in resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder), default_rate=24000).collect()}
    want = []
    for r in raw:
        try:
            wall = dt.datetime.strptime(f"{r.Year}-{r.Month:0>2.2}-{r.Day:0>2.2} {r.Time}:00", "%Y-%m-%d %H:%M:%S") if len(r.Time) == 5 and len(r.Year) == 4 else None
        except ValueError:
            wall = None
        micros = wall and int((wall.replace(tzinfo=UTC) - dt.timedelta(hours=7)).timestamp()) * 1_000_000
        try:
            usd = abs(float(r.Amount.translate(str.maketrans("", "", "$,"))))
        except ValueError:
            usd = 0.0
        want.append((r.User, r.Card, micros, float(round(usd * rates.get(wall and wall.date(), 24000))), r["Merchant Name"], r["Merchant City"]))
    got = history.backfill_curated_history(spark, folder).select("User", "Card", F.unix_micros("event_time"), "Amount", "MerchantName", "MerchantCity").collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)
