"""Rate extraction from payloads, the stored history and daily resolution."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from txnflow.operators.rates import (
    api_usd_rate,
    extend_store,
    fetched_rates_to_store,
    resolve_daily_rates,
    stored_rate_per_day,
    web_usd_rate,
)
from txnflow.sources.tables import rate_responses, rate_store


def api_rates(spark, bodies, status=200):
    df = spark.createDataFrame([(status, b) for b in bodies], "status int, body string")
    return [r[0] for r in df.select(api_usd_rate(F.col("status"), F.col("body"))).collect()]


def web_rates(spark, bodies, status=200):
    df = spark.createDataFrame([(status, b) for b in bodies], "status int, body string")
    return [r[0] for r in df.select(web_usd_rate(F.col("status"), F.col("body"))).collect()]


def test_api_payloads(spark):
    bodies = [
        '{"Data": [{"currencyCode": "USD", "sell": "0"}, {"currencyCode": "USD", "sell": "25450"}]}',
        '{"Data": [{"currencyCode": "USD", "sell": "25,450"}, {"currencyCode": "USD", "sell": "25450"}]}',
        '{"Data": [{"currencyCode": "USD"}, {"currencyCode": "USD", "sell": 25460.5}]}',
        '{"Data": [{"currencyCode": "usd", "sell": "25450"}]}',
        '{"Data": [{"currencyCode": "USD", "sell": null}]}',
        '{"Data": []}', '[1, 2]', 'not json', None,
        '{"Data": [{"currencyCode": "EUR", "sell": "27000"}, {"currencyCode": "USD", "sell": " 25470 "}]}',
    ]
    assert api_rates(spark, bodies) == [25450.0, None, 25460.5, None, None, None, None, None, None, 25470.0]
    assert api_rates(spark, [bodies[0]], status=500) == [None]


def page(*rows):
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><table><thead><tr><th>h</th></tr></thead><tbody>{body}</tbody></table></html>"


def test_web_pages(spark):
    bodies = [page(["USD", "25,100", "25,450"]), page(["USD", "20,000"]), page(["USD", "25,450.00"]),
              page(["USD", "25.450,00"]), page(["<b>US DOLLAR</b>", "USD", "24,000.10", "-"]),
              page(["EUR", "27,000"], ["USD", "-"], ["USD", "25,480"]), page(["EUR", "27,000"]), None]
    assert web_rates(spark, bodies) == [25450.0, None, 25450.0, 25450.0, 24000.1, 25480.0, None, None]


def test_stored_rate_latest_write_wins(spark):
    t = dt.datetime(2024, 1, 2, 10)
    rows = [("02/01/2024", 24300.0, t), ("02/01/2024", None, t + dt.timedelta(hours=1)),
            ("03/01/2024", 24300.0, t), ("03/01/2024", 24310.0, t), ("04/01/2024", 0.0, t),
            ("bad", 1.0, t)]
    store = spark.createDataFrame(rows, "date string, usd_sell double, written_at timestamp")
    got = {r[0]: r[1] for r in stored_rate_per_day(store).collect()}
    assert got == {dt.date(2024, 1, 2): None, dt.date(2024, 1, 3): 24310.0, dt.date(2024, 1, 4): None}


def test_each_fallback_level_is_reached(spark):
    folder = data_dir("sf0.01")
    rates = resolve_daily_rates(rate_store(spark, folder), rate_responses(spark, folder),
                                ("2024-01-01", "2024-06-30"))
    levels = {r[0] for r in rates.select("rate_source").distinct().collect()}
    assert levels == {"stored", "api", "web", "default"}
    assert rates.count() == rates.select("rate_date").distinct().count()
    assert rates.filter("rate_source = 'default'").filter("usd_vnd != 25000").count() == 0


def test_store_extension_is_idempotent(spark):
    folder = data_dir("odd")
    store, responses = rate_store(spark, folder), rate_responses(spark, folder)
    extended = extend_store(store, responses)
    assert extended.count() == store.count() + fetched_rates_to_store(store, responses).count()
    assert fetched_rates_to_store(extended, responses).count() == 0
    assert store.exceptAll(extended).count() == 0
