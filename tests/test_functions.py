"""Scalar expressions on small hand-made values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from txnflow.functions import (
    amount_cleaned,
    bucket_minutes,
    bucket_two_hours,
    build_event_time,
    convert_amount,
    display_date,
    display_time,
    error_flag,
    fraud_flag,
    hour_from_text,
    iso_offset,
    iso_z,
    report_amount,
    report_user,
    weekday_features,
    weekday_label,
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_convert_amount_at_25000(spark):
    got = one_col(spark, ["$100", "$-77.00", "$1,234.50", "n/a", None, "", " $5.00 "],
                  lambda c: convert_amount(c, 25000))
    assert got == [2500000.0, 1925000.0, 30862500.0, 0.0, 0.0, 0.0, 125000.0]


def test_convert_amount_rounds_half_to_even(spark):
    assert one_col(spark, ["$0.25", "$0.75"], lambda c: convert_amount(c, 25450)) == [6362.0, 19088.0]


def test_convert_amount_matches_python_round(spark):
    texts = [f"${c / 100:.2f}" for c in range(1, 3000, 7)]
    got = one_col(spark, texts, lambda c: convert_amount(c, 25450.0))
    assert got == [float(round(abs(float(t[1:])) * 25450.0, 0)) for t in texts]


def test_amount_cleaned(spark):
    got = one_col(spark, ["$-77.00", "$1,234.50", "n/a", "", " $5.5 "], amount_cleaned)
    assert got == [-77.0, None, None, None, 5.5]


def test_report_amount_and_user(spark):
    assert one_col(spark, ["$-77.00", "junk", " $5.00 ", None, "3.08625E7"], report_amount) == \
        [-77.0, 0.0, 5.0, 0.0, 30862500.0]
    assert one_col(spark, [None, "", "42", " 7 ", "abc", " "], report_user) == \
        [0.0, 0.0, 42.0, 7.0, None, None]


def test_event_time_hour_and_weekday(spark):
    rows = [("2024", "1", "7", "06:21"), ("2024", "2", "30", "06:21"), ("2024", "1", "7", "25:61"),
            ("2024", "1", "7", "06:21:30"), ("2024", "01", "07", "6:21"), ("", "1", "7", "06:21")]
    df = spark.createDataFrame(rows, "y string, m string, d string, t string")
    et = build_event_time(F.col("y"), F.col("m"), F.col("d"), F.col("t"))
    got = df.select(et.alias("et"), hour_from_text(F.col("t")).alias("h"),
                    weekday_label(et).alias("w")).collect()
    assert [tuple(r) for r in got] == [
        (dt.datetime(2024, 1, 7, 6, 21), 6, "Chủ Nhật"), (None, 6, None), (None, 25, None),
        (None, 6, None), (None, None, None), (None, 6, None)]


def test_event_time_in_source_zone(spark):
    df = spark.createDataFrame([("2024", "1", "7", "06:21")], "y string, m string, d string, t string")
    et = build_event_time(F.col("y"), F.col("m"), F.col("d"), F.col("t"), "Asia/Ho_Chi_Minh")
    assert df.select(et).first()[0] == dt.datetime(2024, 1, 6, 23, 21)


def test_display_date_and_time(spark):
    df = spark.createDataFrame([("2024", "2", "30", "6:21"), ("2024", "x", "1", "06:21:30"),
                                ("2024", " 3 ", "-1", None)], "y string, m string, d string, t string")
    got = df.select(display_date(F.col("y"), F.col("m"), F.col("d")), display_time(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("30/02/2024", "6:21:00"), ("", "06:21:30"), ("-1/03/2024", "")]


def test_iso_formats_buckets_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 7, 59),)], "ts timestamp")
    num, name, weekend = weekday_features(F.col("ts"))
    r = df.select(iso_offset(F.col("ts")), iso_z(bucket_minutes(F.col("ts"), 60)),
                  iso_z(bucket_two_hours(F.col("ts"))), iso_z(bucket_minutes(F.col("ts"), 25)),
                  num, name, weekend).first()
    assert tuple(r) == ("2024-01-07T07:59:00+00:00", "2024-01-07T07:00:00Z", "2024-01-07T06:00:00Z",
                        "2024-01-07T07:50:00Z", 6, "Sunday", 1)


def test_flags(spark):
    assert one_col(spark, ["", "None", "FALSE", "0", "Bad PIN", None, "\tno "], error_flag) == \
        [0, 0, 0, 1, 1, 0, 0]
    assert one_col(spark, ["YES", "true", "1", "y", None, " Yes\t"], fraud_flag) == [1, 1, 1, 0, 0, 1]
