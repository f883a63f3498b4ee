"""Report rows from every stored layout."""

import datetime as dt

from txnflow.operators.report import report_rows


def test_event_time_rules(spark):
    df = spark.createDataFrame([("2024-01-05T06:21:00.000+07:00", "2024", "1", "7", "06:21"),
                                ("junk", "2024", "1", "7", "06:21"),
                                (None, "2024", "1", "7", "06:21")],
                               "event_time string, Year string, Month string, Day string, Time string")
    got = [r["event_time"] for r in report_rows(df).collect()]
    # a present but unreadable event_time does not fall through; a null one does
    assert got == [dt.datetime(2024, 1, 4, 23, 21), None, dt.datetime(2024, 1, 7, 6, 21)]


def test_empty_time_reads_as_midnight(spark):
    df = spark.createDataFrame([("2024", "1", "7", ""), ("2024", "1", "7", "25:61")],
                               "Year string, Month string, Day string, Time string")
    assert [r["event_time"] for r in report_rows(df).collect()] == [dt.datetime(2024, 1, 7), None]


def test_legacy_layout(spark):
    df = spark.createDataFrame([("3", "05/01/2024", "06:21:00", "1000", "5", "X", None, "No"),
                                ("4", "5-1-2024", "06:21:00", "1000", "5", "X", "Bad PIN", "Yes")],
                               "Card string, Transaction_Date string, Transaction_Time string, Amount_VND string, "
                               "Merchant_Name string, Merchant_City string, Errors string, `Is Fraud` string")
    rows = report_rows(df).collect()
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 5, 6, 21) and rows[0]["User"] == 3.0
    assert rows[0]["Amount"] == 1000.0 and rows[0]["Errors?"] == "" and rows[0]["Date&Time"] == "2024-01-05T06:21:00+00:00"
    assert rows[1]["event_time"] is None and rows[1]["TxnDate"] == "" and rows[1]["TimeBucket60Min"] == ""
    assert (rows[1]["HasErrorFlag"], rows[1]["IsFraudFlag"], rows[1]["DayOfWeekNum"]) == (1, 1, 0)


def test_user_aliases_and_dropped_rows(spark):
    df = spark.createDataFrame([(None, "3"), ("abc", "3"), (" 8 ", "1")], "User string, Card string")
    assert [r["User"] for r in report_rows(df, full=False).collect()] == [0.0, 8.0]
    only_card = spark.createDataFrame([("3",)], "Card string")
    assert report_rows(only_card).first()["User"] == 3.0


def test_basic_and_full_fields(spark):
    df = spark.createDataFrame([("1", "2024", "1", "7", "07:59", "$-5.00")],
                               "User string, Year string, Month string, Day string, Time string, Amount string")
    basic = report_rows(df, full=False)
    full = report_rows(df).first()
    assert len(basic.columns) == 10 and len(report_rows(df).columns) == 17
    assert (full["TxnDate"], full["Hour"], full["TimeBucket2H"], full["DayOfWeekName"], full["IsWeekend"],
            full["Amount"]) == ("2024-01-07", 7, "2024-01-07T06:00:00Z", "Sunday", 1, -5.0)
