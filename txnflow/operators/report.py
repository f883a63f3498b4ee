"""Report rows: any stored layout shaped into the reporting endpoint's rows.

Column aliases are chosen per layout at plan time (the first alias the
layout has wins, even when its value is null), the event time is resolved by
the first applicable rule, and calendar features and flags are derived in
UTC.  Rows whose user text is not a number are dropped, as the endpoint
requires a numeric user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions import (
    bucket_minutes,
    bucket_two_hours,
    date_and_hour,
    error_flag,
    fraud_flag,
    iso_offset,
    iso_z,
    parse_instant,
    report_amount,
    report_user,
    weekday_features,
)
from txnflow.functions.numbers import strip_ws
from txnflow.layouts import LAYOUTS, REPORT_BASIC_FIELDS, REPORT_FULL_FIELDS

# Aliases tried in order for each report field.
ALIASES = {
    "User": ["User", "Card"],
    "Amount": ["Amount", "Amount_VND"],
    "Merchant Name": ["Merchant Name", "Merchant_Name"],
    "Merchant City": ["Merchant City", "Merchant_City"],
    "Errors?": ["Errors?", "Errors"],
    "Is Fraud?": ["Is Fraud?", "Is Fraud"],
}


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _first_alias(field: str, cols: set[str]) -> str | None:
    return next((a for a in ALIASES[field] if a in cols), None)


def _zfill2(text: Column) -> Column:
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)


def event_time_rule(cols: set[str], event_time_is_timestamp: bool = False) -> Column:
    """The resolved event time for a layout with columns ``cols``.

    Rules, first that applies: a non-null ``event_time``; Year, Month, Day
    and Time parts; ``Transaction_Date`` (dd/mm/yyyy) with
    ``Transaction_Time``; a non-null ``Date&Time``.  A rule that applies but
    cannot be parsed gives null rather than falling through.
    """
    rule: Column | None = None

    def add(cond: Column, value: Column) -> None:
        nonlocal rule
        rule = F.when(cond, value) if rule is None else rule.when(cond, value)

    if "event_time" in cols:
        et = _c("event_time")
        add(et.isNotNull(), et.cast("timestamp") if event_time_is_timestamp else parse_instant(et))
    if {"Year", "Month", "Day", "Time"} <= cols:
        text = F.concat(strip_ws(_c("Year")), F.lit("-"), _zfill2(strip_ws(_c("Month"))), F.lit("-"),
                        _zfill2(strip_ws(_c("Day"))), F.lit("T"), strip_ws(_c("Time")))
        add(F.lit(True), parse_instant(text))
    if {"Transaction_Date", "Transaction_Time"} <= cols:
        parts = F.split(_c("Transaction_Date"), "/", -1)
        text = F.concat(parts[2], F.lit("-"), _zfill2(parts[1]), F.lit("-"), _zfill2(parts[0]),
                        F.lit("T"), _c("Transaction_Time"))
        add(F.coalesce(F.size(parts) == 3, F.lit(False)), parse_instant(text))
    if "Date&Time" in cols:
        add(_c("Date&Time").isNotNull(), parse_instant(_c("Date&Time")))
    if rule is None:
        return F.lit(None).cast("timestamp")
    return rule.otherwise(F.lit(None).cast("timestamp"))


def _text_field(field: str, cols: set[str]) -> Column:
    name = _first_alias(field, cols)
    return F.lit("") if name is None else F.coalesce(_c(name).cast("string"), F.lit(""))


def _layout_values(cols: set[str], et_is_ts: bool) -> dict[str, Column]:
    user = _first_alias("User", cols)
    amount = _first_alias("Amount", cols)
    return {
        "event_time": event_time_rule(cols, et_is_ts),
        "User": F.lit(0.0) if user is None else report_user(_c(user)),
        "Amount": F.lit(0.0) if amount is None else report_amount(_c(amount)),
        "Merchant Name": _text_field("Merchant Name", cols),
        "Merchant City": _text_field("Merchant City", cols),
        "Errors?": _text_field("Errors?", cols),
        "Is Fraud?": _text_field("Is Fraud?", cols),
    }


def event_time_by_layout(layout_col: str) -> Column:
    """The resolved event time of rows that hold all layouts' columns as text, by each row's layout."""
    times = [F.when(F.col(layout_col) == name, event_time_rule(set(fields))) for name, fields in LAYOUTS.items()]
    return F.coalesce(*times)


def _resolved(df: DataFrame, layout_col: str | None, time_col: str | None) -> DataFrame:
    """Resolve aliases and event time, per row layout when mixed."""
    et_is_ts = "event_time" in df.columns and isinstance(df.schema["event_time"].dataType, T.TimestampType)
    if layout_col is None:
        values = _layout_values(set(df.columns), et_is_ts)
    else:
        per_layout = {name: _layout_values(set(fields), et_is_ts) for name, fields in LAYOUTS.items()}
        values = {}
        for field in per_layout["curated"]:
            expr = None
            for name, vals in per_layout.items():
                cond = F.col(layout_col) == name
                expr = F.when(cond, vals[field]) if expr is None else expr.when(cond, vals[field])
            values[field] = expr
    if time_col:
        values["event_time"] = _c(time_col)
    return df.select("*", *[v.alias(f"_r_{k}") for k, v in values.items()])


def report_rows(df: DataFrame, full: bool = True, layout_col: str | None = None,
                keep: list[str] | None = None, time_col: str | None = None) -> DataFrame:
    """Shape rows into report rows (9 basic or 16 full fields).

    ``df`` is one stored layout (curated, raw or legacy column names), or a
    union of layouts tagged by ``layout_col``.  The output also carries the
    resolved ``event_time`` (an instant, null when unresolved) for marks and
    ordering, plus the columns named in ``keep``.  Where ``time_col`` holds the
    resolved time already, as in a snapshot, it isn't parsed again.
    """
    r = _resolved(df, layout_col, time_col)
    et = F.col("_r_event_time")
    has = et.isNotNull()
    txn_date, hour = date_and_hour(et)
    out = {
        "User": F.col("_r_User"),
        "Date&Time": F.coalesce(iso_offset(et), F.lit("")),
        "Amount": F.col("_r_Amount"),
        "Merchant Name": F.col("`_r_Merchant Name`"),
        "Merchant City": F.col("`_r_Merchant City`"),
        "Errors?": F.col("`_r_Errors?`"),
        "Is Fraud?": F.col("`_r_Is Fraud?`"),
        "TxnDate": F.when(has, txn_date).otherwise(F.lit("")),
        "Hour": F.when(has, hour).otherwise(F.lit(0)),
    }
    if full:
        num, name, weekend = weekday_features(et)
        out.update({
            "TimeBucket60Min": F.when(has, iso_z(bucket_minutes(et, 60))).otherwise(F.lit("")),
            "TimeBucket2H": F.when(has, iso_z(bucket_two_hours(et))).otherwise(F.lit("")),
            "DayOfWeekNum": F.when(has, num).otherwise(F.lit(0)),
            "DayOfWeekName": F.when(has, name).otherwise(F.lit("")),
            "IsWeekend": F.when(has, weekend).otherwise(F.lit(0)),
            "HasErrorFlag": error_flag(F.col("`_r_Errors?`")),
            "IsFraudFlag": fraud_flag(F.col("`_r_Is Fraud?`")),
        })
    fields = REPORT_FULL_FIELDS if full else REPORT_BASIC_FIELDS
    extra = [F.col(f"`{c}`") for c in (keep or [])]
    return (r.filter(F.col("_r_User").isNotNull())
            .select(*[out[f].alias(f) for f in fields], et.alias("event_time"), *extra))
