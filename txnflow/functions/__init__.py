"""Scalar column expressions: amounts, times, calendar features and flags.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation and work on batch and streaming DataFrames alike.
"""

from txnflow.functions.flags import error_flag, fraud_flag, strip_lower
from txnflow.functions.numbers import (
    amount_cleaned,
    convert_amount,
    parse_decimal,
    report_amount,
    report_user,
    round_half_even,
)
from txnflow.functions.times import (
    bucket_minutes,
    bucket_two_hours,
    build_event_time,
    date_and_hour,
    display_date,
    display_time,
    hour_from_text,
    iso_offset,
    iso_z,
    parse_instant,
    weekday_features,
    weekday_label,
)

__all__ = [
    "amount_cleaned", "bucket_minutes", "bucket_two_hours", "build_event_time",
    "convert_amount", "date_and_hour", "display_date", "display_time",
    "error_flag", "fraud_flag", "hour_from_text", "iso_offset", "iso_z",
    "parse_decimal", "parse_instant", "report_amount", "report_user",
    "round_half_even", "strip_lower", "weekday_features", "weekday_label",
]
