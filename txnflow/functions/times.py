"""Event times, display texts, ISO formats, time buckets and weekday features.

Expressions that turn instants into text or calendar fields assume the
session time zone is UTC (see ``txnflow.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.numbers import strip_ws

# Weekday labels of the curated data, Sunday first (Spark's dayofweek order).
WEEKDAY_LABELS_VI = ["Chủ Nhật", "Thứ 2", "Thứ 3", "Thứ 4", "Thứ 5", "Thứ 6", "Thứ 7"]

# Strict layout of the curated event time text.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# ISO date-time text accepted when resolving a report row's event time.
ISO_INSTANT_TEXT = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{2}"
                    r"(:[0-9]{2}(\.[0-9]+)?)?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$")


def build_event_time(year: Column, month: Column, day: Column, time: Column,
                     source_tz: str = "UTC") -> Column:
    """Event time from raw date and time parts, as the stream builds it.

    Month and day are padded (or cut) to two characters, ``:00`` is appended
    to the time and the text is read strictly as ``yyyy-MM-dd HH:mm:ss`` wall
    time in ``source_tz``.  Anything unreadable gives null.
    """
    text = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"),
                    F.lpad(day, 2, "0"), F.lit(" "), time, F.lit(":00"))
    wall = F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))
    if source_tz.upper() == "UTC":
        return wall
    return F.to_utc_timestamp(wall, source_tz)


def hour_from_text(time: Column) -> Column:
    """First two characters of the time text as an integer, unchecked."""
    return _try_cast(F.substring(time, 1, 2), "int")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def weekday_label(ts: Column) -> Column:
    """Vietnamese weekday label of a timestamp; null stays null."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS_VI])
    return F.try_element_at(labels, F.dayofweek(ts))


def display_date(year: Column, month: Column, day: Column) -> Column:
    """``dd/mm/yyyy`` text with no calendar check; ``""`` for unusable parts.

    Day and month must read as integers; the year is copied as given.
    """
    int_text = r"^\s*[+-]?[0-9]+\s*$"
    d = _try_cast(F.trim(day), "bigint")
    m = _try_cast(F.trim(month), "bigint")
    ok = day.rlike(int_text) & month.rlike(int_text) & d.isNotNull() & m.isNotNull()
    return F.when(ok, F.format_string("%02d/%02d/%s", d, m, F.coalesce(year, F.lit("None")))) \
        .otherwise(F.lit(""))


def display_time(time: Column) -> Column:
    """``HH:mm`` gains ``:00``; other text passes through; null gives ``""``."""
    return (F.when(time.isNull(), F.lit(""))
            .when(F.size(F.split(time, ":", -1)) == 2, F.concat(time, F.lit(":00")))
            .otherwise(time))


def parse_instant(text: Column) -> Column:
    """ISO 8601 date-time text to an instant; no zone means UTC; junk null.

    A date followed by a bare ``T`` (an empty time) reads as midnight.
    """
    t = F.regexp_replace(strip_ws(text.cast("string")), "T$", "")
    return F.when(t.rlike(ISO_INSTANT_TEXT), _try_cast(t, "timestamp"))


def iso_offset(ts: Column) -> Column:
    """``2024-01-07T07:59:00+00:00``, with microseconds only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
    micro = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(ts.isNull(), F.lit(None)) \
        .when(F.unix_micros(ts) % 1000000 == 0, whole).otherwise(micro)


def iso_z(ts: Column) -> Column:
    """``2024-01-07T07:00:00Z`` for a whole-second instant."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def bucket_minutes(ts: Column, minutes: int) -> Column:
    """Floor to ``minutes`` within the hour: the hour start plus whole buckets.

    Buckets restart every hour, so 25 gives minutes 00, 25 and 50.
    """
    hour_start = F.unix_seconds(F.date_trunc("hour", ts))
    offset = F.floor(F.minute(ts) / F.lit(minutes)) * F.lit(minutes * 60)
    return F.timestamp_seconds(hour_start + offset)


def bucket_two_hours(ts: Column) -> Column:
    """Floor to an even hour of the day."""
    day_start = F.unix_seconds(F.date_trunc("day", ts))
    offset = F.floor(F.hour(ts) / F.lit(2)) * F.lit(7200)
    return F.timestamp_seconds(day_start + offset)


def weekday_features(ts: Column) -> tuple[Column, Column, Column]:
    """(day number Monday 0 .. Sunday 6, full English name, weekend 0/1)."""
    num = F.weekday(ts)
    name = F.date_format(ts, "EEEE")
    weekend = F.when(num >= 5, F.lit(1)).otherwise(F.lit(0))
    return num, name, weekend


def date_and_hour(ts: Column) -> tuple[Column, Column]:
    """(``yyyy-MM-dd`` date text, hour of day) in UTC."""
    return F.date_format(ts, "yyyy-MM-dd"), F.hour(ts)
