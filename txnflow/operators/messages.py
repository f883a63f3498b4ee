"""Transaction messages: encode, decode, validate and explain rejections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.layouts import RAW_FIELDS

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# Reasons a decoded message is dropped by the stream filter, in test order.
REJECTION_REASONS = ["undecodable", "fraud", "error", "no_date_part"]


def require_fields(df: DataFrame, fields: list[str]) -> None:
    """Fail before any work when a required column is missing."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def encode_messages(raw: DataFrame) -> DataFrame:
    """Raw rows to keyed messages: key is the card text, value a JSON object.

    The object holds exactly the 15 raw fields as strings; empty cells stay
    ``""`` and nulls are written as JSON null rather than omitted.
    """
    require_fields(raw, RAW_FIELDS)
    value = F.to_json(F.struct(*[F.col(f"`{f}`") for f in RAW_FIELDS]),
                      {"ignoreNullFields": "false"})
    return raw.select(F.col("Card").alias("message_key"), value.alias("message_value"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode message values into the 15 raw fields.

    Bytes are read as UTF-8 text and parsed as a JSON object; keys are
    case-sensitive, numbers become their text and malformed JSON gives a row
    of nulls.  Columns named in ``keep`` (default: all message metadata) are
    carried along.
    """
    meta = [c for c in messages.columns if c != "value"] if keep is None else keep
    parsed = messages.select(
        *[F.col(c) for c in meta],
        F.from_json(F.col("value").cast("string"), RAW_SCHEMA).alias("_data"))
    # Expanding the parsed struct through a generator parses each message
    # once: filters on the fields cannot be pushed below it and re-inlined as
    # one JSON parse per field reference.
    return parsed.select(*[F.col(c) for c in meta], F.inline(F.array("_data")))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def is_valid(df: DataFrame | None = None) -> Column:
    """The stream's keep condition: not fraud, no error, all date parts given.

    ``Is Fraud?`` must be exactly ``No``; ``Errors?`` null or empty; and
    Year, Month, Day and Time non-null and non-empty.  No trimming or case
    folding is applied.
    """
    return ((F.col("`Is Fraud?`") == "No")
            & (F.col("`Errors?`").isNull() | (F.col("`Errors?`") == ""))
            & _non_empty(F.col("Year")) & _non_empty(F.col("Month"))
            & _non_empty(F.col("Day")) & _non_empty(F.col("Time")))


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages the stream keeps."""
    return decoded.filter(F.coalesce(is_valid(), F.lit(False)))


def rejection_reason(df: DataFrame | None = None) -> Column:
    """The first reason a decoded message is dropped; null when it is kept."""
    undecodable = F.lit(True)
    for f in RAW_FIELDS:
        undecodable = undecodable & F.col(f"`{f}`").isNull()
    fraud = F.coalesce(F.col("`Is Fraud?`") != "No", F.lit(True))
    error = F.col("`Errors?`").isNotNull() & (F.col("`Errors?`") != "")
    no_date = ~(_non_empty(F.col("Year")) & _non_empty(F.col("Month"))
                & _non_empty(F.col("Day")) & _non_empty(F.col("Time")))
    return (F.when(undecodable, F.lit("undecodable"))
            .when(fraud, F.lit("fraud"))
            .when(error, F.lit("error"))
            .when(no_date, F.lit("no_date_part")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that the stream drops, with the first reason for it and their bytes as they came."""
    decoded = decode_messages(messages, keep=["partition", "offset", "timestamp", "key", "value"])
    return (decoded.select("partition", "offset", "timestamp", rejection_reason().alias("reason"), "key", "value")
            .where("reason is not null"))
