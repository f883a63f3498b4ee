"""Error and fraud flags of the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.numbers import strip_ws

# Normalised error texts that mean "no error".
NO_ERROR_TEXTS = ["", "no", "none", "false"]

# Normalised fraud texts that mean "fraud".
FRAUD_TEXTS = ["yes", "true", "1"]


def strip_lower(text: Column) -> Column:
    """Outer white space of any kind removed and lower-cased; null as ``""``."""
    return F.lower(strip_ws(F.coalesce(text.cast("string"), F.lit(""))))


def error_flag(errors: Column) -> Column:
    """1 unless the normalised error text is empty, no, none or false."""
    return F.when(strip_lower(errors).isin(NO_ERROR_TEXTS), F.lit(0)).otherwise(F.lit(1))


def fraud_flag(is_fraud: Column) -> Column:
    """1 when the normalised fraud text is yes, true or 1."""
    return F.when(strip_lower(is_fraud).isin(FRAUD_TEXTS), F.lit(1)).otherwise(F.lit(0))
