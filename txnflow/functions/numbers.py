"""Numeric text parsing and USD to VND conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII, Unicode separators and the control
# characters that Python's str.strip() also removes.
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(text: Column) -> Column:
    """Remove outer white space of any kind."""
    return F.regexp_replace(text, rf"^{WS}+|{WS}+$", "")


def parse_decimal(text: Column, as_type: str = "double") -> Column:
    """Read text as a decimal number, outer white space allowed; else null.

    Stricter than Spark's cast, which also reads ``1d`` or ``Infinity``.
    """
    stripped = strip_ws(text)
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.cast(as_type))


def round_half_even(x: Column) -> Column:
    """Round a non-negative double to a whole number, ties to even.

    Works on the exact binary value, as Python's ``round`` does, so
    ``6362.5`` gives 6362 and a product just below ``.5`` rounds down.
    """
    frac = x % F.lit(1.0)
    base = x - frac
    up = base + F.lit(1.0)
    return (F.when(frac > 0.5, up)
            .when(frac < 0.5, base)
            .when(base % 2 == 0, base)
            .otherwise(up))


def convert_amount(amount_text: Column, rate: Column | float) -> Column:
    """USD amount text to whole VND, as the stream converts it.

    ``$`` and ``,`` are removed, the sign is dropped, the value is multiplied
    by ``rate`` in double arithmetic and rounded half to even.  Text that does
    not read as a number, and null, give 0.0.
    """
    rate_col = rate if isinstance(rate, Column) else F.lit(float(rate))
    usd = parse_decimal(F.translate(amount_text, "$,", ""))
    return F.coalesce(round_half_even(F.abs(usd) * rate_col.cast("double")), F.lit(0.0))


def amount_cleaned(amount_text: Column) -> Column:
    """USD amount text with ``$`` removed as a signed 4-byte float, else null.

    A thousands comma makes the value unreadable, so it gives null.
    """
    return parse_decimal(F.translate(amount_text, "$", ""), "float")


def report_amount(amount: Column) -> Column:
    """Report amount: ``$``, ``,`` and outer space removed, sign kept, junk 0.0.

    Numeric columns pass through; no currency conversion is applied.
    """
    return F.coalesce(parse_decimal(F.translate(amount.cast("string"), "$,", "")), F.lit(0.0))


def report_user(user: Column) -> Column:
    """Report user number: null or ``""`` give 0.0, other non-numbers null.

    A null result marks a row that the report drops.
    """
    text = user.cast("string")
    return F.when(text.isNull() | (text == ""), F.lit(0.0)).otherwise(parse_decimal(text))
