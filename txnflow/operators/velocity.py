"""How active a card was shortly before each of its transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def card_velocity(txns: DataFrame) -> DataFrame:
    """Add the activity of the same ``User`` and ``Card`` before each ``event_time``.

    Adds ``n_prev_1h``, ``n_prev_24h``, ``usd_prev_24h`` (of ``usd`` values above
    0) and ``minutes_since_prev`` (null without a transaction in the last 24
    hours).  Equal times are not earlier; exactly 1 or 24 hours earlier counts.
    User, card and time must not be null.

    A day's transactions need those of the day before only, so every row is also
    given to the next day and no window holds more than two days of one card.
    Differences of running totals keep the work linear in the rows of a window;
    amounts are summed as decimals, which makes these differences exact.
    """
    day = F.unix_date(F.to_date("event_time"))
    rows = (txns.withColumn("_at", F.unix_micros("event_time"))
            .withColumn("_usd", F.when(F.col("usd") > 0, F.col("usd").try_cast("decimal(30,8)")))
            .withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_day", day + F.col("_copy")))
    card = Window.partitionBy("User", "Card", "_day").orderBy("_at")

    def until(age: int) -> Window:
        """The card's rows at least ``age`` microseconds older."""
        return card.rangeBetween(Window.unboundedPreceding, -age)

    def total(value: Column, age: int) -> Column:
        return F.coalesce(F.sum(value).over(until(1)), F.lit(0)) - F.coalesce(F.sum(value).over(until(age + 1)), F.lit(0))

    one, previous = F.lit(1).cast("long"), F.max("_at").over(until(1))
    return (rows.withColumn("n_prev_1h", total(one, _HOUR))
            .withColumn("n_prev_24h", total(one, _DAY))
            .withColumn("usd_prev_24h", total(F.col("_usd"), _DAY).cast("double"))
            .withColumn("minutes_since_prev", F.when(F.col("_at") - previous <= _DAY, (F.col("_at") - previous) / F.lit(6e7)))
            .where("_copy = 0").drop("_at", "_usd", "_copy", "_day"))
