"""USD/VND rates: extract from fetched payloads, keep a store, resolve per day.

A day's rate is chosen by priority: a valid stored rate, the first usable
rate of the day's API payloads, the first usable rate of its web pages, and
finally a configurable default.  The result is one small row per day that
transactions join by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.numbers import parse_decimal, strip_ws
from txnflow.layouts import DEFAULT_USD_VND_RATE
from txnflow.session import kept_table

# A web page cell only counts as the USD selling rate above this value.
WEB_RATE_MIN = 20000

RATE_SOURCES = ["stored", "api", "web", "default"]

_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"
_FINAL_DECIMALS = r"^(.*)[.,]([0-9]{1,2})$"


def api_usd_rate(status: Column, body: Column) -> Column:
    """USD selling rate of one API payload, or null.

    Walks ``Data`` in order.  A USD item (exact code) whose ``sell`` is
    missing counts as 0; a number, or text reading as a number, is taken when
    above 0, otherwise the walk goes on.  A USD item with a null or
    unreadable ``sell`` voids the payload.
    """
    items = F.from_json(body, "struct<Data: array<string>>")["Data"]
    usd = F.filter(items, lambda x: F.get_json_object(x, "$.currencyCode") == F.lit("USD"))

    def item_outcome(x: Column) -> Column:
        has_sell = F.coalesce(F.array_contains(F.json_object_keys(x), "sell"), F.lit(False))
        sell_text = F.get_json_object(x, "$.sell")
        value = F.when(~has_sell, F.lit(0.0)).otherwise(parse_decimal(sell_text))
        return F.struct(value.isNull().alias("void"), value.alias("value"))

    decisive = F.filter(F.transform(usd, item_outcome), lambda v: v["void"] | (v["value"] > 0))
    first = F.try_element_at(decisive, F.lit(1))
    return F.when((status == 200) & ~first["void"], first["value"])


def _cell_text(cell: Column) -> Column:
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    text = F.regexp_replace(F.regexp_replace(text, "&nbsp;", " "), "&amp;", "&")
    return strip_ws(text)


def _cell_rate(cell: Column) -> Column:
    """A cell's number with a final 1-2 digit group as decimals, if > 20000."""
    decimals = cell.rlike(_FINAL_DECIMALS)
    whole = F.regexp_replace(F.regexp_extract(cell, _FINAL_DECIMALS, 1), "[.,]", "")
    number = F.when(decimals, F.concat(whole, F.lit("."), F.regexp_extract(cell, _FINAL_DECIMALS, 2))) \
        .otherwise(F.regexp_replace(cell, "[.,]", ""))
    value = F.when(number.rlike(r"^[0-9]+(\.[0-9]+)?$"), number.try_cast("double"))
    return F.when(value > WEB_RATE_MIN, value)


def web_usd_rate(status: Column, body: Column) -> Column:
    """USD selling rate of one rate web page, or null.

    Scans ``tr`` rows of ``tbody`` elements in document order; a row with a
    cell containing ``USD`` gives its rightmost cell that reads as a number
    above 20000 (a final separator with one or two digits is the decimal
    point).  Rows without one are skipped.
    """
    tbodies = F.regexp_extract_all(body, F.lit(_TBODY), 1)
    rows = F.flatten(F.transform(tbodies, lambda tb: F.regexp_extract_all(tb, F.lit(_TR), 1)))
    cells = F.transform(rows, lambda tr: F.transform(F.regexp_extract_all(tr, F.lit(_TD), 1), _cell_text))
    usd_rows = F.filter(cells, lambda cs: F.exists(cs, lambda c: F.instr(c, "USD") > 0))
    row_rates = F.transform(
        usd_rows, lambda cs: F.try_element_at(F.filter(F.transform(F.reverse(cs), _cell_rate),
                                                       lambda v: v.isNotNull()), F.lit(1)))
    first = F.try_element_at(F.filter(row_rates, lambda v: v.isNotNull()), F.lit(1))
    return F.when((status == 200) & body.isNotNull(), first)


def rates_from_api(responses: DataFrame) -> DataFrame:
    """One row per API response: fetched_at and its USD rate (or null)."""
    return responses.filter(F.col("source") == "api").select(
        "fetched_at", api_usd_rate(F.col("status"), F.col("body")).alias("usd_rate"))


def rates_from_web(responses: DataFrame) -> DataFrame:
    """One row per web response: fetched_at and its USD rate (or null)."""
    return responses.filter(F.col("source") == "web").select(
        "fetched_at", web_usd_rate(F.col("status"), F.col("body")).alias("usd_rate"))


def store_dates(store: DataFrame) -> Column:
    """A stored row's ``dd/mm/yyyy`` date text as a date; unreadable null."""
    return F.try_to_timestamp(F.col("date"), F.lit("dd/MM/yyyy")).cast("date")


def stored_rate_per_day(store: DataFrame) -> DataFrame:
    """One row per stored date: the latest write's rate when above 0, else null.

    The latest ``written_at`` decides even when its value is 0 or null; on
    equal times the larger rate wins.
    """
    latest = (store.withColumn("rate_date", store_dates(store))
              .filter(F.col("rate_date").isNotNull())
              .groupBy("rate_date")
              .agg(F.max(F.struct("written_at", "usd_sell")).alias("_w")))
    value = F.col("_w.usd_sell")
    return latest.select("rate_date", F.when(value > 0, value).alias("usd_sell"))


def first_rate_per_day(rates: DataFrame) -> DataFrame:
    """Per UTC fetch date, the first usable rate (equal times: larger first)."""
    return (rates.filter(F.col("usd_rate").isNotNull())
            .groupBy(F.to_date("fetched_at").alias("rate_date"))
            .agg(F.min(F.struct("fetched_at", (-F.col("usd_rate")).alias("neg"))).alias("_f"))
            .select("rate_date", (-F.col("_f.neg")).alias("usd_rate"),
                    F.col("_f.fetched_at").alias("fetched_at")))


def rate_days(store: DataFrame, responses: DataFrame,
              span: tuple[str, str] | None = None) -> DataFrame:
    """Days to resolve: every day of ``span``, stored dates and fetch dates."""
    days = [store.select(store_dates(store).alias("rate_date")),
            responses.select(F.to_date("fetched_at").alias("rate_date"))]
    if span is not None:
        start, end = (dt.date.fromisoformat(s) for s in span)
        days.append(store.sparkSession.range(1).select(F.explode(
            F.sequence(F.lit(start), F.lit(end))).alias("rate_date")))
    out = days[0]
    for d in days[1:]:
        out = out.unionByName(d)
    return out.filter(F.col("rate_date").isNotNull()).distinct()


def resolve_daily_rates(store: DataFrame, responses: DataFrame,
                        span: tuple[str, str] | None = None,
                        default_rate: float = DEFAULT_USD_VND_RATE) -> DataFrame:
    """One rate per day: stored, then API, then web, then ``default_rate``.

    Returns rate_date, usd_vnd and rate_source (which level was used).
    """
    stored = stored_rate_per_day(store).filter(F.col("usd_sell").isNotNull()) \
        .select("rate_date", F.col("usd_sell").alias("_stored"))
    api = first_rate_per_day(rates_from_api(responses)).select("rate_date", F.col("usd_rate").alias("_api"))
    web = first_rate_per_day(rates_from_web(responses)).select("rate_date", F.col("usd_rate").alias("_web"))
    days = rate_days(store, responses, span)
    joined = days.join(stored, "rate_date", "left").join(api, "rate_date", "left").join(web, "rate_date", "left")
    source = (F.when(F.col("_stored").isNotNull(), F.lit("stored"))
              .when(F.col("_api").isNotNull(), F.lit("api"))
              .when(F.col("_web").isNotNull(), F.lit("web"))
              .otherwise(F.lit("default")))
    rate = F.coalesce("_stored", "_api", "_web", F.lit(float(default_rate)))
    return joined.select("rate_date", rate.alias("usd_vnd"), source.alias("rate_source"))


def fetched_rates_to_store(store: DataFrame, responses: DataFrame) -> DataFrame:
    """New store rows for fetch days without any stored row.

    The day's API rate is used, else its web rate; the default rate is never
    stored.  ``written_at`` is the fetch time of the response that gave it.
    """
    api = first_rate_per_day(rates_from_api(responses))
    web = first_rate_per_day(rates_from_web(responses))
    chosen = (api.select("rate_date", F.struct("usd_rate", "fetched_at").alias("_api"))
              .join(web.select("rate_date", F.struct("usd_rate", "fetched_at").alias("_web")),
                    "rate_date", "full")
              .select("rate_date", F.coalesce("_api", "_web").alias("_r")))
    known = store.select(store_dates(store).alias("rate_date")).filter(F.col("rate_date").isNotNull())
    new = chosen.join(known, "rate_date", "left_anti")
    return new.select(F.date_format("rate_date", "dd/MM/yyyy").alias("date"),
                      F.col("_r.usd_rate").alias("usd_sell"),
                      F.col("_r.fetched_at").alias("written_at"))


def extend_store(store: DataFrame, responses: DataFrame) -> DataFrame:
    """The rate store with each new day's first fetched rate appended."""
    cols = ["date", "usd_sell", "written_at"]
    return store.select(*cols).unionByName(fetched_rates_to_store(store, responses))


def attach_rate(df: DataFrame, rates: DataFrame, date_col: Column,
                default_rate: float = DEFAULT_USD_VND_RATE, stored: bool = False) -> DataFrame:
    """Give each row the rate of ``date_col``'s day; unknown days get the default.

    The per-day rate table is stored once, unless it is ``stored`` already, so Spark
    knows that it is small and does not shuffle the large side for the lookup.
    """
    table = rates.select(F.col("rate_date").alias("_rate_date"), F.col("usd_vnd").alias("_usd_vnd"),
                         F.col("rate_source").alias("_rate_source"))
    lookup = table if stored else kept_table(table, "daily-rates")
    out = df.withColumn("rate_date", date_col)
    out = out.join(lookup, out["rate_date"] == lookup["_rate_date"], "left")
    return (out.withColumn("usd_vnd", F.coalesce("_usd_vnd", F.lit(float(default_rate))))
            .withColumn("rate_source", F.coalesce("_rate_source", F.lit("default")))
            .drop("_rate_date", "_usd_vnd", "_rate_source"))


def rate_periods(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Which rate of a day was known from when until when.

    One row per day and moment at which its stored, API or web rate changed:
    rate_date, known_from, known_until (null: still valid), usd_vnd and
    rate_source, both null where nothing usable was known.
    """
    writes = (store.select(store_dates(store).alias("rate_date"), F.col("written_at").alias("at"), "usd_sell")
              .where("rate_date is not null and at is not null")
              .groupBy("rate_date", "at").agg(F.max("usd_sell").alias("v"))
              .select("rate_date", "at", F.struct(F.when(F.col("v") > 0, F.col("v")).alias("v")).alias("stored")))
    api = first_rate_per_day(rates_from_api(responses)).select("rate_date", F.col("fetched_at").alias("at"), F.col("usd_rate").alias("api"))
    web = first_rate_per_day(rates_from_web(responses)).select("rate_date", F.col("fetched_at").alias("at"), F.col("usd_rate").alias("web"))
    changes = (writes.unionByName(api, allowMissingColumns=True).unionByName(web, allowMissingColumns=True)
               .groupBy("rate_date", "at").agg(*[F.max(c).alias(c) for c in ("stored", "api", "web")]))
    day = Window.partitionBy("rate_date").orderBy("at")
    known = changes.select("rate_date", F.col("at").alias("known_from"), F.lead("at").over(day).alias("known_until"),
                           *[F.last(c, ignorenulls=True).over(day).alias(c) for c in ("stored", "api", "web")])
    source = (F.when(F.col("stored.v").isNotNull(), "stored").when(F.col("api").isNotNull(), "api")
              .when(F.col("web").isNotNull(), "web"))
    return known.select("rate_date", "known_from", "known_until", F.coalesce("stored.v", "api", "web").alias("usd_vnd"),
                        source.alias("rate_source"))


def attach_known_rate(df: DataFrame, periods: DataFrame, time_col: str = "timestamp",
                      default_rate: float = DEFAULT_USD_VND_RATE, stored: bool = False) -> DataFrame:
    """Give each row the rate of its UTC day that was known at its time, else the default.

    A rate found during the day serves that day's later rows and changes no
    earlier one, so the result does not depend on when rows are processed.
    """
    lookup = periods if stored else kept_table(periods, "rate-periods")
    at = df[time_col]
    found = ((F.to_date(at) == lookup["rate_date"]) & (at >= lookup["known_from"])
             & (lookup["known_until"].isNull() | (at < lookup["known_until"])))
    return (df.join(lookup, found, "left").drop("rate_date", "known_from", "known_until")
            .withColumn("usd_vnd", F.coalesce("usd_vnd", F.lit(float(default_rate))))
            .withColumn("rate_source", F.coalesce("rate_source", F.lit("default"))))
