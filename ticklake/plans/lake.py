"""Load state from the lake listing, and the plans that skip what is already stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lit_ts
from .units import monthly_units, whole_days, work_manifest

UNIT_KEY = ["asset_type", "data_type", "symbol", "freq", "period_start"]


def ledger_from_inventory(inv: DataFrame) -> DataFrame:
    """One ledger row per stored unit: ok if some file has bytes, else failed.

    fetched_at is the latest modification among the files that decided the status,
    so a truncated write never counts as done.
    """
    nonempty = F.col("length") > 0
    agg = inv.groupBy(*UNIT_KEY).agg(
        F.max(nonempty.cast("int")).alias("_ok"),
        F.max(F.when(nonempty, F.col("modified_at"))).alias("_ok_at"),
        F.max("modified_at").alias("_any_at"),
        F.count(F.lit(1)).alias("n_files"),
    )
    ok = F.col("_ok") == 1
    return agg.select(
        *UNIT_KEY,
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.col("_ok_at")).otherwise(F.col("_any_at")).alias("fetched_at"),
        "n_files",
    )


def stored_trade_days(inv: DataFrame) -> DataFrame:
    """(asset_type, symbol, date) held as a non-empty trades file, either name form."""
    return inv.filter((F.col("data_type") == "trades") & (F.col("length") > 0)).select(
        "asset_type", "symbol", F.col("period_start").alias("date")
    ).distinct()


def stored_kline_months(inv: DataFrame) -> DataFrame:
    """Latest modification of each non-empty stored kline month."""
    return inv.filter((F.col("data_type") == "klines") & (F.col("length") > 0)).groupBy(
        "asset_type", "freq", "symbol", F.col("period_start").alias("month")
    ).agg(F.max("modified_at").alias("modified_at"))


def stale_kline_months(inv: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored months written before their month ended and never rewritten after it."""
    next_start = F.add_months(F.col("month"), 1).cast("timestamp")
    return stored_kline_months(inv).filter(
        (next_start <= lit_ts(as_of)) & (F.col("modified_at") < next_start)
    ).select("asset_type", "freq", "symbol", "month", "modified_at")


def missing_trade_days(windows: DataFrame, inv: DataFrame) -> DataFrame:
    """Whole UTC days trades requests need that the lake lacks as non-empty files."""
    needed = whole_days(windows.filter(F.col("data_type") == "trades")).select(
        "asset_type", "symbol", F.col("period_start").alias("date")
    ).distinct()
    return needed.join(stored_trade_days(inv), ["asset_type", "symbol", "date"], "left_anti")


def _kline_action(month: Column, latest: Column, as_of: dt.datetime, refresh_partial: bool) -> Column:
    next_start = F.add_months(month, 1).cast("timestamp")
    ended = next_start <= lit_ts(as_of)
    skip = ended & (latest >= next_start) if refresh_partial else ended
    return F.when(latest.isNull(), F.lit("fetch")).when(skip, F.lit("skip")).otherwise(F.lit("refresh"))


def refresh_actions(units: DataFrame, inv: DataFrame, as_of: dt.datetime, refresh_partial: bool) -> DataFrame:
    """fetch, refresh or skip per kline month; a stored month is skipped only once ended.

    With ``refresh_partial`` a stored, ended month is refetched unless its file was
    written after the month ended.
    """
    stored = stored_kline_months(inv).withColumnRenamed("modified_at", "_latest")
    df = units.join(stored, ["asset_type", "freq", "symbol", "month"], "left")
    action = _kline_action(F.col("month"), F.col("_latest"), as_of, refresh_partial)
    return df.withColumn("stored", F.col("_latest").isNotNull()).withColumn("action", action).drop("_latest")


def kline_refresh_plan(windows: DataFrame, inv: DataFrame, as_of: dt.datetime,
                       refresh_partial: bool = False) -> DataFrame:
    units = monthly_units(windows.filter(F.col("data_type") == "klines")).select(
        "asset_type", "symbol", "freq", "month"
    ).distinct()
    return refresh_actions(units, inv, as_of, refresh_partial).select(
        "asset_type", "symbol", "freq", "month", "stored", "action"
    )


def download_plan(windows: DataFrame, inv: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Units still to fetch for valid requests, each once with its smallest request_id.

    Trades: whole days not stored non-empty. Klines: months to fetch or refresh
    (partial months refreshed). Funding: once per symbol, always.
    """
    units = work_manifest(windows).groupBy(*UNIT_KEY).agg(F.min("request_id").alias("request_id"))
    stored = inv.filter((F.col("length") > 0) & F.col("data_type").isin("trades", "klines")).groupBy(*UNIT_KEY).agg(
        F.max("modified_at").alias("_latest")).withColumnsRenamed({c: f"_{c}" for c in UNIT_KEY})
    same = F.lit(True)
    for c in UNIT_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    action = F.when(F.col("data_type") == "klines", _kline_action(F.col("period_start"), F.col("_latest"), as_of, True)) \
        .when(F.col("_latest").isNull(), F.lit("fetch")).otherwise(F.lit("skip"))
    return units.join(stored, same, "left").select(*UNIT_KEY, "request_id", action.alias("action")).filter(
        F.col("action") != "skip")


def trade_day_coverage(listings: DataFrame, archives: DataFrame, inv: DataFrame,
                       span_start: dt.date, span_end: dt.date) -> DataFrame:
    """Per market and symbol: listed days in the span that are landed, stored, or neither.

    ``listings`` holds (asset_type, id, start_date, end_date) of the unfiltered
    catalog; ``archives`` holds (market, symbol, date) of landed archives.
    """
    landed = archives.select(F.col("market").alias("asset_type"), "symbol", "date").filter(
        F.col("symbol").isNotNull() & F.col("date").isNotNull()).distinct()
    stored = stored_trade_days(inv)
    inv_symbols = inv.filter(F.col("data_type") == "trades").select("asset_type", "symbol")
    symbols = landed.select("asset_type", "symbol").unionByName(inv_symbols).distinct()
    lo = F.greatest(F.to_date("start_date"), F.lit(span_start))
    hi = F.least(F.to_date("end_date"), F.lit(span_end))
    expected = listings.select(
        "asset_type", F.col("id").alias("symbol"), lo.alias("_lo"), hi.alias("_hi")
    ).filter(F.col("_lo") <= F.col("_hi")).select(
        "asset_type", "symbol", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    days = (
        symbols.join(expected, ["asset_type", "symbol"])
        .join(landed.withColumn("_landed", F.lit(True)), ["asset_type", "symbol", "date"], "left")
        .join(stored.withColumn("_stored", F.lit(True)), ["asset_type", "symbol", "date"], "left")
    )
    counts = days.groupBy("asset_type", "symbol").agg(
        F.count(F.lit(1)).alias("days_expected"),
        F.count("_landed").alias("days_landed"),
        F.count("_stored").alias("days_stored"),
        F.count(F.when(F.col("_landed").isNull() & F.col("_stored").isNull(), F.lit(1))).alias("days_missing"),
    )
    out = symbols.join(counts, ["asset_type", "symbol"], "left")
    return out.select(
        F.col("asset_type").alias("market"), "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["days_expected", "days_landed", "days_stored", "days_missing"]],
    )
