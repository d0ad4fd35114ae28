"""Download requests: resolve windows, validate, select symbols and intersect with listings.

Requests are checked before anything is fetched, and an unknown symbol voids the
whole request instead of failing a run halfway through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..constants import CONTRACT_QUOTES, DATA_TYPES, FREQS, MARKETS, SPOT_QUOTES
from ..functions import history_end, history_start, request_time


def to_utc(requests: DataFrame) -> DataFrame:
    """start_utc and end_utc: request bounds read as UTC instants, no defaults applied."""
    return requests.withColumn("start_utc", request_time(F.col("start_date"))).withColumn(
        "end_utc", request_time(F.col("end_date"))
    )


def with_windows(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add window_start, window_end and window_ok: each request's window with defaults and the as_of cap.

    A missing start is the history start (an explicit earlier start is kept); a
    missing end is as_of minus 24 hours and a later end is lowered to it. The
    window is not ok when a given text does not parse or start > end.
    """
    df = to_utc(requests)
    start_bad = F.col("start_date").isNotNull() & F.col("start_utc").isNull()
    end_bad = F.col("end_date").isNotNull() & F.col("end_utc").isNull()
    cap = history_end(as_of)
    window_start = F.when(F.col("start_date").isNull(), history_start()).otherwise(F.col("start_utc"))
    window_end = F.when(F.col("end_date").isNull(), cap).when(F.col("end_utc").isNotNull(),
                                                               F.least(F.col("end_utc"), cap))
    valid = ~start_bad & ~end_bad & F.coalesce(window_start <= window_end, F.lit(False))
    return df.withColumns({"window_start": window_start, "window_end": window_end, "window_ok": valid}).drop(
        "start_utc", "end_utc")


def request_windows(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(request_id, window_start, window_end, valid), see :func:`with_windows`."""
    return with_windows(requests, as_of).select("request_id", "window_start", "window_end",
                                                F.col("window_ok").alias("valid"))


def asset_ok() -> Column:
    return F.col("asset_type").isin(*MARKETS)


def quote_ok() -> Column:
    q = F.col("quote_currency")
    return q.isNull() | ((F.col("asset_type") == "spot") & q.isin(*SPOT_QUOTES)) | (
        (F.col("asset_type") == "contract") & q.isin(*CONTRACT_QUOTES)
    )


_REQUEST_COLUMNS = ["request_id", "asset_type", "data_type", "freq", "quote_currency", "start_date", "end_date"]


def requested_symbols(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per request and symbol it selects or names, with the symbol's listing window.

    ``instruments`` is :func:`instruments_by_quote`. A null or empty list selects
    every instrument of the market and quote; otherwise each listed id counts once
    and must equal an instrument id exactly. Columns: those of the request but its
    list, symbol, category, listed_from, listed_to, known, and all_known: whether
    every id the request lists is known.
    """
    scope = requests.filter(asset_ok() & quote_ok())
    catalog = instruments.select(
        F.col("asset_type").alias("_market"), "filter_quote", "id", "category", F.col("start_date").alias("listed_from"),
        F.col("end_date").alias("listed_to"))
    in_catalog = (F.col("asset_type") == F.col("_market")) & F.col("quote_currency").eqNullSafe(F.col("filter_quote"))
    cols = [*_REQUEST_COLUMNS, "symbol", "category", "listed_from", "listed_to", "known"]
    everything = scope.filter(F.col("symbols").isNull() | (F.size("symbols") == 0)).join(catalog, in_catalog).withColumns(
        {"symbol": F.col("id"), "known": F.lit(True)}).select(*cols, F.lit(True).alias("all_known"))
    listed = scope.select(*_REQUEST_COLUMNS, F.explode(F.array_distinct("symbols")).alias("symbol"))
    named = listed.join(catalog, in_catalog & (F.col("symbol") == F.col("id")), "left").withColumn(
        "known", F.col("id").isNotNull())
    return everything.unionByName(
        named.select(*cols, F.min("known").over(Window.partitionBy("request_id")).alias("all_known")))


def symbol_select(symbols: DataFrame) -> DataFrame:
    """The instruments each request selects, given :func:`requested_symbols`."""
    return symbols.filter("known").select("request_id", "asset_type", "symbol")


def unknown_symbols(symbols: DataFrame) -> DataFrame:
    """Listed ids absent from the request's filtered catalog, given :func:`requested_symbols`."""
    return symbols.filter("NOT known").select("request_id", "asset_type", "symbol")


def _first_reason(unknown: Column) -> Column:
    """First reason a request with its window cannot run, in check order; null when none applies."""
    freq_ok = (F.col("data_type") != "klines") | F.coalesce(F.col("freq").isin(*FREQS), F.lit(False))
    return (
        F.when(~F.coalesce(asset_ok(), F.lit(False)), F.lit("bad_asset_type"))
        .when(~F.coalesce(F.col("data_type").isin(*DATA_TYPES), F.lit(False)), F.lit("bad_data_type"))
        .when(~freq_ok, F.lit("bad_freq"))
        .when(~quote_ok(), F.lit("bad_quote"))
        .when(~F.col("window_ok"), F.lit("bad_window"))
        .when(unknown, F.lit("unknown_symbol"))
    )


def request_checks(requests: DataFrame, symbols: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(request_id, valid, reason) of every request, given :func:`requested_symbols`."""
    unknown = unknown_symbols(symbols).select("request_id").distinct().withColumn("_unknown", F.lit(True))
    df = with_windows(requests, as_of).join(unknown, "request_id", "left")
    reason = _first_reason(F.col("_unknown").isNotNull())
    return df.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def effective_windows(symbols: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Request window intersected with each selected symbol's clamped listing.

    Takes :func:`requested_symbols`. Only requests that pass every check; empty
    intersections are dropped. Columns: request_id, asset_type, data_type, freq,
    symbol, category, window_start, window_end.
    """
    df = with_windows(symbols, as_of).filter(_first_reason(~F.col("all_known")).isNull())
    return df.select(
        "request_id", "asset_type", "data_type", "freq", "symbol", "category",
        F.greatest("window_start", "listed_from").alias("window_start"),
        F.least("window_end", "listed_to").alias("window_end"),
    ).filter(F.col("window_start") <= F.col("window_end"))
