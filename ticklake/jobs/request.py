"""Load a market's data from nothing but symbols or a quote currency, dates and a frequency."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import requests as req
from ..plans.units import work_manifest
from ..session import prepare, settled
from .ingest import LakeLayout, load_requested

_REQUEST = ("request_id bigint, asset_type string, data_type string, symbols array<string>, start_date string, "
            "end_date string, freq string, quote_currency string")


def load(spark: SparkSession, instruments: DataFrame, landed: Sequence[DataFrame], lake: LakeLayout, as_of: dt.datetime,
         asset_type: str, data_type: str, symbols: Sequence[str] | None = None, quote: str | None = None,
         start: str | None = None, end: str | None = None, freq: str | None = None) -> DataFrame:
    """Load klines, trades or funding rates of the chosen instruments into the lake, and report each instrument.

    ``instruments`` is :func:`ticklake.operators.catalog.instruments_by_quote`, and ``landed``
    holds kline pages, spot lines, contract lines, funding exports and funding rows, in this
    order. Without ``symbols`` all instruments of the market with that ``quote`` are loaded.
    ``start`` and ``end`` are dates or ISO times; without them the window is all complete
    history. It is cut to each instrument's listing, and one without a day left has no row.

    Raises ValueError before anything is loaded if a symbol is unknown, or the market, data
    type, frequency, quote or dates are not valid. Returns asset_type, data_type, symbol,
    n_units (due in the window), n_loaded, n_missing (nothing landed) and n_rows.
    """
    prepare(spark)
    asked = spark.createDataFrame([(0, asset_type, data_type, None if symbols is None else list(symbols), start, end, freq, quote)],
                                  _REQUEST)
    chosen = settled(req.requested_symbols(asked, instruments), "chosen_symbols")
    reason = req.request_checks(asked, chosen, as_of).first().reason
    if reason == "unknown_symbol":
        missing = [r.symbol for r in req.unknown_symbols(chosen).sort("symbol").limit(10).collect()]
        raise ValueError(f"unknown {asset_type} symbols with quote {quote}: {', '.join(map(str, missing))}")
    if reason is not None:
        raise ValueError(f"{reason}: {asset_type=}, {data_type=}, {freq=}, {quote=}, {start=}, {end=}")
    units = load_requested(spark, work_manifest(req.effective_windows(chosen, as_of)), *landed, lake)
    return settled(units.groupBy("asset_type", "data_type", "symbol").agg(
        F.count(F.lit(1)).alias("n_units"), F.count_if(F.col("status") == "ok").alias("n_loaded"),
        F.count_if(F.col("status") == "missing").alias("n_missing"), F.sum("n_rows").alias("n_rows")), "load_by_symbol")
