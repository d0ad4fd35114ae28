"""Named queries over a landing zone: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the landing tables as ``<root>/<table>.parquet``.
Every query reads whole tables; jobs that write (sinks, ingests, streams) write
into a fresh folder under the session's shared checkpoint folder and return what
reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import functions as fn
from .jobs import ingest as jobs
from .jobs import request
from .operators import catalog as cat
from .operators import fetch as fetch_ops
from .operators import klines as kline_ops
from .operators import research
from .operators import trades as trade_ops
from .plans import lake as lake_plans
from .plans import requests as req
from .plans import units
from .session import prepare, run_dir, settled
from .sources import sinks
from .sources.catalog import scan_catalog, scan_history
from .sources.klines import parse_pages, scan_bars
from .sources.lake import inventory
from .sources.tables import read_table
from .sources.trades import parse_contract_lines, parse_spot_lines

# The instant the landing zone was snapshotted; plans and clamps are relative to it.
AS_OF = dt.datetime(2024, 3, 14, 12, 0, tzinfo=dt.timezone.utc)
# When the scheduled loads of the repeated load run.
LOAD_RUNS = (dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc), AS_OF)
# First and last day the landed trade data covers.
SPAN_START = dt.date(2023, 12, 1)
SPAN_END = dt.date(2024, 3, 13)
# The quote currency each market's filtered catalog is shown with.
SHOWN_QUOTES = {"spot": "USDT", "contract": "USD"}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


# ---------------------------------------------------------------- catalog

def _entries(spark, root, as_of=AS_OF):
    return cat.catalog_entries(scan_catalog(_t(spark, root, "catalog_docs")), as_of)


def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_catalog(_t(spark, root, "catalog_docs")).drop("fetched_at")


def catalog_skip_head(spark: SparkSession, root: str) -> DataFrame:
    return cat.skip_head(scan_catalog(_t(spark, root, "catalog_docs"))).drop("fetched_at")


def iso_seconds(spark: SparkSession, root: str) -> DataFrame:
    s = scan_catalog(_t(spark, root, "catalog_docs"))
    return s.select("asset_type", "pos", fn.iso_seconds(F.col("available_since")).alias("since_utc"),
                    fn.iso_seconds(F.col("available_to")).alias("to_utc"))


def availability_clamp(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    s = cat.skip_head(scan_catalog(_t(spark, root, "catalog_docs")))
    return cat.clamp_availability(s, as_of).select("asset_type", "pos", "id", "start_date", "end_date", "inverted")


def spot_symbol_parse(spark: SparkSession, root: str) -> DataFrame:
    s = scan_catalog(_t(spark, root, "catalog_docs")).filter(F.col("type") == "spot")
    return cat.with_base_quote(s).select("asset_type", "pos", "id", "base", "quote")


def contract_symbol_parse(spark: SparkSession, root: str) -> DataFrame:
    s = scan_catalog(_t(spark, root, "catalog_docs")).filter(~F.col("type").eqNullSafe("spot"))
    return cat.with_base_quote(s).select("asset_type", "pos", "id", "type", "base", "quote")


def market_category(spark: SparkSession, root: str) -> DataFrame:
    s = cat.skip_head(scan_catalog(_t(spark, root, "catalog_docs")))
    return s.select("asset_type", "pos", "id", fn.market_category(F.col("asset_type"), F.col("id")).alias("category"))


def quote_filter(spark: SparkSession, root: str, quotes: dict | None = None) -> DataFrame:
    s = cat.with_base_quote(cat.skip_head(scan_catalog(_t(spark, root, "catalog_docs"))))
    return cat.quote_filter(s, quotes or SHOWN_QUOTES).select("asset_type", "pos", "id", "base", "quote")


def catalog_dedup(spark: SparkSession, root: str) -> DataFrame:
    s = cat.with_base_quote(cat.skip_head(scan_catalog(_t(spark, root, "catalog_docs"))))
    return cat.last_entry_per_id(s, ["asset_type", "id"]).select("asset_type", "id", "pos", "n_entries")


def instrument_catalog(spark: SparkSession, root: str, quotes: dict | None = None,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the instruments table, one row per market and id, and return it."""
    for market, quote in (quotes or {}).items():
        cat.check_quote(market, quote)
    found = cat.instrument_catalog(_entries(spark, root, as_of), quotes).select(*cat.INSTRUMENT_COLUMNS)
    return settled(found, "instruments")


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Instruments added, removed or changed between successive catalog documents."""
    return cat.changes(*scan_history(_t(spark, root, "catalog_history")))


# ---------------------------------------------------------------- requests and plans

def _requests(spark, root):
    return _t(spark, root, "download_requests")


def _requested_symbols(spark, root, as_of=AS_OF):
    return req.requested_symbols(_requests(spark, root), cat.instruments_by_quote(_entries(spark, root, as_of)))


def _effective(spark, root, as_of=AS_OF):
    return req.effective_windows(_requested_symbols(spark, root, as_of), as_of)


def to_utc(spark: SparkSession, root: str) -> DataFrame:
    return req.to_utc(_requests(spark, root)).select("request_id", "start_utc", "end_utc")


def request_window(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return req.request_windows(_requests(spark, root), as_of)


def freq_code(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).select("request_id", "freq", fn.freq_code(F.col("freq")).alias("interval_code"))


def request_checks(spark: SparkSession, root: str) -> DataFrame:
    return req.request_checks(_requests(spark, root), _requested_symbols(spark, root), AS_OF)


def symbol_select(spark: SparkSession, root: str) -> DataFrame:
    return req.symbol_select(_requested_symbols(spark, root))


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    return req.unknown_symbols(_requested_symbols(spark, root))


def effective_window(spark: SparkSession, root: str) -> DataFrame:
    return _effective(spark, root).select(
        "request_id", "asset_type", "data_type", "symbol", "window_start", "window_end")


def daily_units(spark: SparkSession, root: str) -> DataFrame:
    eff = _effective(spark, root).filter(F.col("data_type") == "trades")
    return units.daily_units(eff)


def monthly_units(spark: SparkSession, root: str) -> DataFrame:
    eff = _effective(spark, root).filter(F.col("data_type") == "klines")
    return units.monthly_units(eff).select("request_id", "asset_type", "symbol", "freq", "month")


def work_manifest(spark: SparkSession, root: str) -> DataFrame:
    return units.work_manifest(_effective(spark, root)).select(
        "request_id", "asset_type", "data_type", "symbol", "freq", "period_start")


def _page_plan(spark, root):
    eff = _effective(spark, root).filter(F.col("data_type") == "klines")
    return units.kline_page_plan(units.monthly_units(eff))


def kline_page_plan(spark: SparkSession, root: str) -> DataFrame:
    return _page_plan(spark, root)


def api_request_url(spark: SparkSession, root: str) -> DataFrame:
    return units.with_request_url(_page_plan(spark, root)).select(
        "asset_type", "symbol", "freq", "month", "page_no", "url")


def unit_path(spark: SparkSession, root: str) -> DataFrame:
    m = units.work_manifest(_effective(spark, root))
    return units.with_unit_path(m).select("request_id", "symbol", "period_start", "path")


def _inventory(spark, root):
    return inventory(_t(spark, root, "lake_files"))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _inventory(spark, root)


def ledger_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger that the listing implies, and return it."""
    return settled(lake_plans.ledger_from_inventory(_inventory(spark, root)), "ledger")


def stale_kline_months(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return lake_plans.stale_kline_months(_inventory(spark, root), as_of)


def missing_trade_days(spark: SparkSession, root: str) -> DataFrame:
    return lake_plans.missing_trade_days(_effective(spark, root), _inventory(spark, root))


def trade_archive_url(spark: SparkSession, root: str) -> DataFrame:
    missing = missing_trade_days(spark, root)
    url, name, text = fn.trade_archive_url(F.col("asset_type"), F.col("symbol"), F.col("date"))
    return missing.select("asset_type", "symbol", "date", url.alias("url"), name.alias("file_name"),
                          text.alias("date_text"))


def kline_refresh_plan(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                       refresh_partial: bool = False) -> DataFrame:
    return lake_plans.kline_refresh_plan(_effective(spark, root, as_of), _inventory(spark, root), as_of,
                                         refresh_partial)


def download_plan(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the manifest of units still to fetch and the unknown symbols of each request; return the manifest."""
    symbols = settled(_requested_symbols(spark, root, as_of), "requested_symbols")
    settled(req.unknown_symbols(symbols), "unknown_symbols")
    windows = req.effective_windows(symbols, as_of)
    return settled(lake_plans.download_plan(windows, _inventory(spark, root), as_of), "download_plan")


def _landed(spark, root):
    return [_t(spark, root, name) for name in (
        "kline_pages", "spot_trade_lines", "contract_trade_lines", "funding_exports", "funding_rows")]


def requested_load(spark: SparkSession, root: str) -> DataFrame:
    """Load exactly what the download requests plan from the landed data, and report each unit."""
    return jobs.load_requested(spark, download_plan(spark, root), *_landed(spark, root),
                               jobs.LakeLayout(run_dir(spark, "requested_load")))


def symbols_dates_load(spark: SparkSession, root: str, quote: str = "USDT", start: str = "2024-01-01", freq: str = "1d",
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Fill a lake with all data of one quote currency since a date, and report each instrument."""
    lake = jobs.LakeLayout(run_dir(spark, "symbols_dates_load"))
    instruments = settled(cat.instruments_by_quote(_entries(spark, root, as_of)), "instruments_by_quote")
    out = None
    for market, kind in (("spot", "trades"), ("contract", "trades"), ("spot", "klines"), ("contract", "klines"),
                         ("contract", "fundingrate")):
        report = request.load(spark, instruments, _landed(spark, root), lake, as_of, market, kind, quote=quote, start=start,
                              freq=freq if kind == "klines" else None)
        out = report if out is None else out.unionByName(report)
    return out


def repeated_lake_load(spark: SparkSession, root: str, runs: tuple[dt.datetime, ...] = LOAD_RUNS) -> DataFrame:
    """Load one lake in successive runs, each of which skips what the earlier ones stored."""
    lake = jobs.LakeLayout(run_dir(spark, "repeated_lake_load"))
    landed = [_t(spark, root, name) for name in ("kline_pages", "spot_trade_lines", "contract_trade_lines")]
    out = None
    for k, as_of in enumerate(runs, start=1):
        report = jobs.load_landed(spark, *landed, lake, as_of).select(F.lit(k).alias("run"), "*")
        out = report if out is None else out.unionByName(report)
    return out


# ---------------------------------------------------------------- fetch log

def _attempts(spark, root):
    return fetch_ops.classify(_t(spark, root, "fetch_attempts"))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _attempts(spark, root).select("attempt_id", "url", "data_type", "http_status", "outcome")


def retry_manifest(spark: SparkSession, root: str) -> DataFrame:
    return fetch_ops.retry_manifest(_attempts(spark, root))


def fetch_final_status(spark: SparkSession, root: str) -> DataFrame:
    return fetch_ops.final_status(_attempts(spark, root))


def epoch_millis(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root, "fetch_attempts")
    ms = fn.epoch_millis(F.col("requested_at"))
    return a.select("attempt_id", ms.alias("requested_ms"), fn.from_epoch_millis(ms).alias("back"))


# ---------------------------------------------------------------- klines

def _pages(spark, root):
    return parse_pages(_t(spark, root, "kline_pages"))


def _bars(spark, root):
    return scan_bars(_pages(spark, root))


def kline_pages_scan(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root)


def kline_page_union(spark: SparkSession, root: str) -> DataFrame:
    return kline_ops.page_union(_bars(spark, root))


def kline_range_filter(spark: SparkSession, root: str) -> DataFrame:
    return kline_ops.range_filter(_bars(spark, root)).select(
        "fetch_id", "page_no", "pos", "asset_type", "symbol", "freq", "unit_month", "start_ms")


def kline_typing(spark: SparkSession, root: str) -> DataFrame:
    return kline_ops.type_bars(_bars(spark, root)).select(
        "fetch_id", "page_no", "pos", "symbol", "timestamp", *kline_ops.MEASURES, "reason")


def kline_dedup(spark: SparkSession, root: str) -> DataFrame:
    kept = kline_ops.first_arrivals(kline_ops.type_bars(_bars(spark, root)))
    return kept.select("fetch_id", "asset_type", "symbol", "freq", "timestamp", "page_no", "pos",
                       *kline_ops.MEASURES)


def kline_rejects(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return settled(kline_ops.rejects(pages, kline_ops.type_bars(scan_bars(pages))), "kline_rejects")


def kline_page_progress(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return kline_ops.page_progress(pages, scan_bars(pages))


def kline_cursor_walk(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return kline_ops.cursor_walk(pages, scan_bars(pages))


def kline_snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    return jobs.kline_batch(_t(spark, root, "kline_pages")).status


def _klines(spark, root):
    return jobs.kline_batch(_t(spark, root, "kline_pages")).klines


def month_bounds(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return kline_ops.month_bounds(_t(spark, root, "kline_pages"), as_of)


def ingest_klines(spark: SparkSession, root: str) -> DataFrame:
    lake = jobs.LakeLayout(run_dir(spark, "ingest_klines"))
    return jobs.ingest_klines(spark, _t(spark, root, "kline_pages"), lake)


def klines_sink(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "klines_sink")
    sinks.write_klines(_klines(spark, root), path)
    return sinks.read_klines(spark, path).select(
        "asset_type", "interval_code", "month", "symbol", "timestamp", *kline_ops.MEASURES)


def kline_sort(spark: SparkSession, root: str) -> DataFrame:
    """Store klines, one sorted file per unit, and number each unit's bars."""
    path = run_dir(spark, "kline_sort")
    sinks.write_klines(_klines(spark, root), path)
    return kline_ops.sorted_units(sinks.read_klines(spark, path))


def kline_gaps(spark: SparkSession, root: str) -> DataFrame:
    batch = jobs.kline_batch(_t(spark, root, "kline_pages"))
    return kline_ops.gaps(batch.status, batch.klines)


def kline_month_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stored kline month: bars due, held and missing, gaps, and whether it was fetched after its end."""
    batch = jobs.kline_batch(_t(spark, root, "kline_pages"))
    return kline_ops.month_audit(settled(batch.status, "kline_status"), batch.klines)


# ---------------------------------------------------------------- trades

def _spot(spark, root):
    return parse_spot_lines(_t(spark, root, "spot_trade_lines"))


def _contract(spark, root):
    return parse_contract_lines(_t(spark, root, "contract_trade_lines"))


def spot_trades_scan(spark: SparkSession, root: str) -> DataFrame:
    return _spot(spark, root).select("archive", "line_no", "symbol", "date", "id", "timestamp", "price", "volume",
                                     "side", "reason")


def contract_trades_scan(spark: SparkSession, root: str) -> DataFrame:
    return _contract(spark, root).select(
        "archive", "line_no", "symbol", "date", "timestamp", "line_symbol", "side", "size", "price",
        "tick_direction", "trd_match_id", "gross_value", "home_notional", "foreign_notional", "reason")


def trade_rejects(spark: SparkSession, root: str) -> DataFrame:
    return settled(trade_ops.rejects(_spot(spark, root), _contract(spark, root)), "trade_rejects")


def trade_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return trade_ops.duplicates(_spot(spark, root), _contract(spark, root))


def late_trades(spark: SparkSession, root: str) -> DataFrame:
    return trade_ops.late(_spot(spark, root), _contract(spark, root))


def trades_sink(spark: SparkSession, root: str) -> DataFrame:
    lines = _t(spark, root, "spot_trade_lines")
    chosen = trade_ops.first_archives(trade_ops.archives(lines))
    rows = trade_ops.rows_of(parse_spot_lines(lines), chosen).filter(F.col("reason").isNull())
    path = run_dir(spark, "trades_sink")
    sinks.write_trades(rows, path)
    return sinks.read_trades(spark, path).select(
        "symbol", "date", "line_no", "id", "timestamp", "price", "volume", "side")


def ingest_spot_trades(spark: SparkSession, root: str) -> DataFrame:
    lake = jobs.LakeLayout(run_dir(spark, "ingest_spot_trades"))
    return jobs.ingest_trades(spark, _t(spark, root, "spot_trade_lines"), _inventory(spark, root), "spot", lake)


def ingest_contract_trades(spark: SparkSession, root: str) -> DataFrame:
    lake = jobs.LakeLayout(run_dir(spark, "ingest_contract_trades"))
    return jobs.ingest_trades(spark, _t(spark, root, "contract_trade_lines"), _inventory(spark, root),
                              "contract", lake)


def unit_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows saved per landed kline month and trade symbol-day, zero included."""
    status = jobs.kline_batch(_t(spark, root, "kline_pages")).status
    counts = status.groupBy(*kline_ops.UNIT).agg(F.coalesce(F.max(F.when(F.col("chosen"), F.col("n_bars"))), F.lit(0))
                                                 .alias("n_rows")).select(
        "asset_type", F.lit("klines").alias("data_type"), "symbol", "freq",
        F.col("unit_month").alias("period_start"), "n_rows")
    for market, table, parse in (("spot", "spot_trade_lines", parse_spot_lines),
                                 ("contract", "contract_trade_lines", parse_contract_lines)):
        days = trade_ops.first_archive_counts(_t(spark, root, table), parse)
        counts = counts.unionByName(days.select(
            F.lit(market).alias("asset_type"), F.lit("trades").alias("data_type"), "symbol",
            F.lit(None).cast("string").alias("freq"), F.col("date").alias("period_start"), "n_rows"))
    return counts


def trade_day_coverage(spark: SparkSession, root: str, span_start: dt.date = SPAN_START,
                       span_end: dt.date = SPAN_END) -> DataFrame:
    listings = cat.instrument_catalog(_entries(spark, root)).select("asset_type", "id", "start_date", "end_date")
    arch = []
    for market, table in (("spot", "spot_trade_lines"), ("contract", "contract_trade_lines")):
        arch.append(trade_ops.archives(_t(spark, root, table)).withColumn("market", F.lit(market)))
    archives = arch[0].unionByName(arch[1])
    return lake_plans.trade_day_coverage(listings, archives, _inventory(spark, root), span_start, span_end)


# ---------------------------------------------------------------- funding


def _funding_rows(spark, root):
    return jobs.funding_batch(_t(spark, root, "funding_exports"), _t(spark, root, "funding_rows"))[2]


def ingest_funding(spark: SparkSession, root: str) -> DataFrame:
    lake = jobs.LakeLayout(run_dir(spark, "ingest_funding"))
    return jobs.ingest_funding(spark, _t(spark, root, "funding_exports"), _t(spark, root, "funding_rows"), lake)


def funding_sink(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "funding_sink")
    sinks.write_funding(_funding_rows(spark, root), path)
    return sinks.read_funding(spark, path).select("export_symbol", "timestamp", "symbol", "fundingrate")


def fetch_latency(spark: SparkSession, root: str) -> DataFrame:
    """Downloads, retries and time to the final outcome per service and day."""
    return fetch_ops.latency(_attempts(spark, root))
