"""Loader jobs: landed pages, archives and workbooks into the lake's typed tables.

Each job writes its table with whole-unit replacement, a rejects table for rows
that do not parse, and ledger rows (one per unit, appended after the data write
commits, so a unit counts as stored only once its files are complete). The next
run reads the ledger and skips what is stored; a kline month stored before it
ended is loaded again. Repeating a run leaves data, rejects and ledger as they were.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import lit_ts
from ..operators import funding as funding_ops
from ..operators import klines as kline_ops
from ..operators import trades as trade_ops
from ..plans.lake import stored_trade_days
from ..session import prepare, settled
from ..sources import sinks
from ..sources.funding import scan_funding_links, scan_funding_sheets
from ..sources.klines import parse_pages, scan_bars
from ..sources.tables import read_or_empty
from ..sources.trades import parse_contract_lines, parse_spot_lines

LEDGER_SCHEMA = (
    "asset_type string, data_type string, symbol string, freq string, period_start date, status string, "
    "n_rows bigint, fetched_at timestamp, source string"
)
# source names the archive or the fetch that a unit was stored from.
LEDGER_COLUMNS = ["asset_type", "data_type", "symbol", "freq", "period_start", "status", "n_rows", "fetched_at", "source"]
UNIT_COLUMNS = LEDGER_COLUMNS[:5]
REJECTED_LINES_SCHEMA = "archive string, line_no int, line string, reason string, date date, symbol string"


@dataclass(frozen=True)
class LakeLayout:
    """Where a lake keeps its tables, rejects and ledger."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/rejects/{name}"

    @property
    def ledger(self) -> str:
        return f"{self.root.rstrip('/')}/ledger"


@dataclass
class KlineBatch:
    """The intermediate results of one kline load, for reuse by other reports."""

    pages: DataFrame
    typed: DataFrame
    kept: DataFrame
    status: DataFrame
    klines: DataFrame


def read_ledger(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return read_or_empty(spark, lake.ledger, LEDGER_SCHEMA)


def note(units: DataFrame, lake: LakeLayout) -> None:
    """Add units to the ledger that every loader and stream of the lake reads."""
    sinks.append_new(units.select(*LEDGER_COLUMNS), lake.ledger, LEDGER_COLUMNS)


def stored_rows(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """(unit, n_rows): what the trades and klines tables hold now, counted from their files."""
    no_freq = F.lit(None).cast("string").alias("freq")
    counts = sinks.read_klines(spark, lake.table("klines")).select(
        "asset_type", F.lit("klines").alias("data_type"), "symbol", "freq",
        F.to_date(F.concat("month", F.lit("-01"))).alias("period_start"))
    for market in ("spot", "contract"):
        counts = counts.unionByName(sinks.read_trades(spark, lake.table(f"{market}_trades"), trade_schema(market)).select(
            F.lit(market).alias("asset_type"), F.lit("trades").alias("data_type"), "symbol", no_freq,
            F.col("date").alias("period_start")))
    return counts.groupBy(*UNIT_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- klines

def kline_batch(kline_pages: DataFrame) -> KlineBatch:
    """Parse, type, range-filter and deduplicate landed pages; choose each unit's fetch."""
    pages = parse_pages(kline_pages)
    typed = kline_ops.type_bars(scan_bars(pages))
    kept = kline_ops.first_arrivals(typed)
    status = kline_ops.fetch_status(pages, kept)
    klines = kline_ops.chosen_bars(kept, status).select(*kline_ops.KLINE_COLUMNS)
    return KlineBatch(pages, typed, kept, status, klines)


def kline_ledger(status: DataFrame) -> DataFrame:
    """One ledger row per unit: its chosen fetch, or else its latest fetch's failure."""
    w = Window.partitionBy(*kline_ops.UNIT).orderBy(
        F.col("chosen").desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc())
    latest = status.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.select(
        "asset_type", F.lit("klines").alias("data_type"), "symbol", "freq",
        F.col("unit_month").alias("period_start"), "status", F.col("n_bars").alias("n_rows"), "fetched_at", "fetch_id",
        F.col("fetch_id").cast("string").alias("source"),
    )


def kline_actions(units: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``action`` to the rows of :func:`kline_ledger`, given what the lake's ledger holds.

    load: the unit is not stored yet. skip: its stored fetch was made after the month
    ended. refresh: it was made earlier. Null where the unit has no usable fetch.
    """
    key = ["asset_type", "symbol", "freq", "period_start"]
    stored = ledger.filter((F.col("data_type") == "klines") & (F.col("status") == "ok")).groupBy(*key).agg(
        F.max("fetched_at").alias("_stored"))
    ended = F.col("_stored") >= F.add_months("period_start", 1).cast("timestamp")
    action = F.when(F.col("_stored").isNull(), "load").when(ended, "skip").otherwise("refresh")
    return units.join(stored, key, "left").withColumn("action", F.when(F.col("status") == "ok", action)).drop("_stored")


def load_klines(spark: SparkSession, kline_pages: DataFrame, lake: LakeLayout) -> DataFrame:
    """Store the latest usable fetch of each unit that is missing or was stored before its month ended.

    Failed or empty fetches leave units alone. Returns one row per landed unit with
    the ledger's columns and the action taken.
    """
    prepare(spark)
    batch = kline_batch(kline_pages)
    typed = batch.typed.persist(StorageLevel.MEMORY_AND_DISK)
    pages = batch.pages.drop("bars").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = kline_ops.first_arrivals(typed)
        latest = kline_ledger(kline_ops.fetch_status(pages, kept))
        units = settled(kline_actions(latest, read_ledger(spark, lake)), "kline_units")
        todo = units.filter(F.col("action").isin("load", "refresh")).select("fetch_id")
        sinks.write_klines(kept.join(todo, "fetch_id", "left_semi").select(*kline_ops.KLINE_COLUMNS),
                           lake.table("klines"))
        sinks.append_new(kline_ops.rejects(pages, typed), lake.rejects("klines"), ["fetch_id", "page_no", "pos"])
        note(units.filter(~F.col("action").eqNullSafe("skip")), lake)
    finally:
        typed.unpersist()
        pages.unpersist()
    return units


def ingest_klines(spark: SparkSession, kline_pages: DataFrame, lake: LakeLayout) -> DataFrame:
    """Load landed pages (see :func:`load_klines`); returns the klines table as it reads back."""
    load_klines(spark, kline_pages, lake)
    return sinks.read_klines(spark, lake.table("klines")).select(*kline_ops.KLINE_COLUMNS)


# ---------------------------------------------------------------- trades

SPOT_TABLE_COLUMNS = ["symbol", "date", "line_no", "id", "timestamp", "price", "volume", "side", "event_time"]
CONTRACT_TABLE_COLUMNS = ["symbol", "date", "line_no", "timestamp", "line_symbol", "side", "size", "price",
                          "tick_direction", "trd_match_id", "gross_value", "home_notional", "foreign_notional",
                          "event_time"]


def trade_schema(market: str) -> str:
    return sinks.SPOT_TRADES_SCHEMA if market == "spot" else sinks.CONTRACT_TRADES_SCHEMA


def held_trade_days(spark: SparkSession, market: str, lake: LakeLayout) -> DataFrame:
    """(symbol, date) that the lake's ledger holds, whoever loaded it."""
    return read_ledger(spark, lake).filter((F.col("data_type") == "trades") & (F.col("asset_type") == market)).select(
        "symbol", F.col("period_start").alias("date"))


def load_trades(spark: SparkSession, lines: DataFrame, market: str, lake: LakeLayout,
                stored: DataFrame | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Load the first landed archive of each symbol-day that the lake's ledger does not hold.

    ``stored`` names further symbol-days (symbol, date) to skip, and ``wanted`` the only
    ones to load. Lines are parsed only for archives that are loaded. Symbol and date
    come from the archive name; every valid line is kept, repeats included. Returns one
    row per symbol-day with the ledger's columns and the action taken (load or skip).
    """
    prepare(spark)
    chosen = trade_ops.first_archives(trade_ops.archives(lines))
    if wanted is not None:
        chosen = chosen.join(wanted.select("symbol", "date").distinct(), ["symbol", "date"], "left_semi")
    held = held_trade_days(spark, market, lake)
    if stored is not None:
        held = held.unionByName(stored.select("symbol", "date"))
    marked = chosen.join(held.distinct().withColumn("_held", F.lit(True)), ["symbol", "date"], "left")
    units = settled(marked.withColumn("action", F.when(F.col("_held"), "skip").otherwise("load")), f"{market}_days")
    todo = units.filter(F.col("action") == "load")

    parse = parse_spot_lines if market == "spot" else parse_contract_lines
    table = lake.table(f"{market}_trades")
    rows = parse(lines.join(todo.select("archive", "symbol", "date"), "archive"))
    # Kept between the two writes, so that lines are parsed once; only rejected ones keep their text.
    rows = rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).drop("landed_at").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_trades(rows.filter(F.col("reason").isNull()), table, trade_schema(market))
        sinks.write_trades(rows.filter(F.col("reason").isNotNull()), lake.rejects(f"{market}_trades"),
                           REJECTED_LINES_SCHEMA)
    finally:
        rows.unpersist()
    counts = sinks.read_trades(spark, table, trade_schema(market)).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_rows"))
    report = settled(units.join(counts, ["symbol", "date"], "left").select(
        F.lit(market).alias("asset_type"), F.lit("trades").alias("data_type"), "symbol",
        F.lit(None).cast("string").alias("freq"), F.col("date").alias("period_start"),
        F.when(F.col("n_rows") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        F.col("landed_at").alias("fetched_at"), F.col("archive").alias("source"), "action",
    ), f"{market}_report")
    note(report.filter(F.col("action") == "load"), lake)
    return report


def ingest_trades(spark: SparkSession, lines: DataFrame, inventory: DataFrame, market: str,
                  lake: LakeLayout) -> DataFrame:
    """Load archives of symbol-days that neither the listing nor the lake's ledger holds.

    Returns the market's trades table as it reads back.
    """
    listed = stored_trade_days(inventory).filter(F.col("asset_type") == market)
    load_trades(spark, lines, market, lake, stored=listed)
    columns = SPOT_TABLE_COLUMNS if market == "spot" else CONTRACT_TABLE_COLUMNS
    return sinks.read_trades(spark, lake.table(f"{market}_trades"), trade_schema(market)).select(*columns)


# ---------------------------------------------------------------- funding

def funding_batch(funding_exports: DataFrame, funding_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(links, typed sheet rows, rows to store) of one funding load."""
    links = scan_funding_links(funding_exports)
    typed = funding_ops.type_rows(scan_funding_sheets(funding_rows))
    rows = funding_ops.export_rows(typed, funding_ops.latest_exports(links))
    return links, typed, rows


def load_funding(spark: SparkSession, funding_exports: DataFrame, funding_rows: DataFrame,
                 lake: LakeLayout) -> DataFrame:
    """Store each symbol's latest successful export, replacing that symbol's rows.

    Failed exports become error rows with the service's message; bad sheet rows go
    to rejects. Returns one row per requested symbol with the ledger's columns; its
    status is failed where no export succeeded.
    """
    prepare(spark)
    links, typed, rows = funding_batch(funding_exports, funding_rows)
    exports = funding_ops.latest_exports(links)
    counts = rows.groupBy("export_symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    asked = links.groupBy(F.col("symbol").alias("export_symbol")).agg(F.max("requested_at").alias("_asked_at"))
    done = exports.select("export_symbol", "requested_at", "workbook", F.lit(True).alias("_done"))
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    units = settled(asked.join(done, "export_symbol", "left").join(counts, "export_symbol", "left").select(
        F.lit("contract").alias("asset_type"), F.lit("fundingrate").alias("data_type"),
        F.col("export_symbol").alias("symbol"), F.lit(None).cast("string").alias("freq"),
        F.lit(None).cast("date").alias("period_start"),
        F.when(F.col("_done").isNull(), "failed").when(n > 0, "ok").otherwise("empty").alias("status"),
        n.alias("n_rows"), F.coalesce("requested_at", "_asked_at").alias("fetched_at"),
        F.col("workbook").alias("source"),
    ), "funding_units")
    emptied = units.filter(F.col("status") == "empty").select(F.col("symbol").alias("export_symbol"))
    sinks.write_funding(rows, lake.table("funding_rates"), emptied)
    bad = typed.filter(F.col("reason").isNotNull()).join(exports.select("workbook"), "workbook", "left_semi")
    sinks.append_new(bad.select("workbook", "row_no", "time_text", "rate_text", "reason"),
                     lake.rejects("funding_rates"), ["workbook", "row_no"])
    sinks.append_new(links.filter(~F.col("ok")).select("export_id", "symbol", "requested_at", "error"),
                     lake.rejects("funding_exports"), ["export_id"])
    note(units, lake)
    return units


def ingest_funding(spark: SparkSession, funding_exports: DataFrame, funding_rows: DataFrame,
                   lake: LakeLayout) -> DataFrame:
    """Load funding exports (see :func:`load_funding`); returns the funding table as it reads back."""
    load_funding(spark, funding_exports, funding_rows, lake)
    return sinks.read_funding(spark, lake.table("funding_rates")).select(
        "export_symbol", "timestamp", "symbol", "fundingrate")


# ---------------------------------------------------------------- runs over the whole landing zone

def landed_by(df: DataFrame, unit: str, time_column: str, as_of: dt.datetime) -> DataFrame:
    """Rows of the archives or fetches (``unit``) that had landed completely by ``as_of``."""
    complete = df.groupBy(unit).agg(F.max(time_column).alias("_last")).filter(F.col("_last") <= lit_ts(as_of))
    return df.join(complete.select(unit), unit, "left_semi")


def load_landed(spark: SparkSession, kline_pages: DataFrame, spot_lines: DataFrame, contract_lines: DataFrame,
                lake: LakeLayout, as_of: dt.datetime) -> DataFrame:
    """One scheduled run: load what had landed by ``as_of`` and the lake does not hold yet.

    Returns one row per unit with a landed archive or a usable fetch: the action taken
    (load, refresh or skip) and the unit's rows in the lake after the run.
    """
    columns = [*UNIT_COLUMNS, "action", "n_rows"]
    spot = load_trades(spark, landed_by(spot_lines, "archive", "landed_at", as_of), "spot", lake)
    contract = load_trades(spark, landed_by(contract_lines, "archive", "landed_at", as_of), "contract", lake)
    klines = load_klines(spark, landed_by(kline_pages, "fetch_id", "fetched_at", as_of), lake)
    held = sinks.read_klines(spark, lake.table("klines")).groupBy(
        "asset_type", "symbol", "freq", F.to_date(F.concat("month", F.lit("-01"))).alias("period_start")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    kline_report = klines.filter(F.col("action").isNotNull()).drop("n_rows").join(
        held, ["asset_type", "symbol", "freq", "period_start"], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)))
    report = spot.select(*columns).unionByName(contract.select(*columns)).unionByName(kline_report.select(*columns))
    return settled(report, "load_report")


def load_requested(spark: SparkSession, plan: DataFrame, kline_pages: DataFrame, spot_lines: DataFrame,
                   contract_lines: DataFrame, funding_exports: DataFrame, funding_rows: DataFrame,
                   lake: LakeLayout) -> DataFrame:
    """Load exactly the units of a download plan from what has landed, and report each.

    ``plan`` has one row per unit: asset_type, data_type, symbol, freq, period_start,
    request_id. Units are loaded whole. Returns these columns with n_rows and a status:
    ok, no_rows (it landed, but without a usable row) or missing (nothing has landed).
    """
    plan = settled(plan.select(*UNIT_COLUMNS, "request_id"), "load_plan")
    # Two markets and three data types at most; loaders that the plan does not name are not run.
    kinds = {(r.data_type, r.asset_type) for r in plan.select("data_type", "asset_type").distinct().collect()}
    reports = [plan.limit(0).select(*UNIT_COLUMNS, F.lit(None).cast("bigint").alias("n_rows"))]
    for market, lines in (("spot", spot_lines), ("contract", contract_lines)):
        if ("trades", market) in kinds:
            wanted = plan.filter((F.col("data_type") == "trades") & (F.col("asset_type") == market)).select(
                "symbol", F.col("period_start").alias("date"))
            reports.append(load_trades(spark, lines, market, lake, wanted=wanted).select(*UNIT_COLUMNS, "n_rows"))
    if any(kind == "klines" for kind, _ in kinds):
        months = plan.filter(F.col("data_type") == "klines").select(
            "asset_type", "symbol", "freq", F.col("period_start").alias("unit_month"))
        pages = kline_pages.join(months, kline_ops.UNIT, "left_semi")
        reports.append(load_klines(spark, pages, lake).select(*UNIT_COLUMNS, "n_rows"))
    if any(kind == "fundingrate" for kind, _ in kinds):
        asked = plan.filter(F.col("data_type") == "fundingrate").select("symbol").distinct()
        funding = load_funding(spark, funding_exports.join(asked, "symbol", "left_semi"), funding_rows, lake).filter(
            F.col("status") != "failed").select("symbol", "n_rows")
        # A funding history belongs to its symbol, whichever market a request named.
        reports.append(plan.filter(F.col("data_type") == "fundingrate").join(funding, "symbol").select(
            *UNIT_COLUMNS, "n_rows"))
    landed = reports[0]
    for report in reports[1:]:
        landed = landed.unionByName(report)
    landed = landed.select(*[F.col(c).alias(f"_{c}") for c in UNIT_COLUMNS], "n_rows")
    same = F.lit(True)
    for c in UNIT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    status = F.when(F.col("n_rows").isNull(), "missing").when(F.col("n_rows") > 0, "ok").otherwise("no_rows")
    return plan.join(landed, same, "left").select(
        *UNIT_COLUMNS, "request_id", status.alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
