"""Repeated and requested loads, on made-up archives, pages and exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.jobs import ingest, request
from ticklake.jobs.ingest import LakeLayout, load_funding, load_landed, load_requested, load_trades, read_ledger
from ticklake.operators.trades import archives, first_archives
from ticklake.sources.tables import SCHEMAS
from ticklake.sources.trades import parse_spot_lines

MONTH, DAY = dt.date(2024, 1, 1), dt.date(2024, 1, 1)
HEADER = "header"


def _page(fetch_id, at, *starts, symbol="XUSDT"):
    bars = ",".join(f'["{s}","1","2","1","2","3","4"]' for s in starts)
    return (fetch_id, "spot", symbol, "5m", MONTH, 0, at, f'{{"retCode":0,"result":{{"list":[{bars}]}}}}')


def _inputs(spark):
    early, late = dt.datetime(2024, 1, 20), dt.datetime(2024, 2, 20)
    pages = [_page(1, early, 1704067200000, "x"), _page(2, late, 1704067200000, 1704067500000)]
    spot = [("spot/XUSDT/XUSDT_2024-01-01.csv.gz", early, 1, HEADER),
            ("spot/XUSDT/XUSDT_2024-01-01.csv.gz", early, 2, "1,1704067200000,1,2,buy"),
            ("spot/XUSDT/XUSDT_2024-01-01.csv.gz", early, 3, "broken")]
    return (spark.createDataFrame(pages, SCHEMAS["kline_pages"]),
            spark.createDataFrame(spot, SCHEMAS["spot_trade_lines"]),
            spark.createDataFrame([], SCHEMAS["contract_trade_lines"]))


def test_second_run_skips_what_is_stored_and_refreshes_unfinished_months(spark, scratch):
    lake = LakeLayout(scratch)
    inputs = _inputs(spark)

    def run(as_of):
        report = load_landed(spark, *inputs, lake, as_of)
        rejects = spark.read.parquet(lake.rejects("klines")).count()
        return {(r.data_type, r.action, r.n_rows) for r in report.collect()}, rejects, read_ledger(spark, lake).count()

    assert run(dt.datetime(2024, 2, 10)) == ({("trades", "load", 1), ("klines", "load", 1)}, 1, 2)
    assert run(dt.datetime(2024, 3, 1)) == ({("trades", "skip", 1), ("klines", "refresh", 2)}, 1, 3)
    assert run(dt.datetime(2024, 3, 1)) == ({("trades", "skip", 1), ("klines", "skip", 2)}, 1, 3)


def test_requested_load_takes_the_planned_units_only(spark, scratch):
    pages, spot, contract = _inputs(spark)
    unplanned = spark.createDataFrame([_page(3, dt.datetime(2024, 2, 20), 1704067200000, symbol="YUSDT")],
                                      SCHEMAS["kline_pages"])
    plan = spark.createDataFrame(
        [("spot", "trades", "XUSDT", None, DAY, 1), ("spot", "trades", "XUSDT", None, dt.date(2024, 1, 2), 1),
         ("spot", "klines", "XUSDT", "5m", MONTH, 2), ("contract", "fundingrate", "XUSDT", None, None, 3)],
        "asset_type string, data_type string, symbol string, freq string, period_start date, request_id long")
    exports = spark.createDataFrame([(1, "XUSDT", dt.datetime(2024, 2, 1), '{"ret_code":1,"ret_msg":"no"}')],
                                    SCHEMAS["funding_exports"])
    sheets = spark.createDataFrame([], SCHEMAS["funding_rows"])
    lake = LakeLayout(scratch)
    got = load_requested(spark, plan, pages.unionByName(unplanned), spot, contract, exports, sheets, lake)
    assert {(r.data_type, str(r.period_start), r.status, r.n_rows) for r in got.collect()} == {
        ("trades", "2024-01-01", "ok", 1), ("trades", "2024-01-02", "missing", 0), ("klines", "2024-01-01", "ok", 2),
        ("fundingrate", "None", "missing", 0)}
    assert {r.symbol for r in spark.read.parquet(lake.table("klines")).select("symbol").collect()} == {"XUSDT"}


def test_failed_exports_get_a_ledger_row(spark, scratch):
    exports = spark.createDataFrame([(1, "XUSDT", dt.datetime(2024, 2, 1), '{"ret_code":1,"ret_msg":"no"}')],
                                    SCHEMAS["funding_exports"])
    lake = LakeLayout(scratch)
    for _ in range(2):
        load_funding(spark, exports, spark.createDataFrame([], SCHEMAS["funding_rows"]), lake)
    assert [(r.symbol, r.status, r.n_rows) for r in read_ledger(spark, lake).collect()] == [("XUSDT", "failed", 0)]
    assert spark.read.parquet(lake.rejects("funding_exports")).count() == 1


def test_load_from_symbols_and_dates(spark, scratch):
    """A quote selects instruments, one of them listed too late; a bad request loads nothing."""
    pages, spot, contract = _inputs(spark)
    none = [spark.createDataFrame([], SCHEMAS[name]) for name in ("funding_exports", "funding_rows")]
    listed = [("spot", "USDT", "XUSDT", "spot", dt.datetime(2023, 1, 1), dt.datetime(2030, 1, 1)),
              ("spot", "USDT", "YUSDT", "spot", dt.datetime(2024, 1, 3), dt.datetime(2030, 1, 1)),
              ("spot", "EUR", "XEUR", "spot", dt.datetime(2023, 1, 1), dt.datetime(2030, 1, 1))]
    instruments = spark.createDataFrame(listed, "asset_type string, filter_quote string, id string, category string, "
                                                "start_date timestamp, end_date timestamp")
    lake = LakeLayout(scratch)

    def load(kind, **options):
        return request.load(spark, instruments, [pages, spot, contract, *none], lake, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                            "spot", kind, **{"quote": "USDT", "start": "2024-01-01", "end": "2024-01-02"} | options)

    for bad, said in (({"symbols": ["XUSDT", "xusdt"]}, "xusdt"), ({"quote": "usdt"}, "bad_quote"),
                      ({"start": "2024-01-03"}, "bad_window"), ({"freq": "3m"}, "bad_freq")):
        with pytest.raises(ValueError, match=said):
            load("klines" if "freq" in bad else "trades", **bad)
    assert read_ledger(spark, lake).count() == 0
    assert [tuple(r) for r in load("trades").collect()] == [("spot", "trades", "XUSDT", 2, 1, 1, 1)]
    assert [tuple(r) for r in load("klines", symbols=["XUSDT"], freq="5m").collect()] == [("spot", "klines", "XUSDT", 1, 1, 0, 2)]


def test_lines_are_parsed_once_and_names_once_an_archive(spark, scratch, monkeypatch):
    """A load counts the made-up lines that reach its parser, though it stores valid and bad ones apart."""
    lines, parsed = _inputs(spark)[1], spark.sparkContext.accumulator(0)

    @F.udf("string")
    def passed(line):
        parsed.add(1)
        return line

    monkeypatch.setattr(ingest, "parse_spot_lines", lambda df: parse_spot_lines(
        df.withColumn("line", passed.asNondeterministic()("line"))))
    load_trades(spark, lines, "spot", LakeLayout(scratch))
    assert parsed.value == 3
    plan = first_archives(archives(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert ".csv.gz" in plan and ".csv.gz" not in plan[plan.rindex("Aggregate ["):]
