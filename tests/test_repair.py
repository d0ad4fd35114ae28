"""A lake with cut files and no ledger is recovered from its own files. Archives and pages are made up for the test."""

import datetime as dt
import os
import shutil

from ticklake.jobs import repair
from ticklake.jobs.ingest import LakeLayout, load_klines, load_trades, read_ledger
from ticklake.jobs.repair import reload_damaged
from ticklake.sources.tables import SCHEMAS


def _day(symbol, day, *lines):
    archive, at = f"spot/{symbol}/{symbol}_2024-01-0{day}.csv.gz", dt.datetime(2024, 1, 9)
    return [(archive, at, k, line) for k, line in enumerate(["header", *lines], 1)]


def test_only_damaged_and_missing_units_are_loaded_again(spark, scratch):
    trade = "{},1704067200000,1,2,buy".format
    spot = spark.createDataFrame(
        _day("XUSDT", 1, trade(1), trade(2)) + _day("XUSDT", 2, trade(3)) + _day("X+Y Z", 3, trade(4), "broken")
        + _day("YUSDT", 1, "broken"), SCHEMAS["spot_trade_lines"])
    contract = spark.createDataFrame([], SCHEMAS["contract_trade_lines"])
    page = '{"result":{"list":[["1704067200000","1","2","1","2","3","4"]]}}'
    pages = spark.createDataFrame([(k, "spot", "XUSDT", f, dt.date(2024, 1, 1), 0, dt.datetime(2024, 1, 9), page)
                                   for k, f in enumerate(("1m", "1M"))], SCHEMAS["kline_pages"])
    lake = LakeLayout(os.path.join(scratch, "lake"))
    load_trades(spark, spot, "spot", lake)
    load_klines(spark, pages, lake)
    cut = [os.path.join(folder, name) for folder, _, names in os.walk(lake.root) for name in names
           if ("date=2024-01-02" in folder or "interval_code=M" in folder) and name.endswith(".parquet")]
    for path in cut:
        open(path, "w").close()
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    shutil.rmtree(lake.ledger)
    kept = {p: os.stat(p).st_mtime_ns for p in _files(lake) if p not in cut}

    def run():
        rows = reload_damaged(spark, pages, spot, contract, lake).collect()
        return {(r.data_type, r.symbol, r.freq, str(r.period_start)): (r.found, r.n_rows) for r in rows}

    want = {("trades", "XUSDT", None, "2024-01-01"): ("stored", 2), ("trades", "XUSDT", None, "2024-01-02"): ("damaged", 1),
            ("trades", "X+Y Z", None, "2024-01-03"): ("stored", 1), ("klines", "XUSDT", "1m", "2024-01-01"): ("stored", 1),
            ("klines", "XUSDT", "1M", "2024-01-01"): ("damaged", 1)}
    assert run() == want
    assert {p: os.stat(p).st_mtime_ns for p in _files(lake) if p in kept} == kept
    noted = read_ledger(spark, lake).count()
    assert run() == {unit: ("stored", n) for unit, (_, n) in want.items()}
    assert read_ledger(spark, lake).select("symbol", "freq", "period_start").distinct().count() == len(want) + 1 <= noted


def test_pages_of_stored_months_are_not_parsed_again(spark, scratch, monkeypatch):
    """Only the page of the month without files reaches the kline loader. Both pages are made up for the test."""
    page = '{"result":{"list":[["%d","1","2","1","2","3","4"]]}}'
    pages = spark.createDataFrame([
        (1, "spot", "XUSDT", "5m", dt.date(2024, 1, 1), 0, dt.datetime(2024, 3, 9), page % 1704067200000),
        (2, "spot", "XUSDT", "5m", dt.date(2024, 2, 1), 0, dt.datetime(2024, 3, 9), page % 1706745600000)], SCHEMAS["kline_pages"])
    spot = spark.createDataFrame([], SCHEMAS["spot_trade_lines"])
    lake, loaded = LakeLayout(os.path.join(scratch, "lake")), []
    load_klines(spark, pages.filter("fetch_id = 1"), lake)
    shutil.rmtree(lake.ledger)

    def load(session, landed, to):
        loaded.extend(r.fetch_id for r in landed.collect())
        return load_klines(session, landed, to)

    monkeypatch.setattr(repair, "load_klines", load)
    rows = reload_damaged(spark, pages, spot, spot, lake).collect()
    assert loaded == [2]
    assert {(str(r.period_start), r.found, r.n_rows) for r in rows} == {("2024-01-01", "stored", 1), ("2024-02-01", None, 1)}


def _files(lake):
    return [os.path.join(folder, name) for folder, _, names in os.walk(lake.root) for name in names
            if name.endswith(".parquet") and "/rejects/" not in folder and "/ledger" not in folder]
