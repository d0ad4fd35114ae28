"""Hand-derived cases for the parsing, unit, window, page and outcome rules."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ticklake import functions as fn
from ticklake.jobs.ingest import kline_batch
from ticklake.operators import catalog as cat
from ticklake.operators import fetch as fetch_ops
from ticklake.operators import klines as kline_ops
from ticklake.plans import lake as lake_plans
from ticklake.plans import requests as req
from ticklake.plans import units
from ticklake.session import prepare
from ticklake.sources.klines import parse_pages, scan_bars
from ticklake.sources.trades import parse_contract_lines

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 14, 12, tzinfo=UTC)


def ts(*args):
    return dt.datetime(*args)


def test_symbol_parsing(spark):
    prepare(spark)
    rows = [("BTCUSDT", "spot", "spot"), ("ETHBTC", "spot", "spot"), ("USDTEUR", "spot", "spot"),
            ("USDT", "spot", "spot"), ("BTCUSD", "spot", "spot"), ("1000PEPEUSDT", "perpetual", "contract"),
            ("BTCUSD", "perpetual", "contract"), ("BTCPERP", "perpetual", "contract"),
            ("BTCUSDC", "perpetual", "contract"), ("BTC-28MAR25", "future", "contract")]
    df = spark.createDataFrame(rows, "id string, type string, asset_type string")
    base, quote = fn.base_quote(F.col("id"), F.col("type"))
    got = df.select("id", "type", base.alias("b"), quote.alias("q"),
                    fn.market_category(F.col("asset_type"), F.col("id")).alias("c")).collect()
    want = [("BTCUSDT", "spot", "BTC", "USDT", "spot"), ("ETHBTC", "spot", "ETH", "BTC", "spot"),
            ("USDTEUR", "spot", "USDT", "EUR", "spot"), ("USDT", "spot", "", "USDT", "spot"),
            ("BTCUSD", "spot", None, None, "spot"), ("1000PEPEUSDT", "perpetual", "1000PEPE", "USDT", "linear"),
            ("BTCUSD", "perpetual", "BTC", "USD", "inverse"), ("BTCPERP", "perpetual", "BTC", "USDC", None),
            ("BTCUSDC", "perpetual", None, None, "linear"), ("BTC-28MAR25", "future", None, "FUTURE", None)]
    assert [tuple(r) for r in got] == want


def test_time_texts(spark):
    prepare(spark)
    texts = ["2024-01-01", "2024-01-01T12:00:00", "2024-01-01 12:00:00", "2024-01-01T12:00:00Z",
             "2024-01-01T12:00:00+02:00", "2024-01-01T12:00:00-01:30", "2024-13-01", "yesterday", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fn.request_time(F.col("t"))).collect()]
    assert got == [ts(2024, 1, 1), ts(2024, 1, 1, 12), ts(2024, 1, 1, 12), ts(2024, 1, 1, 12), ts(2024, 1, 1, 10),
                   ts(2024, 1, 1, 13, 30), None, None, None]
    iso = ["2024-01-01T00:00:00.999Z", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00.5+02:00",
           "2024-01-01T00:00:00", "2024-01-01", "2024-01-01T00:00:00.000+00:00"]
    df = spark.createDataFrame([(t,) for t in iso], "t string")
    got = [r[0] for r in df.select(fn.iso_seconds(F.col("t"))).collect()]
    assert got == [ts(2024, 1, 1), ts(2024, 1, 1), ts(2023, 12, 31, 22), ts(2024, 1, 1), None, ts(2024, 1, 1)]
    sheet = ["2024-01-05 08:00:00", "2024-01-05T08:00:00Z", "45296.3333333333", "2024-01-05T08:00:00", "--", None]
    df = spark.createDataFrame([(t,) for t in sheet], "t string")
    got = [r[0] for r in df.select(fn.sheet_time(F.col("t"))).collect()]
    assert got == [ts(2024, 1, 5, 8), ts(2024, 1, 5, 8), ts(2024, 1, 5, 8), None, None, None]


def test_numbers(spark):
    texts = ["1", "-2.5", "1.00E-04", "NaN", "inf", "", "-", "1.2.3", "-1e999", " 1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fn.finite_double(F.col("t"))).collect()]
    assert got == [1.0, -2.5, 1e-4, None, None, None, None, None, None, None, None]
    ints = spark.createDataFrame([("12",), ("1.0",), ("99999999999999999999",), ("x",)], "t string")
    assert [r[0] for r in ints.select(fn.int64(F.col("t"))).collect()] == [12, None, None, None]


def _windows(spark, rows):
    return spark.createDataFrame(rows, "request_id long, asset_type string, data_type string, freq string, "
                                       "symbol string, window_start timestamp, window_end timestamp")


def test_units(spark):
    prepare(spark)
    w = _windows(spark, [
        (1, "spot", "trades", None, "A", ts(2024, 2, 28), ts(2024, 3, 1)),
        (2, "spot", "trades", None, "A", ts(2024, 1, 1, 12), ts(2024, 1, 3, 6)),
        (3, "spot", "trades", None, "A", ts(2024, 1, 5), ts(2024, 1, 5)),
        (4, "spot", "klines", "1d", "A", ts(2023, 12, 31, 23), ts(2024, 2, 1)),
    ])
    days = units.daily_units(w.filter("data_type = 'trades'")).orderBy("request_id", "day").collect()
    assert [(r.request_id, r.day) for r in days] == [
        (1, dt.date(2024, 2, 28)), (1, dt.date(2024, 2, 29)), (1, dt.date(2024, 3, 1)),
        (2, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, dt.date(2024, 1, 5))]
    whole = units.whole_days(w.filter("request_id = 2")).collect()
    assert [r.period_start for r in whole] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    months = units.monthly_units(w.filter("request_id = 4")).orderBy("month").collect()
    assert [r.month for r in months] == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def test_effective_windows(spark):
    prepare(spark)
    requests = spark.createDataFrame(
        [(1, "contract", "trades", ["X"], None, None, None, None),
         (2, "contract", "trades", ["X"], "2024-01-01", "2024-03-01", None, None),
         (3, "contract", "trades", ["X"], "2024-02-15", None, None, None),
         (4, "contract", "klines", ["X"], "2023-01-01", "2023-02-01", "1d", None)],
        "request_id long, asset_type string, data_type string, symbols array<string>, start_date string, "
        "end_date string, freq string, quote_currency string")
    instruments = spark.createDataFrame(
        [(None, "contract", "X", "perpetual", ts(2023, 6, 1), ts(2024, 2, 1), None, None, None)],
        "filter_quote string, asset_type string, id string, type string, start_date timestamp, "
        "end_date timestamp, base string, quote string, category string")
    symbols = req.requested_symbols(requests, instruments)
    checks = req.request_checks(requests, symbols, AS_OF)
    assert all(r.valid for r in checks.collect())
    eff = req.effective_windows(symbols, AS_OF)
    got = sorted((r.request_id, r.window_start, r.window_end) for r in eff.collect())
    assert got == [(1, ts(2023, 6, 1), ts(2024, 2, 1)), (2, ts(2024, 1, 1), ts(2024, 2, 1))]


def _page(fetch_id, page_no, bars, month=dt.date(2024, 1, 1), body=None):
    if body is None:
        body = json.dumps({"retCode": 0, "result": {"list": bars}})
    return (fetch_id, "spot", "BTCUSDT", "60m", month, page_no, dt.datetime(2024, 2, 2, 0, 0, page_no), body)


PAGE_SCHEMA = ("fetch_id long, asset_type string, symbol string, freq string, unit_month date, page_no int, "
               "fetched_at timestamp, body string")


def test_kline_pages(spark):
    """Bars are start:close offsets from the month start; the range is the month."""
    prepare(spark)
    lo = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1000)
    hi = int(dt.datetime(2024, 2, 1, tzinfo=UTC).timestamp() * 1000)

    def bar(start, close):
        return [str(start), "1", "2", "0.5", str(close), "3", "4"]

    pages = spark.createDataFrame([
        _page(1, 0, [bar(lo + 2000, 20), bar(lo + 1000, 10), bar(lo + 2000, 21), bar(lo - 500, 5)]),
        _page(1, 1, [bar(hi, 50), bar(lo + 3000, 30), bar(lo + 2000, 22)]),
        _page(1, 1, [bar(hi, 50), bar(lo + 3000, 30), bar(lo + 2000, 22)]),
        _page(2, 0, [bar(lo, 1), [str(lo + 1), "NaN", "1", "1", "1", "1", "1"], [str(lo + 2), "1", "1"]]),
        _page(2, 1, [], body='{"retCode":10006,"result":{}}'),
        _page(3, 0, []),
    ], PAGE_SCHEMA)
    batch = kline_batch(pages)
    kept = sorted((r.fetch_id, r.start_ms - lo, r.close) for r in batch.kept.collect())
    assert kept == [(1, 1000, 10.0), (1, 2000, 20.0), (1, 3000, 30.0), (2, 0, 1.0)]
    status = {r.fetch_id: (r.status, r.n_bars, r.n_pages) for r in batch.status.collect()}
    assert status == {1: ("ok", 3, 2), 2: ("failed", 0, 2), 3: ("empty", 0, 1)}
    parsed = parse_pages(pages)
    rejects = sorted((r.fetch_id, r.page_no, r.pos, r.reason) for r in
                     kline_ops.rejects(parsed, kline_ops.type_bars(scan_bars(parsed))).collect())
    assert rejects == [(2, 0, 1, "bad_value"), (2, 0, 2, "missing"), (2, 1, None, "no_list")]
    progress = {(r.fetch_id, r.page_no): (r.n_bars, r.new_bars, r.last_start - lo if r.last_start else None,
                                          r.ends)
                for r in kline_ops.page_progress(parsed, scan_bars(parsed)).collect()}
    assert progress[(1, 0)] == (4, 2, 2000, False)
    assert progress[(1, 1)] == (3, 1, hi - lo, True)
    walk = {r.fetch_id: (r.pages_read, r.bars_kept, r.final_cursor, r.stop)
            for r in kline_ops.cursor_walk(parsed, scan_bars(parsed)).collect()}
    assert walk[1] == (2, 3, hi + 1, "reached_end")
    assert walk[3] == (0, 0, lo, "empty_page")


def test_refresh_actions(spark):
    prepare(spark)
    inv = spark.createDataFrame([
        ("spot", "klines", "A", "60m", dt.date(2024, 1, 1), 10, ts(2024, 2, 2)),
        ("spot", "klines", "A", "60m", dt.date(2024, 2, 1), 10, ts(2024, 2, 20)),
        ("spot", "klines", "A", "60m", dt.date(2024, 3, 1), 10, ts(2024, 3, 10)),
    ], "asset_type string, data_type string, symbol string, freq string, period_start date, length long, "
       "modified_at timestamp")
    units_df = spark.createDataFrame([("spot", "A", "60m", dt.date(2023, 12, 1)), ("spot", "A", "60m", dt.date(2024, 1, 1)),
                                      ("spot", "A", "60m", dt.date(2024, 2, 1)), ("spot", "A", "60m", dt.date(2024, 3, 1))],
                                     "asset_type string, symbol string, freq string, month date")
    plain = {r.month.month: r.action for r in lake_plans.refresh_actions(units_df, inv, AS_OF, False).collect()}
    partial = {r.month.month: r.action for r in lake_plans.refresh_actions(units_df, inv, AS_OF, True).collect()}
    assert plain == {12: "fetch", 1: "skip", 2: "skip", 3: "refresh"}
    assert partial == {12: "fetch", 1: "skip", 2: "refresh", 3: "refresh"}


def test_fetch_outcomes(spark):
    rows = [(i, url, ts(2024, 1, 1, 0, i), status) for i, (url, status) in enumerate([
        ("https://a.example/spot/X/X_2024-01-01.csv.gz", 200), ("https://a.example/spot/X/X_2024-01-02.csv.gz", 404),
        ("https://b.example/v5/market/kline?symbol=X", 404), ("https://b.example/v5/market/kline?symbol=X", 429),
        ("https://b.example/x/funding-rate-list-export", None), ("https://b.example/x/funding-rate-list-export", 403),
        ("https://c.example/other", 501)])]
    df = spark.createDataFrame(rows, "attempt_id long, url string, requested_at timestamp, http_status int")
    got = [(r.data_type, r.outcome) for r in fetch_ops.classify(df).orderBy("attempt_id").collect()]
    assert got == [("trades", "success"), ("trades", "missing"), ("klines", "failed"), ("klines", "retryable"),
                   ("fundingrate", "retryable"), ("fundingrate", "failed"), ("unknown", "failed")]
    retry = fetch_ops.retry_manifest(fetch_ops.classify(df)).collect()
    assert [(r.url, r.attempts) for r in retry] == [("https://b.example/v5/market/kline?symbol=X", 2)]


def test_quote_check():
    import pytest

    with pytest.raises(ValueError):
        cat.check_quote("spot", "USD")
    cat.check_quote("contract", "USD")


def test_trade_lines_are_parsed_once_however_they_are_filtered(spark):
    """Parsing repeated in every filter took most of a load's time. The lines are made up for the test."""
    archive, landed = "trading/BTCUSD/BTCUSD2024-01-01.csv.gz", dt.datetime(2024, 1, 2)
    times = ["1704067200.1234567", "1704067200.", "1704067200", "1.7040672e9", "99999999999999", "999999999999.5", "1,2"]
    rows = [(archive, landed, k, f"{t},BTCUSD,Buy,1,2,x,id{k},1,1,1") for k, t in enumerate(times, start=2)]
    parsed = parse_contract_lines(spark.createDataFrame(rows, "archive string, landed_at timestamp, line_no int, line string"))
    valid = parsed.filter("reason IS NULL").selectExpr("line_no", "unix_micros(event_time) AS micros", "date", "symbol")
    start, day = 1_704_067_200_000_000, dt.date(2024, 1, 1)
    assert sorted(map(tuple, valid.collect())) == [
        (k, m, day, "BTCUSD") for k, m in enumerate([start + 123_456, start, start, start, None, 999_999_999_999_500_000], start=2)]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") - plan.count("split(archive") == 1
