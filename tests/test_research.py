"""Value bars, turnover, hourly features and crossovers, worked by hand on made-up trades."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticklake.functions import exact_notional
from ticklake.operators import research
from ticklake.session import prepare

TRADES = ("market string, symbol string, id_num long, id_text string, event_time timestamp, price double, size double, "
          "notional decimal(28,8), side string")
START = dt.datetime(2024, 1, 1)


def _trades(spark, rows):
    """rows: (symbol, hours after the start, price, notional, side)."""
    prepare(spark)
    return spark.createDataFrame([("contract", s, k, None, START + dt.timedelta(hours=h), float(p), 1.0, Decimal(n), side)
                                  for k, (s, h, p, n, side) in enumerate(rows)], TRADES)


def test_exact_notional(spark):
    rows = spark.createDataFrame([("0.000000015", None), ("0.1", "3"), ("0.00005", "0.0001"), ("1e-3", "2E3"), ("3000000000", "2")],
                                 "a string, b string")
    got = rows.select(exact_notional(F.col("a")).alias("one"), exact_notional(F.col("a"), F.col("b")).alias("two")).collect()
    assert got[0].one == Decimal("0.00000002") and got[0].two is None
    assert [r.two for r in got[1:]] == [Decimal("0.3"), Decimal("0.00000001"), Decimal(2), Decimal(6_000_000_000)]


def test_notional_bars(spark):
    trades = _trades(spark, [("A", 0, 5, "10", "buy"), ("A", 0, 7, "1", "buy"), ("A", 30, 6, "1", "buy"), ("Z", 0, 1, "0", "buy"),
                             ("Z", 1, 2, "0", "buy")])
    got = {(r.symbol, r.bar): (r.open, r.close, r.notional, r.n_trades) for r in research.notional_bars(trades, 4).collect()}
    assert got == {("A", 0): (5, 5, 10, 1), ("A", 3): (7, 6, 2, 2), ("Z", 0): (1, 2, 0, 2)}


def test_asset_turnover(spark):
    day = START.date()
    volumes = spark.createDataFrame(
        [("spot", s, day, float(n), v) for s, n, v in (("BTCUSDT", 1000, 100.0), ("ETHBTC", 2, 0.1), ("BTCEUR", 5, 50.0),
                                                      ("XEUR", 3, None), ("YZZZ", 9, 1.0), ("NOPAIR", 9, 1.0))],
        "market string, symbol string, day date, quote_notional double, vwap double")
    instruments = spark.createDataFrame(
        [("spot", b and b + q or "NOPAIR", b, q) for b, q in (("BTC", "USDT"), ("ETH", "BTC"), ("BTC", "EUR"), ("X", "EUR"),
                                                             ("Y", "ZZZ"), (None, None))],
        "asset_type string, id string, base string, quote string")
    got = {r.base: (r.n_pairs, r.n_unconverted, r.turnover_usdt, r.place) for r in
           research.asset_turnover(volumes, instruments).collect()}
    assert got == {"BTC": (2, 0, 1010, 1), "ETH": (1, 0, 200, 2), "X": (1, 0, 6, 3), "Y": (1, 1, 0, 4)}


def test_hourly_features(spark):
    trades = _trades(spark, [("A", 0, 100, "1", "buy"), ("A", 1, 110, "1", "sell"), ("A", 1.5, 120, "1", "buy"), ("A", 2, 60, "1", "sell"),
                             ("A", 24, 50, "1", "sell")])
    funding = spark.createDataFrame(
        [("A", START + dt.timedelta(hours=2), 0.2, 3), ("A", START + dt.timedelta(hours=2), 0.1, 2), ("B", START, 9.0, 1)],
        "export_symbol string, timestamp timestamp, fundingrate double, row_no int")
    got = {(r.start - START).total_seconds() / 3600: tuple(r)[3:] for r in research.hourly_features(trades, funding).collect()}
    near = pytest.approx
    assert got == {0: (100, None, None, None, 1, None, near(0.2)), 1: (120, near(0.2), None, None, 0.5, 0.1, near(-0.5)),
                   2: (60, near(-0.5), None, near(0.7 / 2 ** 0.5), 0, 0.1, None),
                   24: (50, None, near(-0.5), near(0.7 / 2 ** 0.5), 0, 0.1, None)}


def test_crossover_backtest(spark):
    prices = {0: 1, 1: 2, 3: 4, 4: 0, 5: 2, 6: 1}  # a day is missing, and a price of 0 is passed over
    trades = _trades(spark, [("A", 24 * d, p, "1", "buy") for d, p in prices.items()] + [("B", 0, 1, "1", "buy"), ("B", 24, 1, "1", "buy")])
    got = research.crossover_backtest(trades, (1,), (2,)).collect()
    # Steps 2 -> 4 and 4 -> 2 are held, 2 -> 1 is not.
    assert [tuple(r) for r in got] == [("contract", "A", 1, 2, 3, 2, 0.0, 0.5)]
