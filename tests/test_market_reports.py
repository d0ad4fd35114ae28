"""Catalog changes, month audits, correlations and the funding basis, worked by hand on made-up rows."""

import datetime as dt
import json

import pytest

from ticklake.operators import catalog, klines
from ticklake.session import prepare
from ticklake.sources.catalog import scan_history
from ticklake.sources.tables import SCHEMAS

TRADES = ("market string, symbol string, trade_id string, id_num long, id_text string, event_time timestamp, "
          "price double, size double")


def _trade(market, symbol, n, at, price):
    return (market, symbol, str(n), n, None, at, price, 1.0)


def test_catalog_changes(spark):
    prepare(spark)

    def doc(*entries):
        head = {"id": "SPOT", "type": "spot"}
        rows = [{"id": i, "type": "spot", "availableSince": s, "availableTo": "2024-03-01T00:00:00Z"} for i, s in entries]
        return json.dumps({"datasets": {"symbols": [head, *rows]}})

    old, new = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"
    docs = [doc(("AUSDT", old), ("BUSDT", old), ("CUSDT", old)), "broken", doc(("AUSDT", old), ("BUSDT", new), ("DUSDT", new))]
    rows = [(k, "spot", dt.datetime(2024, 2, k), d) for k, d in enumerate(docs, start=1)]
    got = catalog.changes(*scan_history(spark.createDataFrame(rows, SCHEMAS["catalog_history"]))).collect()
    assert {(r.id, r.snapshot_id, r.previous_id, r.change) for r in got} == {
        ("BUSDT", 3, 1, "changed"), ("CUSDT", 3, 1, "removed"), ("DUSDT", 3, 1, "added")}


def test_month_audit(spark):
    prepare(spark)
    month = dt.date(2024, 1, 1)
    status = spark.createDataFrame(
        [("spot", "X", "1d", month, dt.datetime(2024, 2, 1), 2, True), ("spot", "X", "7d", month, dt.datetime(2024, 1, 9), 1, True)],
        "asset_type string, symbol string, freq string, unit_month date, fetched_at timestamp, n_bars long, chosen boolean")
    held = spark.createDataFrame([("spot", "1d", "X", dt.datetime(2024, 1, d)) for d in (2, 5)],
                                 "asset_type string, freq string, symbol string, timestamp timestamp")
    got = {r.freq: tuple(r)[4:] for r in klines.month_audit(status, held).collect()}
    assert got == {"1d": (31, 2, 29, 3, True), "7d": (None, 1, None, None, False)}
