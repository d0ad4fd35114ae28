"""Sinks replace whole units, are idempotent, and keep one sorted file per kline unit."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ticklake.jobs.ingest import LakeLayout, ingest_klines, kline_batch
from ticklake.session import prepare
from ticklake.sources import sinks
from ticklake.sources.tables import read_table
from tests.compare import same_rows


def test_klines_sink_round_trip_and_replace(spark, mid_dir, scratch):
    prepare(spark)
    klines = kline_batch(read_table(spark, mid_dir, "kline_pages")).klines
    path = os.path.join(scratch, "klines")
    sinks.write_klines(klines, path)
    sinks.write_klines(klines, path)
    back = sinks.read_klines(spark, path).select(*klines.columns)
    ok, why = same_rows(back.toPandas(), klines.toPandas())
    assert ok, why
    units = sinks.with_kline_partitions(klines).select("asset_type", "interval_code", "month", "symbol").distinct()
    for u in units.collect():
        folder = os.path.join(path, f"asset_type={u.asset_type}", f"interval_code={u.interval_code}",
                              f"month={u.month}", f"symbol={u.symbol}")
        files = glob.glob(os.path.join(folder, "*.parquet"))
        assert len(files) == 1
        stamps = pq.read_table(files[0]).column("timestamp").to_pylist()
        assert stamps == sorted(stamps)
    one = sinks.with_kline_partitions(klines).select("asset_type", "interval_code", "month", "symbol").first()
    first_unit = sinks.with_kline_partitions(klines).filter(
        (F.col("asset_type") == one.asset_type) & (F.col("interval_code") == one.interval_code)
        & (F.col("month") == one.month) & (F.col("symbol") == one.symbol))
    sinks.write_klines(first_unit.limit(1).drop("interval_code", "month"), path)
    after = sinks.read_klines(spark, path)
    assert after.count() == klines.count() - first_unit.count() + 1


def test_trades_sink_idempotent(spark, small_dir, scratch):
    from ticklake.operators import trades as trade_ops
    from ticklake.sources.trades import parse_spot_lines

    prepare(spark)
    lines = read_table(spark, small_dir, "spot_trade_lines")
    chosen = trade_ops.first_archives(trade_ops.archives(lines))
    rows = trade_ops.rows_of(parse_spot_lines(lines), chosen).filter(F.col("reason").isNull())
    path = os.path.join(scratch, "trades")
    sinks.write_trades(rows, path)
    sinks.write_trades(rows, path)
    cols = ["symbol", "date", "line_no", "id", "timestamp", "price", "volume", "side", "event_time"]
    ok, why = same_rows(sinks.read_trades(spark, path).select(*cols).toPandas(), rows.select(*cols).toPandas())
    assert ok, why


def test_ingest_klines_writes_rejects_and_ledger(spark, mid_dir, scratch):
    lake = LakeLayout(scratch)
    out = ingest_klines(spark, read_table(spark, mid_dir, "kline_pages"), lake)
    assert out.count() > 0
    ledger = spark.read.parquet(lake.ledger)
    assert set(r.status for r in ledger.collect()) <= {"ok", "empty", "failed"}
    assert spark.read.parquet(lake.rejects("klines")).count() > 0
