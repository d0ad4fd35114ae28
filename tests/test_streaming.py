"""Incremental loaders end where the batch jobs end, across micro-batches and a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ticklake import queries
from ticklake.jobs.ingest import REJECTED_LINES_SCHEMA, LakeLayout
from ticklake.session import prepare
from ticklake.sources.sinks import read_trades
from ticklake.sources.tables import SCHEMAS, read_table
from ticklake.sources.trades import parse_spot_lines
from ticklake.streaming import trades as trade_stream
from ticklake.streaming.trades import stream_spot_trades
from tests.compare import same_rows


def _land(df, unit, time_col, folder, n_files):
    df.repartitionByRange(n_files, time_col, unit).write.mode("append").parquet(folder)


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_spot_trades_stream_with_restart(spark, small_dir, scratch):
    prepare(spark)
    lines = read_table(spark, small_dir, "spot_trade_lines")
    cut = lines.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    landing, lake, ckpt = (os.path.join(scratch, n) for n in ("landing", "lake", "ckpt"))
    schema = SCHEMAS["spot_trade_lines"]
    inventory = queries._inventory(spark, small_dir)
    _land(lines.filter(F.col("landed_at") >= cut), "archive", "landed_at", landing, 3)
    stream_spot_trades(spark, _stream(spark, schema, landing), inventory, LakeLayout(lake), ckpt)
    _land(lines.filter(F.col("landed_at") < cut), "archive", "landed_at", landing, 3)
    got = stream_spot_trades(spark, _stream(spark, schema, landing), inventory, LakeLayout(lake), ckpt)
    want = queries.ingest_spot_trades(spark, small_dir)
    ok, why = same_rows(got.toPandas(), want.select(*got.columns).toPandas())
    assert ok, why


def test_first_landing_without_valid_lines_takes_its_day_over(spark, scratch):
    """Made-up archives: a trade lands, and later the archive that had landed first, with a bad line only."""
    prepare(spark)
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "lake", "ckpt"))
    inventory = queries.inventory(spark.createDataFrame([], SCHEMAS["lake_files"]))
    header = "id,timestamp,price,volume,side"
    landed = [("spot/XUSDT/XUSDT_2024-01-01.csv.gz", dt.datetime(2024, 1, 3), "1,1704067200000,1,2,buy"),
              ("spot/XUSDT/XUSDT2024-01-01.csv.gz", dt.datetime(2024, 1, 2), "broken")]
    held = []
    for archive, at, line in landed:
        rows = [(archive, at, 1, header), (archive, at, 2, line)]
        spark.createDataFrame(rows, SCHEMAS["spot_trade_lines"]).coalesce(1).write.mode("append").parquet(landing)
        got = stream_spot_trades(spark, _stream(spark, SCHEMAS["spot_trade_lines"], landing), inventory,
                                 LakeLayout(table), ckpt)
        rejected = read_trades(spark, LakeLayout(table).rejects("spot_trades"), REJECTED_LINES_SCHEMA)
        held.append((got.count(), rejected.count()))
    assert held == [(1, 0), (0, 1)]


def _bar_lines(spark, archive, at, millis):
    rows = [(archive, at, 1, "id,timestamp,price,volume,side", "spot"), (archive, at, 2, f"7,{millis},1,2,buy", "spot")]
    return spark.createDataFrame(rows, "archive string, landed_at timestamp, line_no int, line string, market string")


def test_trade_stream_parses_lines_once(spark, scratch, monkeypatch):
    """Counts the made-up lines that reach the parser, though valid and bad ones are stored apart."""
    prepare(spark)
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def passed(line):
        parsed.add(1)
        return line

    monkeypatch.setattr(trade_stream, "parse_spot_lines", lambda df: parse_spot_lines(
        df.withColumn("line", passed.asNondeterministic()("line"))))
    landing, at = os.path.join(scratch, "landing"), dt.datetime(2024, 1, 3)
    rows = [("spot/XUSDT/XUSDT_2024-01-01.csv.gz", at, k, line) for k, line in enumerate(
        ("id,timestamp,price,volume,side", "1,1704067200000,1,2,buy", "broken"), start=1)]
    spark.createDataFrame(rows, SCHEMAS["spot_trade_lines"]).coalesce(1).write.parquet(landing)
    trade_stream.stream_trades(spark, _stream(spark, SCHEMAS["spot_trade_lines"], landing), "spot",
                               LakeLayout(os.path.join(scratch, "lake")), os.path.join(scratch, "ckpt"))
    assert parsed.value == 3
