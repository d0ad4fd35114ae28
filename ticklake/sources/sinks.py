"""Partitioned Parquet tables of the lake: writers that replace whole units, and readers.

Every writer uses dynamic partition overwrite, so writing a unit replaces only
that unit's partition and writing the same rows twice changes nothing. Readers
always supply the schema, partition columns included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import freq_code
from .tables import read_or_empty

SPOT_TRADES_SCHEMA = (
    "line_no int, id bigint, timestamp bigint, price double, volume double, side string, event_time timestamp, "
    "date date, symbol string"
)
CONTRACT_TRADES_SCHEMA = (
    "line_no int, timestamp double, line_symbol string, side string, size double, price double, "
    "tick_direction string, trd_match_id string, gross_value double, home_notional double, "
    "foreign_notional double, event_time timestamp, date date, symbol string"
)
KLINES_SCHEMA = (
    "freq string, timestamp timestamp, open double, high double, low double, close double, volume double, "
    "turnover double, asset_type string, interval_code string, month string, symbol string"
)
FUNDING_SCHEMA = "timestamp timestamp, symbol string, fundingrate double, export_symbol string"

# Lines of a symbol-day that one task writes.
BLOCK_LINES = 1 << 20

TRADE_PARTITIONS = ["date", "symbol"]
KLINE_PARTITIONS = ["asset_type", "interval_code", "month", "symbol"]
FUNDING_PARTITIONS = ["export_symbol"]


def _replace_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def write_trades(trades: DataFrame, path: str, schema: str = SPOT_TRADES_SCHEMA,
                 emptied: DataFrame | None = None) -> None:
    """Store trades, or rejected lines of archives, by (date, symbol), rows in line order.

    Rows are dealt by symbol-day and block of lines: small symbol-days are in one file
    each, and a hot one is split over several tasks. Unlike ranges, this needs no sample
    of the rows, which would parse their lines a second time. The number of tasks is fixed,
    since Spark would otherwise let a single one write the files of all small symbol-days.

    ``emptied`` names symbol-days (date, symbol) that hold no rows any more. Each gets
    one row without a line number, which replaces its old content and which readers drop.
    """
    cols = _columns(schema)
    trades = trades.select(*cols)
    if emptied is not None:
        trades = trades.unionByName(emptied.select("date", "symbol"), allowMissingColumns=True)
    tasks = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _replace_partitions(trades.repartition(tasks, "date", "symbol", F.floor(F.col("line_no") / BLOCK_LINES))
                        .sortWithinPartitions("date", "symbol", "line_no"), path, TRADE_PARTITIONS)


def read_trades(spark: SparkSession, path: str, schema: str = SPOT_TRADES_SCHEMA) -> DataFrame:
    """Stored trades, or rejected lines; no rows before the first load."""
    return read_or_empty(spark, path, schema).filter(F.col("line_no").isNotNull())


def with_kline_partitions(klines: DataFrame) -> DataFrame:
    return klines.withColumn("interval_code", freq_code(F.col("freq"))).withColumn(
        "month", F.date_format("timestamp", "yyyy-MM"))


def write_klines(klines: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Store klines by (market, interval code, month, symbol): one file per unit, sorted by start.

    A unit is one symbol-month at one frequency, at most 44,640 one-minute bars,
    so one task per unit is bounded. The interval code, not the frequency text,
    names the folder, so 1m and 1M never collide on case-insensitive storage.

    ``emptied`` names units (asset_type, symbol, freq, unit_month) that hold no bars
    any more. Each gets one row without a time, which replaces its old content and
    which readers drop.
    """
    df = with_kline_partitions(klines).select(*_columns(KLINES_SCHEMA))
    if emptied is not None:
        df = df.unionByName(emptied.select(
            "asset_type", "symbol", "freq", freq_code(F.col("freq")).alias("interval_code"),
            F.date_format("unit_month", "yyyy-MM").alias("month")), allowMissingColumns=True)
    df = df.repartition(*KLINE_PARTITIONS).sortWithinPartitions(*KLINE_PARTITIONS, "timestamp")
    _replace_partitions(df, path, KLINE_PARTITIONS)


def read_klines(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, KLINES_SCHEMA).filter(F.col("timestamp").isNotNull())


def write_funding(rows: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Store funding rates by exported symbol, replacing that symbol's partition.

    ``emptied`` names symbols (export_symbol) whose export holds no rates any more; one
    row without a time replaces their old content, and readers drop it.
    """
    df = rows.select(*_columns(FUNDING_SCHEMA))
    if emptied is not None:
        df = df.unionByName(emptied.select("export_symbol"), allowMissingColumns=True)
    df = df.repartition(*FUNDING_PARTITIONS)
    _replace_partitions(df, path, FUNDING_PARTITIONS)


def read_funding(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, FUNDING_SCHEMA).filter(F.col("timestamp").isNotNull())


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` an append-only table does not hold yet; nulls equal each other.

    Repeating a load therefore leaves its rejects and its ledger as they were.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    held = read_or_empty(df.sparkSession, path, schema).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_held_{k}"))
    df.join(held, same, "left_anti").write.mode("append").parquet(path)
