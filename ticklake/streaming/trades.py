"""Incremental trade loading: each newly landed archive converted once into the trades table.

The stream keeps one small state per symbol-day: the archive that loads it, which
is the first to have landed (earliest landed_at, then smaller name). Lines of any
other archive end there. So a micro-batch looks at the state of the days it
touches and at nothing else, and the end state does not depend on batch
boundaries or arrival order: an archive that landed earlier but arrives later
takes its day over, even if it holds no valid line, and lines that arrive in later
batches are added.

Loaders and streams share the lake's ledger. A day that another run has stored
before the stream first sees it is left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..jobs.ingest import (REJECTED_LINES_SCHEMA, SPOT_TABLE_COLUMNS, LakeLayout, held_trade_days, note,
                           trade_schema)
from ..operators.trades import with_unit
from ..plans.lake import stored_trade_days
from ..session import checkpoint_dir, prepare, settled
from ..sources import sinks
from ..sources.trades import parse_contract_lines, parse_spot_lines
from .common import keyed_state, run_available

_DAY = ["symbol", "date"]
_LINES = "symbol string, date date, archive string, landed bigint, line_no int, line string, before string"


class FirstArchive(StatefulProcessor):
    """Passes on the lines of the archive that loads a symbol-day.

    A last row without a line number names that archive and the one ``before`` this batch.
    Lines of an archive that lost its place within the batch may come along; that row settles them.
    """

    def init(self, handle) -> None:
        self._first = handle.getValueState("first", "landed bigint, archive string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = tuple(self._first.get()) if self._first.exists() else None
        first, touched = before, False
        for chunk in rows:
            landed = chunk[["landed", "archive"]].drop_duplicates()
            best = min(zip(landed["landed"].tolist(), landed["archive"]))
            if first is None or best < first:
                first = best
            lines = chunk[chunk["archive"] == first[1]]
            if len(lines):
                touched = True
                yield lines.assign(before=None)[["symbol", "date", "archive", "landed", "line_no", "line", "before"]]
        if touched:
            if first != before:
                self._first.update(first)
            yield pd.DataFrame({"symbol": [key[0]], "date": [key[1]], "archive": [first[1]], "landed": [first[0]],
                                "line_no": pd.array([None], "Int32"), "line": [None], "before": [before and before[1]]})

    def close(self) -> None:
        pass


def _batch_handler(spark: SparkSession, market: str, stored: DataFrame, lake: LakeLayout):
    parse = parse_spot_lines if market == "spot" else parse_contract_lines
    table, schema = lake.table(f"{market}_trades"), trade_schema(market)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = settled(batch.withColumn("landed_at", F.timestamp_micros("landed")), "trade_stream_batch")
        days = batch.filter(F.col("line_no").isNull()).select(*_DAY, "archive", "landed_at", "before")
        held = stored.unionByName(held_trade_days(spark, market, lake)).distinct().withColumn("_held", F.lit(True))
        days = settled(days.join(held, _DAY, "left").filter(F.col("_held").isNull() | F.col("before").isNotNull())
                       .join(stored, _DAY, "left_anti"), "trade_stream_days")
        parsed = parse(batch.filter(F.col("line_no").isNotNull()).select(*_DAY, "archive", "landed_at", "line_no", "line")
                       .join(days.select("archive"), "archive", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
        grown = days.filter(F.col("archive") == F.col("before")).select(*_DAY)
        taken_over = days.filter(F.col("archive") != F.col("before")).select(*_DAY)

        def replace_days(new: DataFrame, path: str, schema: str) -> DataFrame:
            """Write the days' rows; those of earlier batches stay only if their archive still loads the day."""
            kept = sinks.read_trades(spark, path, schema).join(grown, _DAY, "left_semi")
            rows = settled(new.select(*kept.columns).unionByName(kept).dropDuplicates([*_DAY, "line_no"]),
                           "trade_stream_rows")
            sinks.write_trades(rows, path, schema, taken_over.join(rows, _DAY, "left_anti"))
            return rows

        try:
            rows = replace_days(parsed.filter(F.col("reason").isNull()), table, schema)
            replace_days(parsed.filter(F.col("reason").isNotNull()), lake.rejects(f"{market}_trades"), REJECTED_LINES_SCHEMA)
        finally:
            parsed.unpersist()
        counts = rows.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("n_rows"))
        note(days.join(counts, _DAY, "left").select(
            F.lit(market).alias("asset_type"), F.lit("trades").alias("data_type"), "symbol",
            F.lit(None).cast("string").alias("freq"), F.col("date").alias("period_start"),
            F.when(F.col("n_rows") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
            F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"), F.col("landed_at").alias("fetched_at"),
            F.col("archive").alias("source")), lake)

    return handle


def stream_trades(spark: SparkSession, lines: DataFrame, market: str, lake: LakeLayout, checkpoint: str,
                  stored: DataFrame | None = None) -> None:
    """Load a stream of landed trade lines of one market into the lake until it is drained.

    ``lines`` is a streaming DataFrame of (archive, landed_at, line_no, line), in which all lines
    of an archive share their landed_at. Days of the lake's ledger, and those that ``stored``
    (symbol, date) names, are skipped. Archives whose name holds no symbol and date are ignored.
    """
    prepare(spark)
    checkpoint_dir(spark)
    stored = spark.createDataFrame([], "symbol string, date date") if stored is None else settled(stored, "stored_days")
    keyed = with_unit(lines).select(
        *_DAY, "archive", F.unix_micros("landed_at").alias("landed"), "line_no", "line").dropna(subset=_DAY)
    with keyed_state(spark):
        first = keyed.groupBy(*_DAY).transformWithStateInPandas(FirstArchive(), _LINES, "Update", "None")
        run_available(first.writeStream.outputMode("update").foreachBatch(_batch_handler(spark, market, stored, lake)), checkpoint)


def stream_spot_trades(spark: SparkSession, lines: DataFrame, inventory: DataFrame, lake: LakeLayout,
                       checkpoint: str) -> DataFrame:
    """Stream spot archives (see :func:`stream_trades`), without days that ``inventory`` holds as non-empty files.

    Returns the trades table as it reads back.
    """
    stored = stored_trade_days(inventory).filter(F.col("asset_type") == "spot").select(*_DAY)
    stream_trades(spark, lines, "spot", lake, checkpoint, stored)
    return sinks.read_trades(spark, lake.table("spot_trades")).select(*SPOT_TABLE_COLUMNS)
