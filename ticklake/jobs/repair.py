"""Recovery of a lake whose ledger is lost and whose files may be cut short.

The listing of the lake's own files says what is stored: a unit whose files all hold
bytes. The ledger is rebuilt from it, and an ordinary load then brings back the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import klines as kline_ops
from ..session import prepare, settled
from ..sources.lake import list_files, table_units
from .ingest import UNIT_COLUMNS, LakeLayout, load_klines, load_trades, note, stored_rows


def found_units(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """One row per unit with files: found is ``damaged`` if any is empty, else ``stored``; modified_at is the latest."""
    return table_units(list_files(spark, lake.root)).groupBy(*UNIT_COLUMNS).agg(
        F.when(F.min("length") == 0, "damaged").otherwise("stored").alias("found"),
        F.max("modified_at").alias("modified_at"))


def reload_damaged(spark: SparkSession, kline_pages: DataFrame, spot_lines: DataFrame, contract_lines: DataFrame,
                   lake: LakeLayout) -> DataFrame:
    """Rebuild the ledger from the lake's files and load what is damaged or missing from the landed rows.

    Only those units are written, each as a whole. Returns one row per unit that holds rows
    afterwards: the unit, found (stored or damaged, null where it had no files) and n_rows. The
    ledger takes the time a unit's files were written for that of its fetch. A second run finds all stored.
    Lines and pages of units that are stored for good are not parsed again.
    """
    prepare(spark)
    found = settled(found_units(spark, lake), "found_units")
    intact = found.filter(F.col("found") == "stored")
    # Only files that can be read are counted: the tables still hold the damaged ones.
    note(intact.join(stored_rows(spark, lake).withColumnsRenamed({c: f"_{c}" for c in UNIT_COLUMNS}), _same_unit(), "left").select(
        *UNIT_COLUMNS, F.lit("ok").alias("status"), "n_rows", F.col("modified_at").alias("fetched_at"),
        F.lit(None).cast("string").alias("source")), lake)
    load_trades(spark, spot_lines, "spot", lake)
    load_trades(spark, contract_lines, "contract", lake)
    load_klines(spark, kline_pages.join(_final_months(intact), kline_ops.UNIT, "left_anti"), lake)
    held = settled(stored_rows(spark, lake), "reloaded_units").withColumnsRenamed({c: f"_{c}" for c in UNIT_COLUMNS})
    return held.join(found, _same_unit(), "left").select(
        *[F.col(f"_{c}").alias(c) for c in UNIT_COLUMNS], "found", "n_rows")


def _final_months(intact: DataFrame) -> DataFrame:
    """Kline months whose files were written after the month ended; others may still gain bars."""
    return intact.filter((F.col("data_type") == "klines") & (
        F.col("modified_at") >= F.add_months("period_start", 1).cast("timestamp"))).select(
        "asset_type", "symbol", "freq", F.col("period_start").alias("unit_month"))


def _same_unit():
    same = F.lit(True)
    for c in UNIT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return same
