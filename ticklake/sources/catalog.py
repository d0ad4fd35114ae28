"""Instrument catalog documents flattened to one row per symbol entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_SCHEMA = (
    "struct<datasets: struct<symbols: array<struct<id: string, type: string, "
    "availableSince: string, availableTo: string>>>>"
)


def scan_catalog(catalog_docs: DataFrame) -> DataFrame:
    """One row per entry of ``datasets.symbols`` in array order, raw text fields kept.

    Columns: asset_type, pos, id, type, available_since, available_to, fetched_at.
    Nothing is dropped here; filler entries at the head stay.
    """
    entries = catalog_docs.select(
        F.col("market").alias("asset_type"),
        "fetched_at",
        F.posexplode(F.from_json("doc", CATALOG_SCHEMA)["datasets"]["symbols"]).alias("pos", "entry"),
    )
    return entries.select(
        "asset_type",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.id").alias("id"),
        F.col("entry.type").alias("type"),
        F.col("entry.availableSince").alias("available_since"),
        F.col("entry.availableTo").alias("available_to"),
        "fetched_at",
    )


def scan_history(catalog_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successive catalog documents as (versions, entries).

    ``versions`` has one row per readable document with the snapshot before and after
    it in its market; documents that are no JSON or lack the symbol list are passed
    over. ``entries`` has the columns of :func:`scan_catalog` and snapshot_id.
    """
    docs = catalog_history.dropDuplicates(["market", "snapshot_id"]).select(
        F.col("market").alias("asset_type"), "snapshot_id", "fetched_at",
        F.from_json("doc", CATALOG_SCHEMA)["datasets"]["symbols"].alias("symbols"),
    ).filter(F.col("symbols").isNotNull())
    order = Window.partitionBy("asset_type").orderBy("fetched_at", "snapshot_id")
    versions = docs.select("asset_type", "snapshot_id", "fetched_at").select(
        "asset_type", "snapshot_id", F.lag("snapshot_id").over(order).alias("previous_id"),
        F.lead("snapshot_id").over(order).alias("next_id"))
    entries = docs.select("asset_type", "snapshot_id", F.posexplode("symbols").alias("pos", "entry")).select(
        "asset_type", "snapshot_id", F.col("pos").cast("int").alias("pos"), F.col("entry.id").alias("id"),
        F.col("entry.type").alias("type"), F.col("entry.availableSince").alias("available_since"),
        F.col("entry.availableTo").alias("available_to"))
    return versions, entries
