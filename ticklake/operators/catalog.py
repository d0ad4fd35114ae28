"""Instrument catalog: skip filler entries, clamp listings, parse symbols, filter and deduplicate.

Joins against the catalog carry no hints: Spark broadcasts it when its measured
size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import CATALOG_HEAD_SKIP, QUOTES_BY_MARKET
from ..functions import base_quote, history_end, history_start, iso_seconds, market_category


def skip_head(entries: DataFrame, head: dict[str, int] = CATALOG_HEAD_SKIP) -> DataFrame:
    """Drop the leading filler entries of each market's document, by position only."""
    first_kept = F.lit(0)
    for market, n in head.items():
        first_kept = F.when(F.col("asset_type") == market, F.lit(n)).otherwise(first_kept)
    return entries.filter(F.col("pos") >= first_kept)


def with_listing_times(entries: DataFrame) -> DataFrame:
    """Add since_utc and to_utc: listing times read as ISO seconds in UTC."""
    return entries.withColumn("since_utc", iso_seconds(F.col("available_since"))).withColumn(
        "to_utc", iso_seconds(F.col("available_to"))
    )


def clamp_availability(entries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clamp listings to the history bounds; inverted ranges stay and are flagged.

    start_date = max(since, history start) and end_date = min(to, as_of - 24h); a
    listing time that does not parse leaves the history bound as the value.
    """
    df = entries if "since_utc" in entries.columns else with_listing_times(entries)
    return (
        df.withColumn("start_date", F.greatest(F.col("since_utc"), history_start()))
        .withColumn("end_date", F.least(F.col("to_utc"), history_end(as_of)))
        .withColumn("inverted", F.col("start_date") > F.col("end_date"))
    )


def with_base_quote(entries: DataFrame) -> DataFrame:
    base, quote = base_quote(F.col("id"), F.col("type"))
    return entries.withColumn("base", base).withColumn("quote", quote)


def with_category(entries: DataFrame) -> DataFrame:
    return entries.withColumn("category", market_category(F.col("asset_type"), F.col("id")))


def check_quote(market: str, quote: str | None) -> None:
    """Reject a quote currency the market does not list, before anything is read."""
    if quote is not None and quote not in QUOTES_BY_MARKET.get(market, []):
        raise ValueError(f"quote {quote!r} is not listed for market {market!r}: {QUOTES_BY_MARKET.get(market)}")


def quote_filter(entries: DataFrame, quotes: dict[str, str | None]) -> DataFrame:
    """Keep entries whose parsed quote equals their market's requested quote.

    ``quotes`` maps market to quote; a market mapped to None keeps all its entries.
    Markets not in the mapping give no rows.
    """
    for market, quote in quotes.items():
        check_quote(market, quote)
    cond = F.lit(False)
    for market, quote in quotes.items():
        in_market = F.col("asset_type") == market
        cond = cond | (in_market if quote is None else in_market & (F.col("quote") == quote))
    return entries.filter(cond)


def last_entry_per_id(entries: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the entry with the largest array position, with n_entries."""
    w = Window.partitionBy(*keys).orderBy(F.col("pos").desc())
    return (
        entries.withColumn("_rank", F.row_number().over(w))
        .withColumn("n_entries", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def catalog_entries(scanned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Scanned entries without fillers, with clamped listing, base, quote and category."""
    return with_category(with_base_quote(clamp_availability(skip_head(scanned), as_of)))


INSTRUMENT_COLUMNS = ["asset_type", "id", "type", "start_date", "end_date", "base", "quote"]


def instrument_catalog(entries: DataFrame, quotes: dict[str, str | None] | None = None) -> DataFrame:
    """One normalised instrument per (market, id): the last entry kept by the quote filter."""
    kept = entries if quotes is None else quote_filter(entries, quotes)
    return last_entry_per_id(kept, ["asset_type", "id"]).select(*INSTRUMENT_COLUMNS, "pos", "category")


def instruments_by_quote(entries: DataFrame) -> DataFrame:
    """Instrument catalogs for every quote filter at once, keyed by ``filter_quote``.

    Rows with a null ``filter_quote`` form the unfiltered catalog; the others the
    catalog a request with that quote currency sees. Requests join on
    (asset_type, filter_quote) with null-safe equality.
    """
    none = F.lit(None).cast("string")
    filters = F.when(F.col("quote").isNull(), F.array(none)).otherwise(F.array(none, F.col("quote")))
    seen = entries.withColumn("filter_quote", F.explode(filters))
    return last_entry_per_id(seen, ["asset_type", "filter_quote", "id"]).select(
        "filter_quote", *INSTRUMENT_COLUMNS, "category")


def changes(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Instruments added, removed or changed between successive documents of a market.

    Start, end, base and quote are compared by value, so another notation of the same
    time is no change. Each instrument meets its own next version by key: a document
    is never compared as a whole.
    """
    values = {"start": "since_utc", "end": "to_utc", "base": "base", "quote": "quote"}
    known = last_entry_per_id(with_base_quote(with_listing_times(skip_head(entries))),
                              ["asset_type", "snapshot_id", "id"])
    listed = known.select("asset_type", "snapshot_id", "id",
                          F.struct(*[F.col(c).alias(k) for k, c in values.items()]).alias("value")).join(
        versions, ["asset_type", "snapshot_id"])
    none = F.lit(None).cast(listed.schema["value"].dataType)
    later = listed.filter(F.col("previous_id").isNotNull()).select(
        "asset_type", "snapshot_id", "id", "previous_id", none.alias("old"), F.col("value").alias("new"))
    earlier = listed.filter(F.col("next_id").isNotNull()).select(
        "asset_type", F.col("next_id").alias("snapshot_id"), "id", F.col("snapshot_id").alias("previous_id"),
        F.col("value").alias("old"), none.alias("new"))
    pairs = later.unionByName(earlier).groupBy("asset_type", "snapshot_id", "id").agg(
        F.max("previous_id").alias("previous_id"), F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        ~F.col("old").eqNullSafe(F.col("new")), "changed")
    sides = [F.col(f"{side}.{k}").alias(f"{side}_{k}") for k in values for side in ("old", "new")]
    return pairs.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        F.col("asset_type").alias("market"), "snapshot_id", "id", "previous_id", "change", *sides)
