"""Landed kline API pages unnested to one raw row per bar array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = "struct<result: struct<list: array<array<string>>>>"
# For pages whose list holds something else besides arrays: every element as it stands.
MIXED_PAGE_SCHEMA = "struct<result: struct<list: array<string>>>"
BAR_FIELDS = ["start_time", "open", "high", "low", "close", "volume", "turnover"]
ENVELOPE = ["fetch_id", "asset_type", "symbol", "freq", "unit_month", "page_no", "fetched_at"]


def distinct_pages(kline_pages: DataFrame) -> DataFrame:
    """Pages landed twice count once; copies share (fetch_id, page_no)."""
    return kline_pages.dropDuplicates(["fetch_id", "page_no"])


def parse_pages(kline_pages: DataFrame) -> DataFrame:
    """Distinct pages with their bar list parsed.

    ``bars`` is the page's ``result.list`` (null when the body is not JSON or has
    no list) and ``has_list`` says whether the list was there. An element that is not
    an array is a null bar, and leaves the others of its page as they are. Exploded
    from an array of one, the list is parsed once a page, whatever reads or filters it.
    """
    mixed = F.transform(F.from_json("body", MIXED_PAGE_SCHEMA)["result"]["list"],
                        lambda element: F.from_json(element, "array<string>"))
    bars = F.coalesce(F.from_json("body", PAGE_SCHEMA)["result"]["list"], mixed)
    parsed = distinct_pages(kline_pages).select(*ENVELOPE, F.explode(F.array(F.struct(bars.alias("bars")))).alias("_page"))
    return parsed.select(*ENVELOPE, "_page.bars").withColumn("has_list", F.col("bars").isNotNull())


def scan_bars(pages: DataFrame) -> DataFrame:
    """One row per inner array of each page's list, with its 0-based position.

    ``pages`` is the output of :func:`parse_pages`. The seven bar elements are
    kept as text; missing elements are null and extra ones are ignored. List
    elements that are no arrays give no row.
    """
    exploded = pages.select(*ENVELOPE, F.posexplode("bars").alias("pos", "bar")).filter(F.col("bar").isNotNull())
    return exploded.select(
        *ENVELOPE,
        F.col("pos").cast("int").alias("pos"),
        *[F.get(F.col("bar"), i).alias(name) for i, name in enumerate(BAR_FIELDS)],
    )
