"""Kline pages: typing, range filter, first-arrival deduplication, fetch status and walks.

All per-fetch work is keyed by ``fetch_id``. A fetch covers one symbol-month at one
frequency, so its pages (at most ~45 of 1,000 bars) bound every group and window
here, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import finite_double, fixed_width_us, int64, lit_ts

MEASURES = ["open", "high", "low", "close", "volume", "turnover"]
UNIT = ["asset_type", "symbol", "freq", "unit_month"]

# Epoch milliseconds a timestamp can hold (years 0001 to 9999).
_MS_MIN, _MS_MAX = -62135596800000, 253402300799999


def month_bounds_ms(unit_month: Column) -> tuple[Column, Column]:
    """[lo, hi) of a unit month in epoch milliseconds."""
    lo = F.unix_millis(unit_month.cast("timestamp"))
    hi = F.unix_millis(F.add_months(unit_month, 1).cast("timestamp"))
    return lo, hi


def type_bars(bars: DataFrame) -> DataFrame:
    """Typed bars: start as epoch ms and UTC timestamp, six finite doubles, and ``reason``.

    reason is null when all seven values parse, ``missing`` when one is absent and
    ``bad_value`` otherwise; rejected rows keep null typed fields. Exploded from an
    array of one, the values are parsed once a bar. Spark would otherwise repeat the
    parsing in the reason, in every output column and in each filter on them.
    """
    start = int64(F.col("start_time"))
    start = F.when(start.between(_MS_MIN, _MS_MAX), start)
    values = {"start_ms": start, **{m: finite_double(F.col(m)) for m in MEASURES}}
    parsed = bars.withColumn("_v", F.explode(F.array(F.struct(*[v.alias(name) for name, v in values.items()]))))
    missing = F.lit(False)
    for c in ["start_time", *MEASURES]:
        missing = missing | F.col(c).isNull()
    bad = F.lit(False)
    for name in values:
        bad = bad | F.col(f"_v.{name}").isNull()
    typed = parsed.withColumn("reason", F.when(missing, F.lit("missing")).when(bad, F.lit("bad_value")))

    def kept(name: str) -> Column:
        return F.when(F.col("reason").isNull(), F.col(f"_v.{name}")).alias(name)

    cols = [kept(c) if c in MEASURES else F.col(c) for c in bars.columns]
    return typed.select(*cols, "reason", kept("start_ms")).withColumn("timestamp", F.timestamp_millis("start_ms"))


def in_month(df: DataFrame, start_ms: Column) -> DataFrame:
    """Bars whose start lies in [unit month start, next month start)."""
    lo, hi = month_bounds_ms(F.col("unit_month"))
    return df.filter((start_ms >= lo) & (start_ms < hi))


def range_filter(bars: DataFrame) -> DataFrame:
    """Raw bars with an integer start inside the fetching unit's month; repeats stay."""
    df = bars.withColumn("start_ms", int64(F.col("start_time")))
    return in_month(df.filter(F.col("start_ms").isNotNull()), F.col("start_ms"))


def first_arrivals(typed: DataFrame) -> DataFrame:
    """Valid, in-month bars, one per (fetch_id, start): the smallest (page_no, pos) wins."""
    valid = in_month(typed.filter(F.col("reason").isNull()), F.col("start_ms"))
    w = Window.partitionBy("fetch_id", "start_ms").orderBy("page_no", "pos")
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def fetch_status(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Per fetch: unit, earliest fetched_at, pages, status (ok, empty, failed), kept bars, chosen.

    ``pages`` is the parsed distinct pages and ``kept`` the first arrivals. The
    chosen fetch of a unit is its latest ok fetch (ties: larger fetch_id).
    """
    per_fetch = pages.groupBy("fetch_id").agg(
        *[F.first(c).alias(c) for c in UNIT],
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.min(F.col("has_list").cast("int")).alias("_all_lists"),
    )
    counts = kept.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_n"))
    df = per_fetch.join(counts, "fetch_id", "left")
    failed = F.col("_all_lists") == 0
    n = F.coalesce(F.col("_n"), F.lit(0))
    status = F.when(failed, F.lit("failed")).when(n == 0, F.lit("empty")).otherwise(F.lit("ok"))
    df = df.withColumn("status", status).withColumn("n_bars", F.when(failed, F.lit(0)).otherwise(n).cast("bigint"))
    ok_rank = Window.partitionBy(*UNIT).orderBy(
        (F.col("status") == "ok").desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    chosen = (F.row_number().over(ok_rank) == 1) & (F.col("status") == "ok")
    return df.withColumn("chosen", chosen).select(
        "fetch_id", *UNIT, "fetched_at", "n_pages", "status", "n_bars", "chosen"
    )


def chosen_bars(kept: DataFrame, status: DataFrame) -> DataFrame:
    """Bars of each unit's chosen fetch: the stored klines."""
    chosen = status.filter("chosen").select("fetch_id")
    return kept.join(chosen, "fetch_id", "left_semi")


KLINE_COLUMNS = ["asset_type", "freq", "symbol", "timestamp", *MEASURES]


def rejects(pages: DataFrame, typed: DataFrame) -> DataFrame:
    """Bars that cannot be typed, plus one ``no_list`` row per page without a bar list."""
    bad_bars = typed.filter(F.col("reason").isNotNull()).select("fetch_id", "page_no", "pos", "start_time", "reason")
    no_list = pages.filter(~F.col("has_list")).select(
        "fetch_id", "page_no", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("start_time"),
        F.lit("no_list").alias("reason"),
    )
    return bad_bars.unionByName(no_list)


def _page_stats(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Per distinct page: n_bars, new_bars, last_start, lo, hi and a non-empty-list flag."""
    starts = bars.select("fetch_id", "page_no", "unit_month", int64(F.col("start_time")).alias("start_ms")) \
        .filter(F.col("start_ms").isNotNull())
    last = starts.groupBy("fetch_id", "page_no").agg(F.max("start_ms").alias("last_start"))
    first_seen = in_month(starts, F.col("start_ms")).groupBy("fetch_id", "start_ms").agg(
        F.min("page_no").alias("page_no"))
    new = first_seen.groupBy("fetch_id", "page_no").agg(F.count(F.lit(1)).cast("int").alias("new_bars"))
    lo, hi = month_bounds_ms(F.col("unit_month"))
    return (
        pages.select("fetch_id", "page_no", "unit_month", "has_list",
                     F.coalesce(F.size("bars"), F.lit(0)).cast("int").alias("_size"))
        .withColumn("n_bars", F.greatest(F.col("_size"), F.lit(0)))
        .withColumn("nonempty", F.col("has_list") & (F.col("n_bars") > 0))
        .withColumn("lo", lo).withColumn("hi", hi)
        .join(last, ["fetch_id", "page_no"], "left")
        .join(new, ["fetch_id", "page_no"], "left")
        .withColumn("new_bars", F.coalesce(F.col("new_bars"), F.lit(0)))
        .withColumn("next_cursor", F.col("last_start") + 1)
    )


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def page_progress(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """The sequential page walk's progress per landed page, computed for every page at once."""
    stats = _page_stats(pages, bars)
    order = Window.partitionBy("fetch_id").orderBy("page_no")
    cursor = F.when(F.col("page_no") == 0, F.col("lo")).otherwise(F.lag("next_cursor").over(order))
    df = stats.withColumn("cursor", cursor)
    ends = (~F.col("nonempty")) | (F.col("new_bars") == 0) | _false_if_null(F.col("last_start") < F.col("cursor")) \
        | _false_if_null(F.col("next_cursor") >= F.col("hi"))
    return df.select("fetch_id", "page_no", "n_bars", "new_bars", "last_start", "next_cursor", ends.alias("ends"))


def cursor_walk(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Where the sequential walk over each fetch's pages stops, and what it keeps.

    The walk reads pages in page_no order from cursor = month start; it stops on
    an empty page (before reading it), a page with no new bar, a page behind the
    cursor, or once the cursor passes the month end; else it runs out of pages.
    """
    stats = _page_stats(pages, bars)
    order = Window.partitionBy("fetch_id").orderBy("page_no")
    df = stats.withColumn("cursor", F.coalesce(F.lag("next_cursor").over(order), F.col("lo")))
    df = df.withColumn("cursor", F.when(F.row_number().over(order) == 1, F.col("lo")).otherwise(F.col("cursor")))
    stop = (
        F.when(~F.col("nonempty"), F.lit("empty_page"))
        .when(F.col("new_bars") == 0, F.lit("no_new"))
        .when(_false_if_null(F.col("last_start") < F.col("cursor")), F.lit("behind_cursor"))
        .when(_false_if_null(F.col("next_cursor") >= F.col("hi")), F.lit("reached_end"))
    )
    df = df.withColumn("stop", stop).withColumn(
        "_stop_page", F.min(F.when(F.col("stop").isNotNull(), F.col("page_no"))).over(Window.partitionBy("fetch_id"))
    )
    at_stop = F.col("page_no") == F.col("_stop_page")
    read = F.col("_stop_page").isNull() | (F.col("page_no") < F.col("_stop_page")) | (
        at_stop & (F.col("stop") != "empty_page"))
    last_cursor = F.when(at_stop & (F.col("stop") == "reached_end"), F.col("next_cursor")).when(
        at_stop, F.col("cursor"))
    walked = df.groupBy("fetch_id").agg(
        F.sum(read.cast("int")).cast("int").alias("pages_read"),
        F.sum(F.when(read, F.col("new_bars")).otherwise(0)).cast("bigint").alias("bars_kept"),
        F.max(F.when(at_stop, F.col("stop"))).alias("_stop"),
        F.max(last_cursor).alias("_stop_cursor"),
        F.max_by(F.coalesce(F.col("next_cursor"), F.col("cursor")), F.col("page_no")).alias("_end_cursor"),
    )
    return walked.select(
        "fetch_id", "pages_read", "bars_kept",
        F.coalesce(F.col("_stop_cursor"), F.col("_end_cursor")).alias("final_cursor"),
        F.coalesce(F.col("_stop"), F.lit("out_of_pages")).alias("stop"),
    )


def page_union(bars: DataFrame) -> DataFrame:
    """Each fetch's bar arrays as one ordered stream: seq ranks (page_no, pos) from 1."""
    w = Window.partitionBy("fetch_id").orderBy("page_no", "pos")
    return bars.select("fetch_id", "page_no", "pos", F.row_number().over(w).cast("bigint").alias("seq"), "start_time")


def sorted_units(klines: DataFrame) -> DataFrame:
    """Stored bars numbered by start within each (asset_type, freq, symbol, month)."""
    month = F.date_format("timestamp", "yyyy-MM")
    w = Window.partitionBy("asset_type", "freq", "symbol", "_month").orderBy("timestamp")
    return klines.withColumn("_month", month).select(
        "asset_type", "freq", "symbol", F.col("_month").alias("month"), "timestamp",
        F.row_number().over(w).cast("int").alias("seq"),
    )


def _starts(last: Column) -> Column:
    """Bar starts a unit should have up to ``last``; null for an unknown frequency."""
    start = F.col("unit_month").cast("timestamp")
    width = fixed_width_us(F.col("freq"))
    first_monday = F.next_day(F.date_sub(F.col("unit_month"), 1), "Mon").cast("timestamp")
    fixed = F.transform(F.sequence(F.unix_micros(start), F.unix_micros(last), width), lambda us: F.timestamp_micros(us))
    weekly = F.sequence(first_monday, last, F.expr("INTERVAL 7 DAYS"))
    return (
        F.when(F.col("freq") == "1M", F.when(start <= last, F.array(start)))
        .when(F.col("freq") == "1w", F.when(first_monday <= last, weekly))
        .when(width.isNotNull(), F.when(start <= last, fixed))
    )


def _month_last() -> Column:
    return F.add_months(F.col("unit_month"), 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")


def gaps(status: DataFrame, klines: DataFrame) -> DataFrame:
    """Expected bar starts of each chosen unit, up to its fetch time, that have no bar.

    Fixed widths step from the month start; weeks are Mondays 00:00 UTC; a month
    has one bar at its start. Unknown frequencies expect nothing.
    """
    units = status.filter("chosen").select(*UNIT, "fetched_at")
    starts = _starts(F.least(F.col("fetched_at"), _month_last()))
    expected = units.select(*UNIT, F.explode(starts).alias("missing_start"))
    have = klines.select("asset_type", "freq", "symbol", F.col("timestamp").alias("missing_start"))
    return expected.join(have, ["asset_type", "freq", "symbol", "missing_start"], "left_anti").select(
        "asset_type", "freq", "symbol", "unit_month", "missing_start"
    )


def month_audit(status: DataFrame, klines: DataFrame) -> DataFrame:
    """Per stored month: bars due over the whole month, held and missing, gaps, and if fetched after its end.

    A gap is an unbroken run of missing starts. For an unknown frequency what is due,
    missing and the gaps are null.
    """
    units = status.filter("chosen")
    due = units.select(*UNIT, F.explode(_starts(_month_last())).alias("timestamp"))
    have = klines.select("asset_type", "freq", "symbol", "timestamp", F.lit(False).alias("_missing"))
    # A unit has at most 44,640 one-minute starts, so ordering one in a task is bounded.
    order = Window.partitionBy(*UNIT).orderBy("timestamp")
    marked = due.join(have, ["asset_type", "freq", "symbol", "timestamp"], "left").withColumn(
        "_missing", F.coalesce("_missing", F.lit(True)))
    opens = F.col("_missing") & ~F.lag("_missing", 1, False).over(order)
    counts = marked.withColumn("_opens", opens).groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("n_expected"), F.count_if("_missing").alias("n_missing"),
        F.count_if("_opens").alias("n_gaps"))
    after_end = F.col("fetched_at") >= F.add_months("unit_month", 1).cast("timestamp")
    return units.join(counts, UNIT, "left").select(
        *UNIT, "n_expected", F.col("n_bars").alias("n_held"), "n_missing", "n_gaps", after_end.alias("fetched_after_end"))


def month_bounds(pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct landed units with their UTC month start, next month start and ended flag."""
    units = pages.select(*UNIT).distinct()
    nxt = F.add_months(F.col("unit_month"), 1).cast("timestamp")
    return units.select(
        *UNIT, F.col("unit_month").cast("timestamp").alias("month_start"), nxt.alias("next_month_start"),
        (lit_ts(as_of) >= nxt).alias("ended"),
    )
