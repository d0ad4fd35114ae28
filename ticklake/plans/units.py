"""Work units: windows expanded to symbol-days, symbol-months and kline page requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import KLINE_PAGE_SIZE
from ..functions import fixed_width_us, freq_code, kline_request_url, unit_path



def _one_day():
    return F.expr("INTERVAL 1 DAY")


def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def daily_units(windows: DataFrame) -> DataFrame:
    """Days reached by stepping 24 hours from the window start instant while <= end.

    The time of day is kept while stepping, so the last date is lost when the end's
    time of day is earlier than the start's.
    """
    return windows.select(
        "request_id", "asset_type", "symbol",
        F.explode(F.sequence("window_start", "window_end", _one_day())).alias("_instant"),
    ).withColumn("day", F.to_date("_instant")).drop("_instant")


def _days():
    return F.sequence(F.to_date("window_start"), F.to_date("window_end"), _one_day())


def _months():
    return F.sequence(F.trunc(F.to_date("window_start"), "month"), F.trunc(F.to_date("window_end"), "month"), _one_month())


def whole_days(windows: DataFrame) -> DataFrame:
    """Every UTC date from the start's date to the end's date inclusive, as period_start."""
    return windows.withColumn("period_start", F.explode(_days()))


def monthly_units(windows: DataFrame) -> DataFrame:
    """First day of every UTC month the window touches, as ``month``."""
    return windows.withColumn("month", F.explode(_months()))


def work_manifest(windows: DataFrame) -> DataFrame:
    """Units by dataset: klines by month, trades by whole UTC day, funding once per symbol."""
    kind = F.col("data_type")
    periods = F.when(kind == "klines", _months()).when(kind == "trades", _days()).when(
        kind == "fundingrate", F.array(F.lit(None).cast("date")))
    return windows.select("request_id", "asset_type", "data_type", "symbol", F.when(kind == "klines", F.col("freq")).alias("freq"),
                          "category", F.explode(periods).alias("period_start"))


def kline_page_plan(months: DataFrame, page_size: int = KLINE_PAGE_SIZE) -> DataFrame:
    """Every page request covering each distinct (asset_type, symbol, freq, month).

    Pages start at lo + page_no * page_size * width while < hi. Day, week and month
    frequencies need a single page.
    """
    units = months.select("asset_type", "symbol", "freq", "month", "category").distinct()
    lo = F.unix_millis(F.col("month").cast("timestamp"))
    hi = F.unix_millis(F.add_months(F.col("month"), 1).cast("timestamp"))
    width_ms = fixed_width_us(F.col("freq")) / F.lit(1000)
    single = F.col("freq").isin("1d", "1w", "1M") | width_ms.isNull()
    step_ms = (F.lit(page_size) * width_ms).cast("bigint")
    n_pages = F.when(single, F.lit(1)).otherwise(F.ceil((hi - lo) / step_ms).cast("int"))
    return (
        units.withColumn("_lo", lo)
        .withColumn("_step", F.when(single, F.lit(0)).otherwise(step_ms))
        .withColumn("page_no", F.explode(F.sequence(F.lit(0), n_pages - 1)))
        .select(
            "asset_type", "symbol", "freq", "month", "page_no",
            (F.col("_lo") + F.col("page_no") * F.col("_step")).alias("start_ms"),
            "category",
            freq_code(F.col("freq")).alias("interval_code"),
        )
    )


def with_request_url(plan: DataFrame, base: str | None = None) -> DataFrame:
    kwargs = {} if base is None else {"base": base}
    return plan.withColumn(
        "url", kline_request_url(F.col("category"), F.col("symbol"), F.col("interval_code"), F.col("start_ms"), **kwargs)
    )


def with_unit_path(manifest: DataFrame, root: str | None = None) -> DataFrame:
    kwargs = {} if root is None else {"root": root}
    return manifest.withColumn(
        "path", unit_path(F.col("asset_type"), F.col("data_type"), F.col("symbol"), F.col("freq"),
                          F.col("period_start"), **kwargs)
    )
