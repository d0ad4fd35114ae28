"""Archive names, request URLs and lake paths as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import DEFAULT_API_BASE, DEFAULT_ARCHIVE_BASE, DEFAULT_LAKE_ROOT, KLINE_PAGE_SIZE

# Landed trade archive: <dir>/<SYMBOL>/<SYMBOL>[_]<yyyy-MM-dd>.csv.gz
ARCHIVE_PATTERN = r"^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$"


def _archive_parts(archive: Column) -> Column:
    return F.split(archive, "/", -1)


def _archive_ok(archive: Column) -> Column:
    parts = _archive_parts(archive)
    name = F.get(parts, 2)
    return (F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "") & name.endswith(".csv.gz") \
        & (F.length(name) >= 17)


def archive_symbol(archive: Column) -> Column:
    """Symbol of a landed trade archive ``<dir>/<SYMBOL>/<SYMBOL>[_]<yyyy-MM-dd>.csv.gz``: its folder name."""
    return F.when(_archive_ok(archive) & archive_date(archive).isNotNull(), F.get(_archive_parts(archive), 1))


def archive_date(archive: Column) -> Column:
    """UTC date of a landed trade archive, from the ten characters before ``.csv.gz``."""
    day = F.substring(archive, -17, 10)
    return F.when(_archive_ok(archive) & day.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def trade_archive_url(market: Column, symbol: Column, day: Column, base: str = DEFAULT_ARCHIVE_BASE,
                      spot_underscore: bool = True) -> tuple[Column, Column, Column]:
    """(url, file_name, date_text) of a symbol-day trade archive on the archive service.

    Spot archives live under ``spot/<SYMBOL>/`` and by default use the documented
    ``<SYMBOL>_<date>`` name; contract archives live under ``trading/<SYMBOL>/``.
    """
    date_text = F.date_format(day, "yyyy-MM-dd")
    spot_sep = "_" if spot_underscore else ""
    is_spot = market == "spot"
    file_name = F.when(is_spot, F.concat(symbol, F.lit(spot_sep), date_text, F.lit(".csv.gz"))).otherwise(
        F.concat(symbol, date_text, F.lit(".csv.gz"))
    )
    folder = F.when(is_spot, F.lit("spot")).otherwise(F.lit("trading"))
    url = F.concat_ws("/", F.lit(base.rstrip("/")), folder, symbol, file_name)
    return url, file_name, date_text


def _param(name: str, value: Column) -> Column:
    # Spark writes a space as "+", which only form data reads as one.
    text = F.replace(F.url_encode(value.cast("string")), F.lit("+"), F.lit("%20"))
    return F.when(value.isNotNull(), F.concat(F.lit(name + "="), text))


def kline_request_url(category: Column, symbol: Column, interval: Column, start_ms: Column,
                      base: str = DEFAULT_API_BASE, limit: int = KLINE_PAGE_SIZE) -> Column:
    """Kline request URL; a null parameter is left out together with its name."""
    query = F.concat_ws(
        "&",
        _param("category", category),
        _param("symbol", symbol),
        _param("interval", interval),
        _param("start", start_ms),
        _param("limit", F.lit(limit)),
    )
    return F.concat(F.lit(base.rstrip("/") + "/v5/market/kline?"), query)


def unit_path(market: Column, data_type: Column, symbol: Column, freq: Column, period_start: Column,
              root: str = DEFAULT_LAKE_ROOT) -> Column:
    """Lake file of a work unit; funding files are named by the server, so they get null."""
    root = root.rstrip("/")
    day = F.date_format(period_start, "yyyy-MM-dd")
    month = F.date_format(period_start, "yyyy-MM")
    trades = F.concat(F.lit(root + "/"), market, F.lit("/trades/"), day, F.lit("/"), symbol, day, F.lit(".parquet"))
    klines = F.concat(F.lit(root + "/"), market, F.lit("/klines/"), freq, F.lit("/"), symbol, F.lit("_kline_"), month,
                      F.lit(".parquet"))
    return F.when(data_type == "trades", trades).when(data_type == "klines", klines)


def url_basename(url: Column) -> Column:
    """Last segment of a URL's path; query and fragment are ignored."""
    return F.substring_index(F.try_parse_url(url, F.lit("PATH")), "/", -1)


def export_file_name(url: Column) -> Column:
    """Stored funding file name: the URL basename with .xlsx changed to .parquet."""
    name = url_basename(url)
    stem = name.substr(F.lit(1), F.length(name) - F.lit(len(".xlsx")))
    return F.when(name.endswith(".xlsx"), F.concat(stem, F.lit(".parquet"))).otherwise(name)
