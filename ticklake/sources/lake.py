"""Inventory of units already stored in a lake, parsed from a listing of its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import DEFAULT_LAKE_ROOT, FREQ_CODES

_SEG = r"[^/._][^/]*"  # a path segment that is neither hidden nor temporary


def inventory(lake_files: DataFrame, root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """One row per recognised lake file, zero-length files included.

    Recognised layouts under ``root``:
    ``<market>/trades/<day>/<SYMBOL>[_]<day>.parquet`` (both days equal),
    ``<market>/klines/<freq>/<SYMBOL>_kline_<yyyy-MM>.parquet`` and
    ``contract/funding_rates/<name>.parquet``. Hidden files, temporary folders
    and anything else are ignored.
    Columns: path, asset_type, data_type, symbol, freq, period_start, length, modified_at.
    """
    r = root.rstrip("/").replace(".", r"\.")
    trades = rf"^{r}/(spot|contract)/trades/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/([^/._][^/]*?)_?([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.parquet$"
    klines = rf"^{r}/(spot|contract)/klines/({_SEG})/([^/._][^/]*)_kline_([0-9]{{4}}-[0-9]{{2}})\.parquet$"
    funding = rf"^{r}/(contract)/funding_rates/([^/._][^/]*)\.parquet$"
    path = F.col("path")

    def g(p: str, i: int):
        return F.regexp_extract(path, p, i)

    is_trades = path.rlike(trades) & (g(trades, 2) == g(trades, 4))
    is_klines = path.rlike(klines)
    is_funding = path.rlike(funding)
    name = g(funding, 2)
    funding_symbol = F.when(name.contains("_"), F.regexp_extract(name, r"^(.*)_[^_]*$", 1)).otherwise(name)
    parsed = lake_files.select(
        "path",
        F.when(is_trades, g(trades, 1)).when(is_klines, g(klines, 1)).when(is_funding, F.lit("contract"))
        .alias("asset_type"),
        F.when(is_trades, F.lit("trades")).when(is_klines, F.lit("klines")).when(is_funding, F.lit("fundingrate"))
        .alias("data_type"),
        F.when(is_trades, g(trades, 3)).when(is_klines, g(klines, 3)).when(is_funding, funding_symbol)
        .alias("symbol"),
        F.when(is_klines, g(klines, 2)).alias("freq"),
        F.when(is_trades, F.try_to_date(g(trades, 2), "yyyy-MM-dd"))
        .when(is_klines, F.try_to_date(F.concat(g(klines, 4), F.lit("-01")), "yyyy-MM-dd"))
        .alias("period_start"),
        "length",
        "modified_at",
    )
    recognised = F.col("data_type").isNotNull() & (
        (F.col("data_type") == "fundingrate") | F.col("period_start").isNotNull()
    )
    return parsed.filter(recognised)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modified_at) of every Parquet file below ``root``; nothing is read but the listing.

    Hidden files and those of unfinished writes are left out. Scans pass over empty files, so
    these come from the names that Spark's driver lists for any scan, with a null modified_at.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(root)
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string").select(_decoded("name").alias("path"))
    held = files.select("path", "length", F.col("modificationTime").alias("modified_at"))
    # Listed names may write file:/// where scans write file:/.
    names, held = (df.withColumn("_key", F.regexp_replace("path", "^file:/+", "/")) for df in (names, held))
    return names.join(held.drop("path"), "_key", "left").select(
        "path", F.coalesce("length", F.lit(0)).alias("length"), "modified_at")


def _decoded(column: str) -> Column:
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))


def table_units(files: DataFrame) -> DataFrame:
    """The units that files of the partitioned trades and klines tables belong to, one row a file.

    Columns: asset_type, data_type, symbol, freq, period_start, length, modified_at. Files of
    other tables, rejects and the ledger are ignored.
    """
    trades = r"/(spot|contract)_trades/date=([0-9-]{10})/symbol=([^/]+)/[^/]+$"
    klines = r"/klines/asset_type=([^/]+)/interval_code=([^/]+)/month=([0-9-]{7})/symbol=([^/]+)/[^/]+$"
    freqs = F.create_map(*[F.lit(x) for freq, code in FREQ_CODES.items() for x in (code, freq)])
    path = F.when(~F.col("path").contains("/rejects/"), _decoded("path"))

    def part(pattern: str, group: int):
        return F.nullif(F.regexp_extract("_path", pattern, group), F.lit(""))

    is_trades = F.col("_path").rlike(trades)
    return files.withColumn("_path", path).filter(is_trades | F.col("_path").rlike(klines)).select(
        F.coalesce(part(trades, 1), part(klines, 1)).alias("asset_type"),
        F.when(is_trades, "trades").otherwise("klines").alias("data_type"),
        F.coalesce(part(trades, 3), part(klines, 4)).alias("symbol"),
        F.try_element_at(freqs, part(klines, 2)).alias("freq"),
        F.coalesce(part(trades, 2), F.concat(part(klines, 3), F.lit("-01"))).cast("date").alias("period_start"),
        "length", "modified_at")
