"""Trade archives: which archive loads each symbol-day, rejects, duplicates and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import archive_date, archive_symbol

SPOT_FIELDS = ["id", "timestamp", "price", "volume", "side"]
CONTRACT_FIELDS = ["timestamp", "line_symbol", "side", "size", "price", "tick_direction", "trd_match_id",
                   "gross_value", "home_notional", "foreign_notional"]


def with_unit(df: DataFrame) -> DataFrame:
    """Add the symbol and date that each row's ``archive`` names.

    Exploded from an array of one, they are computed once a row, and filters on them stay above
    whatever ``df`` does. Spark would otherwise move such filters down to every line of an archive.
    """
    parts = F.struct(archive_symbol(F.col("archive")).alias("symbol"), archive_date(F.col("archive")).alias("date"))
    return df.select("*", F.explode(F.array(parts)).alias("_parts")).select(*df.columns, "_parts.*")


def archives(lines: DataFrame) -> DataFrame:
    """One row per landed archive: symbol, date and when it landed (earliest line)."""
    return with_unit(lines.groupBy("archive").agg(F.min("landed_at").alias("landed_at")))


def first_archives(archive_rows: DataFrame) -> DataFrame:
    """The archive that loads each (symbol, date): earliest landed_at, then smaller name.

    A day re-landed later under the other name form is loaded only once.
    """
    return archive_rows.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull()).groupBy("symbol", "date") \
        .agg(F.min(F.struct("landed_at", "archive")).alias("_first")) \
        .select("symbol", "date", F.col("_first.archive").alias("archive"), F.col("_first.landed_at").alias("landed_at"))


def first_archive_counts(lines: DataFrame, parse) -> DataFrame:
    """Valid lines of the archive that loads each (symbol, date): symbol, date, n_rows."""
    valid = parse(lines).filter(F.col("reason").isNull()).groupBy("archive").agg(F.count(F.lit(1)).alias("n_rows"))
    return first_archives(archives(lines)).join(valid, "archive", "left").select(
        "symbol", "date", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def rows_of(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parsed lines of the chosen archives only."""
    return parsed.join(chosen.select("archive"), "archive", "left_semi")


def rejects(spot: DataFrame, contract: DataFrame) -> DataFrame:
    """Bad lines of both markets with archive, line number, raw text and reason."""
    cols = ["market", "archive", "line_no", "line", "reason"]
    s = spot.filter(F.col("reason").isNotNull()).withColumn("market", F.lit("spot")).select(*cols)
    c = contract.filter(F.col("reason").isNotNull()).withColumn("market", F.lit("contract")).select(*cols)
    return s.unionByName(c)


def duplicates(spot: DataFrame, contract: DataFrame) -> DataFrame:
    """Trades present more than once: copies, archives holding them, and whether all agree."""
    s = spot.filter(F.col("reason").isNull()).select(
        F.lit("spot").alias("market"), "symbol", F.col("id").cast("string").alias("trade_id"), "archive",
        F.to_json(F.struct(*SPOT_FIELDS)).alias("_content"),
    )
    c = contract.filter(F.col("reason").isNull()).select(
        F.lit("contract").alias("market"), "symbol", F.col("trd_match_id").alias("trade_id"), "archive",
        F.to_json(F.struct(*CONTRACT_FIELDS)).alias("_content"),
    )
    g = s.unionByName(c).groupBy("market", "symbol", "trade_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("archive").alias("n_archives"),
        (F.min("_content") == F.max("_content")).alias("same_content"),
    )
    return g.filter(F.col("n_copies") > 1)


def late(spot: DataFrame, contract: DataFrame) -> DataFrame:
    """Valid trades whose UTC event date differs from their archive's date."""
    cols = ["market", "archive", "line_no", "event_time", "date"]
    s = spot.filter(F.col("reason").isNull()).withColumn("market", F.lit("spot")).select(*cols)
    c = contract.filter(F.col("reason").isNull()).withColumn("market", F.lit("contract")).select(*cols)
    both = s.unionByName(c).withColumn("days_off", F.datediff(F.to_date("event_time"), F.col("date")))
    return both.filter(F.col("days_off") != 0)


def one_table(spot: DataFrame, contract: DataFrame) -> DataFrame:
    """Valid trades of both markets in one shape; repeated lines and second landings stay."""
    cols = ["archive", "market", "symbol", "date", "trade_id", "event_time", "side", "price", "size"]
    s = spot.withColumn("market", F.lit("spot")).withColumn("trade_id", F.col("id").cast("string")).withColumn(
        "size", F.col("volume"))
    c = contract.withColumn("market", F.lit("contract")).withColumn("trade_id", F.col("trd_match_id"))
    valid = F.col("reason").isNull()
    return s.filter(valid).select(*cols).unionByName(c.filter(valid).select(*cols))
