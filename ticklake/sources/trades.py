"""Landed trade archive lines read by position into typed rows, bad lines flagged.

Fields go by position, never by header name, so an extra or missing field is
reported (``field_count``) instead of silently shifting every later column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import archive_date, archive_symbol, epoch_seconds_text_to_ts, finite_double, int64, millis_to_ts

SPOT_FIELD_COUNT = 5
CONTRACT_FIELD_COUNT = 10


def _data_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    """Drop each archive's header (line 1) and blank lines; split the rest into trimmed fields.

    Lines may carry the symbol and date of their archive; without them each line's archive name is taken apart.
    """
    named = {"symbol": archive_symbol(F.col("archive")), "date": archive_date(F.col("archive"))}
    line = F.col("line")
    text = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_text", text)
        .filter(F.trim(F.col("_text")) != "")
        .withColumn("_f", F.split(F.col("_text"), ",", -1))
        .withColumns({"_n": F.size("_f")} | {f"_f{i}": F.trim(F.get("_f", F.lit(i))) for i in range(n_fields)})
        .withColumns({name: part for name, part in named.items() if name not in lines.columns})
    )


def _parsed_once(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``_v``, a struct of values.

    Exploded from an array of one, the struct is computed once a line. Spark would otherwise
    repeat the parsing in each filter on what comes out of it, and again for every output column.
    """
    return df.withColumn("_v", F.explode(F.array(F.struct(*[v.alias(name) for name, v in values.items()]))))


def _field(i: int) -> Column:
    return F.col(f"_f{i}")


def _typed(names: Iterable[str]) -> list[Column]:
    return [F.when(F.col("reason").isNull(), F.col(f"_v.{name}")).alias(name) for name in names]


def parse_spot_lines(lines: DataFrame) -> DataFrame:
    """Typed spot trades: id, timestamp (epoch ms), price, volume, side, plus ``reason``.

    A valid line has exactly five fields: two 64-bit integers, two finite
    decimals and a non-empty side (case kept). Invalid rows keep null typed fields.
    Also carries archive, landed_at, line_no, line, symbol, date and event_time.
    """
    values = {
        "id": int64(_field(0)),
        "timestamp": int64(_field(1)),
        "price": finite_double(_field(2)),
        "volume": finite_double(_field(3)),
        "side": F.when(_field(4) != "", _field(4)),
    }
    df = _parsed_once(_data_lines(lines, SPOT_FIELD_COUNT), values)
    bad_value = F.lit(False)
    for name in values:
        bad_value = bad_value | F.col(f"_v.{name}").isNull()
    reason = F.when(F.col("_n") != SPOT_FIELD_COUNT, F.lit("field_count")).when(bad_value, F.lit("bad_value"))
    df = df.withColumn("reason", reason)
    return df.select(
        "archive", "landed_at", "line_no", "line", "symbol", "date",
        *_typed(values),
        "reason",
    ).withColumn("event_time", millis_to_ts(F.col("timestamp")))


def parse_contract_lines(lines: DataFrame) -> DataFrame:
    """Typed contract trades with the ten contract columns, plus ``reason``.

    The timestamp is epoch seconds as decimal text; ``event_time`` is its exact
    value truncated to microseconds. Text fields are kept as given.
    """
    values = {
        "timestamp": finite_double(_field(0)),
        "line_symbol": F.when(_field(1) != "", _field(1)),
        "side": F.when(_field(2) != "", _field(2)),
        "size": finite_double(_field(3)),
        "price": finite_double(_field(4)),
        "tick_direction": _field(5),
        "trd_match_id": _field(6),
        "gross_value": finite_double(_field(7)),
        "home_notional": finite_double(_field(8)),
        "foreign_notional": finite_double(_field(9)),
    }
    df = _parsed_once(_data_lines(lines, CONTRACT_FIELD_COUNT), values | {"event_time": epoch_seconds_text_to_ts(_field(0))})
    bad_value = F.lit(False)
    for name in values:
        if name not in ("tick_direction", "trd_match_id"):
            bad_value = bad_value | F.col(f"_v.{name}").isNull()
    reason = F.when(F.col("_n") != CONTRACT_FIELD_COUNT, F.lit("field_count")).when(bad_value, F.lit("bad_value"))
    df = df.withColumn("reason", reason)
    return df.select(
        "archive", "landed_at", "line_no", "line", "symbol", "date",
        *_typed([*values, "event_time"]),
        "reason",
    )
