"""Time parsing and conversion as Column expressions; the session zone must be UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import HISTORY_START

# Request bounds: a date, or a date and time (T or space) with an optional Z or offset.
REQUEST_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?)?$"

# Catalog listing times: ISO seconds, an optional fraction, then an optional Z or offset.
ISO_SECONDS_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Funding sheet times: wall-clock UTC with a space, or ISO with a trailing Z.
SHEET_WALL_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
SHEET_ISO_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z$"
DAY_SERIAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# Spreadsheet day serials count days from 1899-12-30; that day is this many seconds before the epoch.
DAY_SERIAL_EPOCH_OFFSET_S = 25569 * 86400

# Seconds from the epoch that a timestamp, a 64-bit count of microseconds, can hold.
MAX_EPOCH_S = (1 << 63) // 1_000_000


def _offset_seconds(zone: Column) -> Column:
    """Seconds east of UTC for '', 'Z' or '+hh:mm' / '-hh:mm'."""
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    return F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))


def _local_to_utc(date_part: Column, time_part: Column, zone: Column) -> Column:
    local = F.try_to_timestamp(F.concat_ws(" ", date_part, time_part), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.timestamp_micros(F.unix_micros(local) - _offset_seconds(zone).cast("bigint") * 1_000_000)


def request_time(text: Column) -> Column:
    """UTC instant of a request bound: dates are midnight, naive times UTC, zones converted."""
    p = REQUEST_TIME_PATTERN
    time_part = F.regexp_extract(text, p, 2)
    parsed = _local_to_utc(
        F.regexp_extract(text, p, 1),
        F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part),
        F.regexp_extract(text, p, 3),
    )
    return F.when(text.rlike(p), parsed)


def iso_seconds(text: Column) -> Column:
    """UTC instant of ISO text truncated to the second; a zone after the fraction is honoured."""
    p = ISO_SECONDS_PATTERN
    parsed = _local_to_utc(F.regexp_extract(text, p, 1), F.regexp_extract(text, p, 2), F.regexp_extract(text, p, 4))
    return F.when(text.rlike(p), parsed)


def sheet_time(text: Column) -> Column:
    """UTC instant of a funding sheet time: 'yyyy-MM-dd HH:mm:ss', ISO with Z, or a day serial."""
    def wall(p: str) -> Column:
        return F.try_to_timestamp(
            F.concat_ws(" ", F.regexp_extract(text, p, 1), F.regexp_extract(text, p, 2)),
            F.lit("yyyy-MM-dd HH:mm:ss"),
        )

    days = text.try_cast("decimal(38,12)")
    serial_seconds = F.round(days * F.lit(86400), 0).cast("bigint")
    serial = F.when(F.abs(days) < MAX_EPOCH_S // 86400,
                    F.timestamp_seconds(serial_seconds - F.lit(DAY_SERIAL_EPOCH_OFFSET_S)))
    return (
        F.when(text.rlike(SHEET_WALL_PATTERN), wall(SHEET_WALL_PATTERN))
        .when(text.rlike(SHEET_ISO_PATTERN), wall(SHEET_ISO_PATTERN))
        .when(text.rlike(DAY_SERIAL_PATTERN), serial)
    )


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, truncated toward negative infinity."""
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def epoch_seconds_text_to_ts(text: Column) -> Column:
    """Instant of decimal epoch-seconds text, truncated to microseconds; null where no timestamp can hold it."""
    from .numbers import exact_decimal

    seconds = exact_decimal(text)
    micros = F.floor(seconds * F.lit(1_000_000)).cast("bigint")
    return F.when(F.abs(seconds) < MAX_EPOCH_S, F.timestamp_micros(micros))


def millis_to_ts(ms: Column) -> Column:
    """Instant of epoch milliseconds, null where no timestamp can hold it."""
    return F.when(ms.between(-MAX_EPOCH_S * 1000, MAX_EPOCH_S * 1000), F.timestamp_millis(ms))


def lit_ts(value: dt.datetime) -> Column:
    """A timestamp literal for a datetime (naive values are UTC), independent of any zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def history_start() -> Column:
    return lit_ts(HISTORY_START)


def history_end(as_of: dt.datetime) -> Column:
    """The latest instant with complete history: one day before as_of."""
    return lit_ts(as_of - dt.timedelta(hours=24))
