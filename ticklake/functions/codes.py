"""Frequency codes and bar buckets as Column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import FIXED_WIDTH_US, FREQ_CODES


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def freq_code(freq: Column) -> Column:
    """The service interval code of a frequency (case-sensitive); null for anything else."""
    return F.try_element_at(_literal_map(FREQ_CODES), freq)


def fixed_width_us(freq: Column) -> Column:
    """Width in microseconds of a fixed-width frequency; null for 1w, 1M and unknown text."""
    return F.try_element_at(_literal_map(FIXED_WIDTH_US), freq)


def bucket_start(ts: Column, freq: Column) -> Column:
    """Start of the half-open UTC bucket holding ts.

    Fixed widths align to the epoch, weeks start on Monday 00:00 and months are
    calendar months. Unknown frequencies give null.
    """
    us = F.unix_micros(ts)
    width = fixed_width_us(freq)
    return (
        F.when(freq == "1w", F.date_trunc("week", ts))
        .when(freq == "1M", F.date_trunc("month", ts))
        .when(width.isNotNull(), F.timestamp_micros(us - F.pmod(us, width)))
    )


def bucket_start_for(ts: Column, freq: str) -> Column:
    """bucket_start for a frequency known when the plan is built."""
    if freq == "1w":
        return F.date_trunc("week", ts)
    if freq == "1M":
        return F.date_trunc("month", ts)
    width = FIXED_WIDTH_US[freq]
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))
