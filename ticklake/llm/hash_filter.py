"""A bitmap of 64-bit hashes of fixed size, which tells tasks what need not be shuffled.

It can hold hashes that were never put in, so an exact step has to follow. More
hashes only make it less selective.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1 MB, whatever the corpus holds.
FILTER_BITS = 1 << 23

# Bits that Spark gathers in one row.
_ROW_BITS = 32768


def hash_bits(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """The bitmap of a column of hashes. ``bits`` is a power of two."""
    slot = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    out = np.zeros(bits // 8, np.uint8)
    for r in hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        low = (r.part - 1) * _ROW_BITS // 8
        out[low:low + _ROW_BITS // 8] = np.frombuffer(r.bits, np.uint8)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put in."""
    slot = hashes.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
