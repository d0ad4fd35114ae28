"""Whole Arrow text columns as flat numpy arrays: words, hashes of any span, window minima.

Tasks work on chunks of a few megabytes of text, so memory stays bounded
however many rows an Arrow batch holds; a single longer text is one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# The separators between words: space and the characters from tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each begins; nulls are empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str,
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row ranges holding about ``size`` bytes of text each, with their ``flat`` text."""
    for batch in batches:
        data, offsets = flat(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            low, high = offsets[first], offsets[last]
            yield batch.slice(first, last - first), data[low:high], offsets[first:last + 1] - low
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word also ends where its text does.
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for base in (_BASE, _INVERSE):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            grown.append(np.multiply.accumulate(factors))
        if n > 2 * CHUNK_BYTES:
            return grown[0], grown[1]
        _powers = grown[0], grown[1]
    return _powers


class SpanHash:
    """64-bit hashes of any spans of one sequence, each in constant time from running sums."""

    def __init__(self, items: np.ndarray):
        codes = _BYTE_CODES[items] if items.dtype == np.uint8 else items
        powers, self._inverse = _powers_to(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))


def window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys, by doubling."""
    low, span = keys, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(keys) - width + 1], low[width - span:]) if width > span else low


def anchored_runs(grams: np.ndarray, last_start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: runs of consecutive windows that choose the same gram as their anchor.

    ``grams`` holds a hash per position. A window covers ``width`` consecutive
    grams and chooses the smallest, the leftmost of equals, so equal windows
    choose the same gram wherever they stand. ``last_start`` says for each
    position whether a window may start there. Returns the anchor position and
    the first and last window start of each run.
    """
    if len(grams) < width:
        none = np.zeros(0, np.int64)
        return none, none, none
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (window_minimum(keys, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(last_start[:len(anchors)])
    if not len(starts):
        return starts, starts, starts
    chosen = anchors[starts]
    fresh = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return chosen[fresh], starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]
