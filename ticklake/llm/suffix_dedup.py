"""Removal of long byte strings that stand earlier in a corpus, by suffix arrays in levels.

Runs of windows that need a look (see ``repeats``) are dealt out by their
anchor gram and arrive in document order. Each batch of them gets a suffix
array, which is merge-scanned against the existing levels for strings of the
threshold length; what is new becomes a level of its own, and levels of about
equal size are merged, so a partition keeps only logarithmically many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import Unit, hot_grams, keyed, merged, run_arrays, runs_by_document, spans_by_document, with_runs
from .text_arrays import SpanHash, flat

MIN_BYTES = 100

# Places in one suffix array before it is merged into the levels.
BATCH_PLACES = 200_000


class SuffixLevels:
    """Sorted arrays of suffixes, each cut at the match length, in geometrically growing sizes."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def known(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the given sorted suffixes some level holds."""
        found = np.zeros(len(suffixes), dtype=bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            found |= level[at] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Take in sorted new suffixes as a level, merging levels until each is twice the next."""
        if not len(suffixes):
            return
        self.levels.append(suffixes)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            both = np.concatenate([self.levels.pop(), last])
            both.sort(kind="stable")
            self.levels.append(both)


def _split(text: np.ndarray, gram: int, start: int, count: int, unit: Unit) -> Iterator[tuple[int, int, int]]:
    """(key, start, count): a run of a very frequent gram in pieces that few others meet.

    A piece holds the windows with about the same distance to the anchor gram. Most
    of their bytes are common to all of them, and those bytes make the key, so equal
    windows still meet while the gram's other contexts go elsewhere.
    """
    first = start + count - 1  # every window of the run covers the anchor, which stands here or later
    at = np.arange(unit.window - count - unit.gram + 2)
    same = SpanHash(text[first:start + unit.window])(at, at + unit.gram) == np.int64(gram).view(np.uint64)
    anchor = first + int(np.argmax(same))
    width = max(1, unit.window // 6)
    for k in range((anchor - first) // width, (anchor - start) // width + 1):
        low, high = max(start, anchor - (k + 1) * width + 1), min(first, anchor - k * width)
        common = text[anchor - k * width:anchor - (k + 1) * width + 1 + unit.window]
        yield int(np.uint64(xxhash.xxh64_intdigest(common.tobytes(), k)).view(np.int64)), low, high - low + 1


def _contexts(unit: Unit, hot: list[int]):
    """Text around every open run; stretches already known to repeat pass through without text."""
    length, frequent = unit.window, np.array(hot, np.int64)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            runs = batch.column("runs")
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            rows = []
            for row in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                own, text = run_arrays(runs, row), data[offsets[row]:offsets[row + 1]]
                done = own["repeated"]
                first, end = merged(own["start"][done], (own["start"] + own["count"])[done])
                rows += [(int(ids[row] ^ a), ids[row], tags[row], a, b - a, None) for a, b in zip(first, end)]
                split = ~done & np.isin(own["gram"], frequent)
                whole = ~done & ~split
                pieces = list(zip(own["gram"][whole], own["start"][whole], own["count"][whole]))
                for run in zip(own["gram"][split], own["start"][split], own["count"][split]):
                    pieces += _split(text, *run, unit)
                rows += [(g, ids[row], tags[row], a, n, text[a:a + n + length - 1].tobytes()) for g, a, n in pieces]
                if len(rows) >= 5000:
                    yield _context_batch(rows)
                    rows = []
            if rows:
                yield _context_batch(rows)

    return contexts


_CONTEXT = pa.schema([("gram", pa.int64()), ("id", pa.int64()), ("tag", pa.int32()), ("start", pa.int64()),
                      ("count", pa.int64()), ("context", pa.binary())])


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CONTEXT.types)], schema=_CONTEXT)


def _places(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Batches with at most about ``BATCH_PLACES`` window starts each."""
    for batch in batches:
        rows = max(1, BATCH_PLACES // length)
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _scan_levels(length: int):
    """Spans of window starts whose string stands earlier; rows must come in document order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, last = SuffixLevels(), None
        for batch in _places(batches, length):
            key = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("id", "tag", "start")])
            counts = batch.column("count").to_numpy()
            has_text = batch.column("context").is_valid().to_numpy(zero_copy_only=False)
            before = np.concatenate([key[:, :1] if last is None else last, key[:, :-1]], axis=1)
            again = (key == before).all(axis=0)  # the same run of a repeated row
            again[0] &= last is not None
            last = key[:, -1:]
            passed = np.flatnonzero(~has_text)
            yield _spans(key[:, passed], counts[passed])
            rows = np.flatnonzero(has_text & ~again)
            if not len(rows):
                continue
            data, offsets = flat(batch.column("context").take(pa.array(rows)))
            of = np.repeat(np.arange(len(rows)), counts[rows])
            step = np.arange(len(of)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
            windows = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[of] + step]
            suffixes = np.ascontiguousarray(windows).view(f"S{length}").ravel()
            order = np.argsort(suffixes, kind="stable")
            ranked = suffixes[order]
            fresh = np.append(True, ranked[1:] != ranked[:-1])
            new = ranked[fresh]
            known = levels.known(new)
            levels.add(new[~known])
            earlier = np.zeros(len(of), dtype=bool)
            earlier[order] = ~fresh | known[np.cumsum(fresh) - 1]
            hit = np.flatnonzero(earlier)
            cut = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(of[hit]) != 0))[:len(hit)])
            found = key[:, rows[of[hit[cut]]]].copy()
            found[2] += step[hit[cut]]
            yield _spans(found, np.diff(np.append(cut, len(hit))))

    return scan


def _spans(key: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key[0]), pa.array(key[1].astype(np.int32)), pa.array(key[2]),
                                       pa.array(counts.astype(np.int64))], names=["id", "tag", "start", "count"])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            runs = batch.column("runs")
            out = []
            for row, has_runs in enumerate(runs.is_valid().to_pylist()):
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                first, end = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if has_runs:
                    own = run_arrays(runs, row)
                    first, end = merged(own["start"], own["start"] + own["count"] + length - 1)
                edges = [0, *np.stack([first, end], axis=1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), int((end - first).sum()), len(first), kept))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` long string that also starts earlier.

    Earlier means under a smaller id, or at a smaller offset of the same
    document; strings are judged on the input. Returns one row per document:
    ``id_col``, n_bytes, n_removed, n_spans (maximal removed runs) and the
    remaining bytes ``kept``, which may cut a character in two.

    A null text is empty; texts shorter than ``min_bytes`` stay whole; a null id
    comes before all others; rows equal in id and text are one document, and
    each of them gets its result. Other columns are ignored.
    """
    unit = Unit(words=False, window=min_bytes, gram=max(1, min_bytes * 2 // 5), same_document=True)
    texts = keyed(docs, id_col, text_col)
    hot = hot_grams(texts, unit)
    contexts = with_runs(texts, runs_by_document(texts, unit, hot)).mapInArrow(
        _contexts(unit, hot), "gram long, id long, tag int, start long, count long, context binary")
    spans = (contexts.repartition("gram").sortWithinPartitions("id", "start", "tag")
             .mapInArrow(_scan_levels(min_bytes), "id long, tag int, start long, count long"))
    out = with_runs(texts, spans_by_document(spans)).mapInArrow(
        _cut(min_bytes), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("id", F.expr(f"nullif(id, {-(1 << 63) + 1} - 1)")).withColumnRenamed("id", id_col)
