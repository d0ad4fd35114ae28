"""Removal of passages that other documents hold already, by seeds and their extension.

Documents are joined on winnowed anchors: short word grams chosen so that every
passage of the threshold length holds one. Each seed that meets other contexts
is extended both ways into all windows of the threshold length around it, and
windows found in an earlier document merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .repeats import Unit, hot_grams, keyed, later_in_group, merged, packed, run_arrays, runs_by_document, with_runs
from .text_arrays import SpanHash, chunks, flat, mix

MIN_WORDS = 13

_EXTENDED = "window long, id long, tag int, place long"


def _extend(unit: Unit):
    """Hashes of all windows around open seeds; stretches known to repeat pass through."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            runs = part.column("runs")
            rows = np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False))
            if not len(rows):
                continue
            items, bounds = unit.items(data, offsets)
            own = [run_arrays(runs, row) for row in rows]
            doc = np.repeat(rows, [len(x["start"]) for x in own])
            start, count = (np.concatenate([x[k] for x in own]) for k in ("start", "count"))
            done = np.concatenate([x["repeated"] for x in own])
            ids, tags = part.column("id").to_numpy(), part.column("tag").to_numpy()
            yield _windows(mix(np.flatnonzero(done).astype(np.uint64)), ids[doc[done]], tags[doc[done]],
                           start[done], count[done], np.ones(done.sum(), dtype=bool))
            doc, start, count = doc[~done], start[~done], count[~done]
            of = np.repeat(np.arange(len(doc)), count)
            start = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            doc = doc[of]
            at = bounds[doc] + start
            window = SpanHash(items)(at, at + unit.window)
            repeated = later_in_group(window, ids[doc], tags[doc], start, unit.same_document)
            # Those met here already need no partner from elsewhere, so they are spread evenly.
            window = np.where(repeated, mix(window + np.arange(len(window), dtype=np.uint64)), window)
            yield _windows(window, ids[doc], tags[doc], start, np.ones(len(doc), np.int64), repeated)

    return extend


def _windows(window, ids, tags, start, count, repeated) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (window.view(np.int64), ids, tags, packed(start, count, repeated))],
        names=["window", "id", "tag", "place"])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            runs = batch.column("runs")
            out = []
            for row, has_runs in enumerate(runs.is_valid().to_pylist()):
                words = data[offsets[row]:offsets[row + 1]].tobytes().split()
                kept, removed = words, 0
                if has_runs:
                    own = run_arrays(runs, row)
                    first, end = merged(own["start"], own["start"] + own["count"] + length - 1)
                    edges = [0, *np.stack([first, end], axis=1).ravel().tolist(), len(words)]
                    kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                    removed = len(words) - len(kept)
                out.append((len(words), removed, b" ".join(kept).decode()))
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                names=["id", "n_words", "n_removed", "kept"])

    return cut


def places_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("id", "tag").agg(F.collect_set(F.struct("place")).alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a ``min_words`` window that a document with a smaller id also holds.

    Words are separated by ASCII white space and compared unchanged; windows are
    judged on the input. Returns one row per document: ``id_col``, n_words,
    n_removed and ``kept``, the remaining words joined by single spaces.

    A null text has no words; shorter texts stay whole; repeats inside one
    document stay; a null id comes before all others; rows with equal ids never
    remove each other's words. Other columns are ignored.
    """
    unit = Unit(words=True, window=min_words, gram=max(1, min_words * 2 // 5), same_document=False)
    texts = keyed(docs, id_col, text_col)
    windows = with_runs(texts, runs_by_document(texts, unit, hot_grams(texts, unit))).mapInArrow(_extend(unit), _EXTENDED)
    first = F.min("id").over(Window.partitionBy("window"))
    spans = windows.withColumn("first", first).where((F.col("place") % 2 == 1) | (F.col("id") > F.col("first")))
    out = with_runs(texts, places_by_document(spans)).mapInArrow(
        _cut(min_words), "id long, n_words long, n_removed long, kept string")
    return out.withColumn("id", F.expr(f"nullif(id, {-(1 << 63) + 1} - 1)")).withColumnRenamed("id", id_col)
