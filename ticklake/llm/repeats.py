"""Exact search for repeated windows of text, shared by the byte and the word deduplication.

Looking up every window of a corpus would shuffle several times its size.
Instead each text is winnowed: consecutive windows that choose the same anchor
gram form a *run*, and only runs are shuffled, about one per half window.
Equal windows always choose equal anchors, so

* a run whose whole span (its *context*) stands earlier is repeated in full;
* the first run of each context needs a closer look only if its anchor gram
  also occurs in another context; such runs are *open*.

Documents are ordered by id; a null id comes first. Rows with equal id and
text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .text_arrays import SpanHash, anchored_runs, chunks, mix, word_bounds

NO_ID = -(1 << 63)

# A gram in more than this share of sampled runs is dealt over many partitions by context.
# Fewer grams than its inverse can pass, so the list sent to the tasks is short.
HOT_SHARE = 1 / 1000
HOT_SAMPLE = 0.02

# A run's first window start, number of windows and whether it is repeated share one number, ordered by start.
COUNT_BITS = 21

_RUNS = "gram long, context long, id long, tag int, place long"


@dataclass(frozen=True)
class Unit:
    """What windows consist of (bytes, or words) and how many they hold."""

    words: bool
    window: int
    gram: int
    same_document: bool  # whether an earlier place in the same document counts

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence windows are taken from, and where each document begins in it."""
        if not self.words:
            return data, offsets
        starts, ends, before = word_bounds(data, offsets)
        return SpanHash(data)(starts, ends), before


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, tag, text): the document key used between steps; the tag tells apart texts under one id."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))


def packed(start: np.ndarray, count: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    return (start << (COUNT_BITS + 1)) | (count << 1) | repeated


def unpacked(place: np.ndarray) -> dict[str, np.ndarray]:
    return {"start": place >> (COUNT_BITS + 1), "count": (place >> 1) & ((1 << COUNT_BITS) - 1),
            "repeated": (place & 1).astype(bool)}


def later_in_group(group: np.ndarray, ids: np.ndarray, tags: np.ndarray, starts: np.ndarray,
                   same_document: bool) -> np.ndarray:
    """Rows with an earlier row of the same group among those given."""
    order = np.lexsort((tags, starts, ids, group)) if len(group) else np.zeros(0, np.int64)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = group[order][1:] != group[order][:-1]
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    later = ids[order] != ids[first]
    if same_document:
        later |= (starts[order] != starts[first]) | (tags[order] != tags[first])
    out = np.zeros(len(order), dtype=bool)
    out[order] = later
    return out


def _scan(unit: Unit):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            items, bounds = unit.items(data, offsets)
            if len(items) < unit.window:
                continue
            span = SpanHash(items)
            at = np.arange(len(items) - unit.gram + 1)
            grams = span(at, at + unit.gram)
            fits = np.arange(len(items)) + unit.window <= np.repeat(bounds[1:], np.diff(bounds))
            anchor, first, last = anchored_runs(grams, fits, unit.window - unit.gram + 1)
            doc = np.searchsorted(bounds, first, "right") - 1
            ids = part.column("id").to_numpy()[doc]
            tags = part.column("tag").to_numpy()[doc]
            start = first - bounds[doc]
            gram, context = grams[anchor], span(first, last + unit.window)
            repeated = later_in_group(context, ids, tags, start, unit.same_document)
            # Copies found here need no group, so they are spread instead of meeting in one partition.
            gram = np.where(repeated, mix(context + np.arange(len(context), dtype=np.uint64)), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (gram.view(np.int64), context.view(np.int64), ids, tags,
                                       packed(start, last - first + 1, repeated))],
                names=["gram", "context", "id", "tag", "place"])

    return scan


def hot_grams(texts: DataFrame, unit: Unit) -> list[int]:
    """Very frequent grams, judged by a sample: they only decide where rows are dealt, not any result."""
    runs = texts.sample(HOT_SAMPLE, seed=1).mapInArrow(_scan(unit), _RUNS)
    counts = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n >= 8")
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return [r.gram for r in counts.withColumn("total", total).where(F.col("n") > F.col("total") * HOT_SHARE).collect()]


def runs_by_document(texts: DataFrame, unit: Unit, hot: list[int]) -> DataFrame:
    """Per document its repeated and its open runs: (id, tag, runs: place, gram), where only open runs have a gram.

    ``hot`` is :func:`hot_grams`. Most runs are neither, and all of them are shuffled, so what
    is left is written first and their shuffle files go before the texts are shuffled.
    """
    lanes = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col("gram").isin(hot) if hot else F.lit(False)
    runs = texts.mapInArrow(_scan(unit), _RUNS).withColumn(
        "lane", F.when(is_hot, F.pmod("context", F.lit(lanes))).otherwise(F.lit(0)))
    order = F.struct("id", "place", "tag") if unit.same_document else F.col("id")
    by_gram = Window.partitionBy("gram", "lane").orderBy("context").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (runs.withColumn("open", (F.first("context").over(by_gram) != F.last("context").over(by_gram)) | is_hot)
            .withColumn("first", F.min(order).over(Window.partitionBy("gram", "lane", "context")))
            .withColumn("repeated", (F.col("place") % 2 == 1) | (order > F.col("first"))))
    place = F.when(F.col("repeated"), F.col("place").bitwiseOR(F.lit(1))).otherwise(F.col("place"))
    found = settled(runs.where("repeated or open").select(
        "id", "tag", place.alias("place"), F.expr("if(repeated, null, gram)").alias("gram")), "text_runs", free_shuffles=True)
    return found.groupBy("id", "tag").agg(F.collect_set(F.struct("place", "gram")).alias("runs"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching intervals joined into maximal ones, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[fresh], reach[np.append(fresh[1:], len(starts)) - 1]


def run_arrays(column: pa.Array, row: int) -> dict[str, np.ndarray]:
    """One document's list of run structs as arrays by field name."""
    low, high = column.offsets[row].as_py(), column.offsets[row + 1].as_py()
    values = column.values.slice(low, high - low)
    fields = {f.name: pc.fill_null(values.field(k), 0).to_numpy() for k, f in enumerate(values.type)}
    return fields | unpacked(fields["place"]) if "place" in fields else fields


def spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("id", "tag").agg(F.collect_set(F.struct("start", "count")).alias("runs"))


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Every text with its runs, null where it has none.

    Both uses in one job join the same ``texts``, so Spark shuffles them once.
    """
    return texts.join(runs, ["id", "tag"], "left")
