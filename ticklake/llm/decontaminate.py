"""Benchmark decontamination: n-gram seeds find passages, Smith-Waterman alignment scores them.

Short word n-grams of the test items are looked up in every document. An item's
seeds are the n-grams that few items hold, so a phrase that many items share pairs
none of them by itself. Every pair of document and item that shares a seed is
aligned, however many documents hold it. The local alignment tolerates replaced,
inserted and dropped words, so edited copies are found and chance phrases are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settled
from .hash_filter import hash_bits, may_hold
from .repeats import NO_ID, keyed, merged
from .text_arrays import SpanHash, chunks, word_bounds

SEED_WORDS = 4
# An n-gram that this many items hold, or fewer, is a seed of each.
RARE_ITEMS = 8

MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.5
MIN_MATCHES = 8

# Words are runs of letters and digits; ASCII letters count in lower case.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_PLAIN = np.frombuffer(PLAIN, np.uint8)


def _seeds(bits: np.ndarray | None):
    """N-gram hashes of every text with their word position, those in ``bits`` only where given."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            data = _PLAIN[data]
            starts, ends, before = word_bounds(data, offsets)
            if len(starts) < SEED_WORDS:
                continue
            at = np.arange(len(starts) - SEED_WORDS + 1)
            grams = SpanHash(SpanHash(data)(starts, ends))(at, at + SEED_WORDS)
            keep = at + SEED_WORDS <= np.repeat(before[1:], np.diff(before))[:len(at)]
            if bits is not None:
                keep &= may_hold(bits, grams)
            at = np.flatnonzero(keep)
            row = np.searchsorted(before, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), part.column("id").take(pa.array(row)),
                 part.column("tag").take(pa.array(row)), pa.array(at - before[row]), pa.array(np.diff(before)[row])],
                names=["gram", "id", "tag", "place", "n_words"])

    return seeds


_SEEDS = "gram long, id long, tag int, place long, n_words long"


def _rare_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds that at most ``RARE_ITEMS`` items hold.

    An item with few of them, such as one of many copies, also keeps the rarer half of
    its n-grams, ties included.
    """
    holders = seeds.groupBy("gram").agg(F.count_distinct("id", "tag").alias("holders"))
    counted = seeds.join(holders, "gram")
    middle = counted.groupBy("id", "tag").agg(F.median("holders").alias("middle"))
    return counted.join(middle, ["id", "tag"]).where(F.col("holders") <= F.greatest(F.lit(RARE_ITEMS), "middle"))


def _may_be_listed(bits: np.ndarray):
    """Texts whose key may be in ``bits``: the others need not be shuffled."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = may_hold(bits, batch.column("key").to_numpy())
            yield batch.select(["id", "tag", "text"]).filter(pa.array(keep))

    return listed


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where in the passage it ends."""
    steps = np.arange(1, len(passage) + 1) * -GAP
    scores = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        ahead = np.maximum(scores[:-1] + np.where(passage == word, MATCH, MISMATCH), scores[1:] + GAP)
        scores[1:] = np.maximum.accumulate(np.maximum(ahead, 0) + steps) - steps
        top = int(scores.argmax())
        if scores[top] > best:
            best, end = int(scores[top]), top
    return best, end


def _score(min_score: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, tag, text, found in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text", "found"))):
                codes: dict[bytes, int] = {}
                words = np.array([codes.setdefault(w, len(codes)) for w in text.encode().translate(PLAIN).split()])
                for pair in found:
                    item = np.array([codes.get(w, -1) for w in pair["text"].encode().translate(PLAIN).split()])
                    least = max(min_score * MATCH * len(item), MATCH * min(MIN_MATCHES, len(item)))
                    # The item may lie anywhere its seeds allow, with room for inserted words.
                    begin = np.array(pair["begins"])
                    slack = len(item) // 4 + 4
                    hits = []
                    for low, high in zip(*merged(np.maximum(begin - slack, 0), begin + len(item) + slack)):
                        passage = words[low:high]
                        if MATCH * np.isin(passage, item).sum() < least:
                            continue
                        best, end = align(item, passage)
                        if best >= least:
                            _, back = align(item[::-1], passage[:end][::-1])
                            hits.append((best, int(low) + end - back, int(low) + end))
                    if hits:
                        best, first, end = max(hits)
                        out.append((doc, tag, pair["item"], best / (MATCH * len(item)), first, end))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64(),
                                                          pa.int64(), pa.int64()))],
                names=["id", "tag", "item", "score", "first_word", "end_word"])

    return score


def _leaks(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str,
           min_score: float) -> DataFrame:
    texts, tests = keyed(docs, id_col, text_col), keyed(items, item_col, item_text_col).distinct()
    own = settled(_rare_seeds(tests.mapInArrow(_seeds(None), _SEEDS)).select(
        "gram", F.col("id").alias("item"), F.col("tag").alias("item_tag"), F.col("place").alias("item_place")), "item_seeds")
    hits = texts.mapInArrow(_seeds(hash_bits(own, "gram")), _SEEDS)
    pairs = settled(hits.select("gram", "id", "tag", "place").join(own, "gram").groupBy("id", "tag", "item", "item_tag").agg(
        F.collect_set(F.col("place") - F.col("item_place")).alias("begins")), "item_pairs")
    named = pairs.join(tests.select(F.col("id").alias("item"), F.col("tag").alias("item_tag"), "text"),
                       ["item", "item_tag"])
    found = named.groupBy("id", "tag").agg(F.collect_list(F.struct("item", "text", "begins")).alias("found"))
    key = F.xxhash64("id", "tag").alias("key")
    paired = texts.select("id", "tag", "text", key).mapInArrow(
        _may_be_listed(hash_bits(pairs.select(key), "key")), "id long, tag int, text string")
    return paired.dropDuplicates(["id", "tag"]).join(found, ["id", "tag"]).mapInArrow(
        _score(min_score), "id long, tag int, item long, score double, first_word long, end_word long")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Test items that documents hold, whole, in good part or edited: one row per document and item.

    Returns (``id_col``, ``item_col``, score, first_word, end_word): the alignment
    score as a share of a perfect copy's, and the best passage by word position.
    Items under ``MIN_MATCHES`` words match only where they stand whole. Null and
    blank texts, and items under ``SEED_WORDS`` words, match nothing: a word or
    two of common speech stand in documents that never saw the item.
    Null ids stay null; repeated rows are reported once. Other columns are ignored.
    """
    found = _leaks(docs, items, id_col, text_col, item_col, item_text_col, min_score)
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
                        F.when(F.col("item") != NO_ID, F.col("item")).alias(item_col),
                        "score", "first_word", "end_word")


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those that hold a test item (see :func:`find_leaks`), with all their columns."""
    found = settled(_leaks(docs, items, id_col, text_col, item_col, item_text_col, min_score).select(
        "id", "tag").distinct(), "leaking_documents")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash(text_col).alias("tag"))
    return rows.join(found, ["id", "tag"], "left_anti").select("row.*")
