"""Resampling of documents so that their words resemble those of a target corpus.

Runs of words are hashed into buckets and counted over the documents and over
the target texts. The log ratio of the two distributions says what an occurrence
of a bucket gains; a document weighs the mean gain of its runs. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without
replacement, in proportion to the exponential of their weight.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .text_arrays import chunks

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Weights and scores are whole thousandths, so that sums do not depend on their order.
SCALE = 1000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _texts(docs: DataFrame, text_col: str, *columns) -> DataFrame:
    """Texts that each end with a newline, which no word holds: joined texts keep their words apart."""
    return docs.select(*columns, F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n")).alias("text"))


def _features(data: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every run length, the CRC-32 of each run of words and the text that it stands in."""
    found = [(m.start(), m[0]) for m in _WORD.finditer(data.tobytes().lower())]
    words = [w for _, w in found]
    text = np.searchsorted(offsets, np.fromiter((at for at, _ in found), np.int64, len(found)), "right") - 1
    codes = [zlib.crc32(w) for w in words]
    for extra in range(longest):
        if extra:
            codes = [zlib.crc32(b" " + w, code) for w, code in zip(words[extra:], codes)]
        own = text[:len(codes)]
        inside = own == text[extra:]
        yield np.fromiter(codes, np.int64, len(codes))[inside], own[inside]


def _bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. One row a bucket and task is all that is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in chunks(batches, "text"):
            for codes, _ in _features(data, offsets, longest):
                total += np.bincount(codes % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in _texts(docs, text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def _gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share of a bucket to the documents' share, each bucket counted once more."""
    n_own, n_target = int(own.sum()) + len(own), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * n_own / ((s + 1) * n_target)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            runs = np.zeros((longest, part.num_rows), np.int64)
            gained = np.zeros(part.num_rows, np.int64)
            for k, (codes, text) in enumerate(_features(data, offsets, longest)):
                runs[k] = np.bincount(text, minlength=part.num_rows)
                sums = np.append(0, np.cumsum(gains[codes % len(gains)]))
                ends = np.cumsum(runs[k])
                gained += sums[ends] - sums[ends - runs[k]]
            features = runs.sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(runs[0]), pa.array(features), pa.array(gained // np.maximum(features, 1))],
                names=["id", "n_words", "n_features", "weight"])

    return weigh


def _noise(id_col: str, seed: int):
    """Gumbel noise in thousandths, which depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def _drawn(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with the rank of drawn rows.

    Scores are whole numbers within some ten thousands, so the table of how many rows
    lie above each score is small, and only rows of equal score are sorted together.
    """
    fit = F.col("n_words") >= min_words
    per_score = scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cut = per_score.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                           F.expr(f"sum(n) OVER (PARTITION BY 0) * {percent} div 100").alias("quota"))
    cut = settled(cut.where("above < quota"), "score-ranks")
    placed = scored.join(cut, "score", "left").withColumn("fit", fit & F.col("above").isNotNull())
    order = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    ranked = placed.where("fit").withColumn("rank", (F.col("above") + order).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("quota"), F.col("rank")))
    rest = placed.where("NOT fit").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("id", "n_words", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(``id_col``, n_words, n_features, weight, score, rank) for every row of ``docs``.

    Words consist of digits, ASCII letters in either case and all characters beyond
    ASCII; features are runs of 1 to ``longest`` words within a text. ``percent`` of the
    rows with at least ``min_words`` words are drawn, those with the highest scores, and
    ranked from 1; others have a null rank. A null or empty text has no features and
    weight 0. Equal scores go by id, null ids last; rows with equal ids share their noise.
    An empty target leaves every document its noise and how rare its words are. Other
    columns are ignored.
    """
    gains = _gains(_bucket_counts(docs, text_col, longest, buckets), _bucket_counts(target, target_text_col, longest, buckets))
    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = _texts(docs, text_col, F.col(id_col).alias("id")).mapInArrow(
        _weigh(gains, longest), f"id {id_type}, n_words long, n_features long, weight long")
    scored = settled(weighed.withColumn("score", F.col("weight") + _noise("id", seed)), "scores")
    return _drawn(scored, percent, min_words).withColumnRenamed("id", id_col)
