"""Mining of phrases whose words stand together more often than their parts explain.

A phrase is scored by its weakest cut: how often it occurs, squared, over the
product of what its two parts occur. Phrases grow from their prefixes, the best
first. What a prefix occurs bounds the score of all that grows from it, so only
prefixes whose bound reaches the phrases already found are grown further, until
the best phrases of every language are settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .hash_filter import hash_bits, may_hold
from .text_arrays import SpanHash, chunks, mix, word_bounds

MIN_COUNT = 10
COVERED = 50
TOP = 2000

# Perfect cohesion: the parts never occur without each other.
SCALE = 1_000_000

NO_LANGUAGE = "und"

# 4 MB each: words and pairs that occur often enough are more than a 1 MB bitmap tells apart well.
_BITS = 1 << 25

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER[0x09] = 0x20


def _normal(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces, so that equal phrases are equal bytes."""
    data = _LOWER[data]
    blank = data == 0x20
    kept = np.ones(len(data), dtype=bool)
    kept[:-1] = ~(blank[:-1] & blank[1:])
    if kept.all():
        return data, offsets
    return data[kept], np.append(0, np.cumsum(kept))[offsets]


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


class _Words:
    """The words of a chunk of texts, with hashes of every phrase of one to three words."""

    def __init__(self, part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.data, offsets = _normal(data, offsets)
        self.starts, self.ends, before = word_bounds(self.data, offsets, _BREAK | _BLANK)
        langs = part.column("lang").dictionary_encode()
        self.languages = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(before))
        breaks = np.append(0, np.cumsum(_BREAK[self.data]))[self.starts]
        self._piece = breaks + np.repeat(np.arange(len(offsets) - 1), np.diff(before))
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in self.languages.to_pylist()], np.uint64)
        words = SpanHash(self.data)(self.starts, self.ends) + (seeds[self.lang] if len(seeds) else np.uint64(0))
        self.hashes = [mix(words)]

    def phrases(self, size: int) -> np.ndarray:
        """Hashes of the phrases that start at each word."""
        while len(self.hashes) < size:
            last = self.hashes[-1]
            self.hashes.append(mix(last[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[0][len(self.hashes):]))
        return self.hashes[size - 1]

    def within_piece(self, size: int) -> np.ndarray:
        return self._piece[:len(self._piece) - size + 1] == self._piece[size - 1:]


def _phrase_hashes(phrases: DataFrame, size: int) -> DataFrame:
    """The hash that tasks see for each row (lang, phrase) of phrases of ``size`` words."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "phrase"):
            words = _Words(part, data, offsets)
            first = np.arange(0, len(words.starts), size)
            yield pa.RecordBatch.from_arrays([pa.array(words.phrases(size)[first].view(np.int64))], names=["hash"])

    return phrases.select("lang", "phrase").mapInArrow(hashes, "hash long")


def _counted(texts: DataFrame, size: int, wanted=None) -> DataFrame:
    """(lang, phrase, n): how often each phrase of ``size`` words occurs within pieces of text.

    ``wanted`` picks from the words of a chunk the places whose phrase may matter.
    Words are counted along with a row per language that holds their total, with a null phrase.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            words = _Words(part, data, offsets)
            if len(words.starts) < size:
                continue
            at = np.flatnonzero(words.within_piece(size) & (wanted(words) if wanted else True))
            _, first, n = np.unique(words.phrases(size)[at], return_index=True, return_counts=True)
            at = at[first]
            found = [words.languages.take(pa.array(words.lang[at])), _strings(words.data, words.starts[at], words.ends[at + size - 1]),
                     pa.array(n)]
            yield pa.RecordBatch.from_arrays(found, names=["lang", "phrase", "n"])
            if size == 1:
                totals = np.bincount(words.lang, minlength=len(words.languages))
                yield pa.RecordBatch.from_arrays(
                    [words.languages, pa.nulls(len(totals), pa.string()), pa.array(totals)], names=["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _frequent(texts: DataFrame, size: int, wanted, min_count: int) -> np.ndarray:
    """Bitmap of the phrases of ``size`` words that occur often enough, counted by hash alone.

    Most phrases are rare, and only their hashes are shuffled: a third of what their texts would take.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            words = _Words(part, data, offsets)
            if len(words.starts) >= size:
                found, n = np.unique(words.phrases(size)[words.within_piece(size) & wanted(words)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    counts = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return hash_bits(counts.where(F.col("n") >= min_count), "hash", _BITS)


def _score(a: str, left: str, right: str) -> str:
    """Exact: the products are 38-digit decimals."""
    wide = "CAST({} AS DECIMAL(38, 0))".format
    return f"({wide(SCALE)} * {a} * {a}) div ({wide(left)} * {right})"


def _with(rows: DataFrame, counts: DataFrame, phrase: str, name: str) -> DataFrame:
    """``rows`` with the count of another phrase of theirs."""
    named = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name))
    return rows.withColumn("_part", F.expr(phrase)).join(named, ["lang", "_part"]).drop("_part")


def _scored_pairs(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Pairs with their score and ``bound``, which no phrase that grows from them passes.

    A longer phrase occurs no more often than its prefix, and its rest no less often than itself.
    """
    often = hash_bits(_phrase_hashes(words, 1), "hash", _BITS)

    def possible(chunk: _Words) -> np.ndarray:
        known = may_hold(often, chunk.phrases(1))
        return known[:-1] & known[1:]

    frequent = _frequent(texts, 2, possible, min_count)
    pairs = _counted(texts, 2, lambda chunk: may_hold(frequent, chunk.phrases(2))).where(F.col("n") >= min_count)
    pairs = _with(_with(pairs, words, "split_part(phrase, ' ', 1)", "l"), words, "split_part(phrase, ' ', 2)", "r")
    return settled(pairs.withColumn("score", F.expr(_score("n", "l", "r"))).withColumn(
        "bound", F.expr(f"{SCALE} * n div l")), "pairs")


def _grown(texts: DataFrame, words: DataFrame, pairs: DataFrame, live: DataFrame, best: DataFrame,
           min_count: int) -> DataFrame:
    """Phrases of three words that grow from ``live`` pairs or end in one of ``best``, with their weakest cut."""
    bits = [hash_bits(_phrase_hashes(p, 2), "hash", _BITS) for p in (pairs, live, best)]

    def wanted(chunk: _Words) -> np.ndarray:
        often, grows, ends = (may_hold(b, chunk.phrases(2)) for b in bits)
        return (grows[:-1] & often[1:]) | (often[:-1] & ends[1:])

    found = _counted(texts, 3, wanted).where(F.col("n") >= min_count)
    for part, counts, name in (("split_part(phrase, ' ', 1)", words, "l1"), ("substring_index(phrase, ' ', -2)", pairs, "r1"),
                               ("substring_index(phrase, ' ', 2)", pairs, "l2"), ("split_part(phrase, ' ', 3)", words, "r2")):
        found = _with(found, counts, part, name)
    cuts = found.withColumn("s1", F.expr(_score("n", "l1", "r1"))).withColumn("s2", F.expr(_score("n", "l2", "r2")))
    return settled(cuts.selectExpr("lang", "phrase", "n", "if(s2 < s1, l2, l1) AS l", "if(s2 < s1, r2, r1) AS r",
                                   "least(s1, s2) AS score"), "triples")


def _first(rows: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("n").desc(), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                top: int = TOP, covered: int = COVERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the first ``top`` phrases of two or three words of each language.

    Letters A to Z are lowered; words are cut at spaces and tabs, and no phrase crosses
    ``.,;:!?`` or a line's end. a counts the phrase, l and r the parts of its weakest cut, n all
    words of the language; score is a² / (l · r) in millionths, rounded down. Phrases that
    occur fewer than ``min_count`` times don't count, nor do pairs that stand in a longer phrase
    ``covered`` percent of the time. Equal scores go by a, then by the phrase's bytes. A null
    language is "und", a null text has no words, repeated rows count as often as they stand,
    and a language without phrases has no rows. Other columns are ignored.

    Every round reads the texts of the languages that are not settled, with eight times as many pairs in view.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counted = settled(_counted(texts, 1).where((F.col("n") >= min_count) | F.col("phrase").isNull()), "words")
    words = counted.where("phrase IS NOT NULL")
    pairs = _scored_pairs(texts, words, min_count)
    results, depth = [], 2 * top
    open_languages = [r.lang for r in pairs.select("lang").distinct().collect()]
    while open_languages:
        view = pairs.where(F.col("lang").isin(open_languages))
        # The last pair in view, by score and count. Without one, nothing of the language lies outside.
        edge = _first(view, depth).where(F.col("rank") == depth).select(
            "lang", F.struct("score", "n").alias("edge"))
        edged = view.join(edge, "lang", "left")
        live = edged.where("edge IS NULL OR struct(bound AS score, n) >= edge").drop("edge")
        best = edged.where("edge IS NULL OR struct(score, n) >= edge").drop("edge")
        triples = _grown(texts.where(F.col("lang").isin(open_languages)), words, view, live, best, min_count)
        holders = reduce(DataFrame.unionByName, [
            triples.select("lang", F.expr(f"substring_index(phrase, ' ', {k})").alias("phrase"), F.col("n").alias("longer"))
            for k in (2, -2)]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        pairs_left = best.join(holders, ["lang", "phrase"], "left").where(
            f"longer IS NULL OR 100 * longer < {covered} * n")
        columns = ["lang", "phrase", "n", "l", "r", "score"]
        seen = triples.join(edge, "lang", "left").where("edge IS NULL OR struct(score, n) >= edge")
        found = settled(_first(pairs_left.select(columns).unionByName(seen.select(columns)), top), "phrases")
        full = {r.lang for r in found.where(F.col("rank") == top).select("lang").collect()}
        bounded = {r.lang for r in edge.select("lang").collect()}
        still_open = sorted(bounded - full)
        results.append(found.where(~F.col("lang").isin(still_open)))
        open_languages, depth = still_open, depth * 8
    totals = counted.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    found = reduce(DataFrame.unionByName, results) if results else _first(pairs, top)
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")
