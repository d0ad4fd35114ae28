"""Near-duplicate groups by SimHash fingerprints, with pigeonring filtering.

Two fingerprints that differ in at most ``d`` bits are cut into a ring of
``2d + 1`` segments. Somewhere on the ring starts a chain whose first ``l``
segments together differ in at most ``l * d / (2d + 1)`` bits, for every ``l``.
The first two segments of that chain are therefore equal, and so are two of the
next four. Fingerprints meet on those equal segments, the whole chain is
checked, and only what passes is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .components import connected_components
from .text_arrays import chunks, word_bounds

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Groups up to this size are compared pair by pair at once, larger ones by spreading from a member.
SMALL_GROUP = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprints(width: int):
    """The fingerprint of every text, after the other columns."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_digest
        for part, data, offsets in chunks(batches, "text"):
            starts, ends, before = word_bounds(data, offsets)
            sizes = ends - starts + 1
            place = np.cumsum(sizes) - sizes
            spaced = np.append(_LOWER[data], np.uint8(0))[np.repeat(starts - place, sizes) + np.arange(sizes.sum())]
            spaced[place + sizes - 1] = 32
            spaced = spaced.tobytes()
            # Shingles begin at every word with enough words after it; a shorter text is one shingle.
            words = np.diff(before)
            count = np.where(words >= width, words - width + 1, np.minimum(words, 1))
            of = np.repeat(np.arange(len(words)), count)
            first = before[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            last = np.minimum(first + width, before[of + 1]) - 1
            hashes = b"".join([digest(spaced[a:b], HASH_SEED) for a, b in
                               zip(place[first].tolist(), (place + sizes - 1)[last].tolist())])
            found = np.zeros((len(words), 8), np.uint8)
            if len(of):
                bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
                full = np.flatnonzero(count)
                totals = np.add.reduceat(bits, (np.cumsum(count) - count)[full], axis=0, dtype=np.int64)
                found[full] = np.packbits(totals * 2 > count[full, None], axis=1)
            others = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array(found.view(">i8").ravel().astype(np.int64))],
                names=[*others, "fingerprint"])

    return fingerprints


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``id_col``, fingerprint long) of every text.

    A-Z are lower-cased; shingles are ``shingle_words`` consecutive words,
    repeats included; a bit is set when over half of the shingles' hashes have
    it. A shorter text is one shingle; a null or blank text has fingerprint 0.
    """
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprints(shingle_words), "id long, fingerprint long")
    return found.withColumnRenamed("id", id_col)


class Ring:
    """The segments of a fingerprint, where chains may start and what they may differ by."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.segments = min(2 * max_bits + 1, 64)
        edges = [64 * k // self.segments for k in range(self.segments + 1)]
        self.masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        self.budgets = np.arange(1, self.segments + 1) * max_bits // self.segments
        picks = [()] if self.segments < 4 else [(2,), (3,)] if self.segments < 6 else [
            (2, 3), (2, 4), (2, 5), (3, 4), (3, 5)]
        self.keys = []  # (start, mask of the segments that are equal)
        for start in range(self.segments):
            for pick in picks:
                chain = {(start + k) % self.segments for k in (0, 1, *pick)}
                self.keys.append((start, sum(self.masks[k] for k in chain)))

    def close(self, a: np.ndarray, b: np.ndarray, start: np.ndarray | int) -> np.ndarray:
        """Pairs whose chain from ``start`` stays within its budgets and whose fingerprints are close."""
        differ = a ^ b
        total, passed = np.zeros(len(differ), np.int64), np.ones(len(differ), dtype=bool)
        masks = np.array(self.masks, dtype=np.uint64)
        for k, budget in enumerate(self.budgets):
            total += np.bitwise_count(differ & masks[(start + k) % self.segments])
            passed &= total <= budget
        passed[passed] = np.bitwise_count(differ[passed]) <= self.max_bits
        return passed


def _spread(prints: np.ndarray, start: int, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links of a large group: each member to the one its component was entered by."""
    rest, found = prints, []
    while len(rest) > 1:
        root, rest, edge = rest[0], rest[1:], [rest[0]]
        while edge and len(rest):
            near = ring.close(rest, np.full(len(rest), edge.pop()), start)
            if near.any():
                found.append((rest[near], np.full(near.sum(), root)))
                edge.extend(rest[near])
                rest = rest[~near]
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _links(ring: Ring):
    """Links between fingerprints under the same key; rows must come sorted by key."""
    starts = np.array([s for s, _ in ring.keys])

    def group_links(key: np.ndarray, equal: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(equal) != 0)))
        sizes = np.diff(np.append(cut, len(key)))
        size = np.repeat(sizes, sizes)
        left = size - (np.arange(len(key)) - np.repeat(cut, sizes))  # rows from here to the group's end
        found = []
        for step in range(1, SMALL_GROUP):
            a = np.flatnonzero((size <= SMALL_GROUP) & (left > step))
            near = a[ring.close(prints[a], prints[a + step], starts[key[a]])]
            found.append((prints[near], prints[near + step]))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            found.append(_spread(prints[cut[k]:cut[k] + sizes[k]], starts[key[cut[k]]], ring))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([x[k] for x in found]).view(np.int64)) for k in (0, 1)], names=["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # the group that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column(c).to_numpy() for c in ("key", "equal")] + [
                batch.column("fingerprint").to_numpy().view(np.uint64)]
            last = int(np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))[-1]) + 1 if (
                now[0][0] != now[0][-1] or now[1][0] != now[1][-1]) else 0
            if held and (last or held[0][0][0] != now[0][0] or held[0][1][0] != now[1][0]):
                yield group_links(*(np.concatenate(x) for x in zip(*held, [x[:last] for x in now])))
                held = []
            elif last:
                yield group_links(*(x[:last] for x in now))
            held.append([x[last:] for x in now])
        if held:
            yield group_links(*(np.concatenate(x) for x in zip(*held)))

    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints reachable by steps of at most ``max_bits`` bits.

    Members of a dense group are linked to one of them, not each to each.
    """
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    ring = Ring(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for _, m in ring.keys]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
    return (prints.select("fingerprint", keys.alias("key", "equal")).repartition("key", "equal")
            .sortWithinPartitions("key", "equal").mapInArrow(_links(ring), "a long, b long").where("a <> b"))


def _grouped(found: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """``found`` with the group of each fingerprint: its root fingerprint and component_id."""
    distinct = found.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "root", "component_id")
    return found.join(groups, "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint and group: (``id_col``, fingerprint long, component_id).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and component_id is the smallest id reachable over links. Blank texts share
    fingerprint 0 and are linked like any other. Rows with a null id get a group
    too; its component_id is null if no member has an id. Repeated rows each get
    their row. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    return _grouped(found, id_col, max_bits).select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    If that id has several texts in the group, the one with the smallest hash
    stays; of repeated rows, one. Rows without an id are kept, since nothing names
    the document that would stand for them.
    """
    checkpoint_dir(docs.sparkSession)
    tag = F.xxhash64(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), tag.alias("tag"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_fingerprints(shingle_words), "id long, tag long, fingerprint long").checkpoint()
    firsts = _grouped(found, "id", max_bits).where("id = component_id").groupBy("root").agg(
        F.min(F.struct("id", "tag")).alias("first")).select("first.*")
    named = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), tag.alias("tag"))
    kept = named.join(firsts, ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"]).select("row.*")
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
