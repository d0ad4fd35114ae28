"""Packing of tokenized documents into training sequences, as few as can be found.

Only lengths matter for packing, and there are no more of them than a sequence
has tokens. So the plan is made from a table of how many pieces have each length:

1. Reduction by dominance (Martello and Toth): where a set of up to three lengths
   is provably no worse than any other set holding its longest piece, sequences
   of that set are fixed and their pieces taken out.
2. The remaining pieces go, the longest first, to the sequence with the least room
   that still takes them.

Pieces are then numbered within their length and look their place up in the plan,
whose size depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .text_arrays import chunks
from .token_ids import encoder

SEQUENCE = 4096
END_ID = 1

# Pieces of one length are numbered in blocks; frequent lengths get more of these.
BLOCKS = 4096

# The lengths in a sequence with their copies, and how many sequences look so.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def _dominant(counts: np.ndarray, item: int) -> tuple[int, ...] | None:
    """Lengths that fill a sequence with ``item`` no worse than any others, or None if no rule finds them.

    One set is no worse than another if the other's pieces can be split into groups
    that each fit in place of a different piece of it.
    """
    rest = counts.copy()
    rest[item] -= 1
    room = len(counts) - 1 - item
    fits = np.flatnonzero(rest[:room + 1])
    if not len(fits):
        return ()
    longest = int(fits[-1])
    least = np.repeat(fits[:3], np.minimum(rest[fits[:3]], 3))[:3]
    if longest == room or len(least) == 1 or least[:2].sum() > room:
        return (longest,)
    if len(least) == 3 and least.sum() <= room:
        return None
    # At most two more pieces fit: find for each the longest partner no longer than itself.
    up_to = np.zeros(room + 1, np.int64)
    up_to[fits] = fits
    up_to = np.maximum.accumulate(up_to)
    partner = up_to[np.minimum(room - fits, np.where(rest[fits] > 1, fits, fits - 1))]
    if longest >= np.where(partner > 0, fits + partner, 0).max():
        return (longest,)
    return (longest, int(partner[-1])) if partner[-1] == partner.max() else None


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Sequences that some best packing holds, and how many pieces of each length are left.

    ``counts[n]`` is the number of pieces with length n, up to the sequence length.
    """
    counts, fixed = counts.copy(), []
    for item in range(len(counts) - 1, 0, -1):
        while counts[item]:
            others = _dominant(counts, item)
            if others is None:
                break
            held = Counter((item, *others))
            times = min(int(counts[n]) // copies for n, copies in held.items())
            for n, copies in held.items():
                counts[n] -= times * copies
            fixed.append((tuple(held.items()), times))
    return fixed, counts


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best fit by decreasing length, for all sequences that look alike at once."""
    size = len(counts) - 1
    rooms: list[int] = []
    alike: dict[int, list[Pattern]] = {}

    def keep(room: int, pattern: tuple[tuple[int, int], ...], times: int) -> None:
        if times:
            if not alike.get(room):
                insort(rooms, room)
                alike[room] = []
            alike[room].append((pattern, times))

    for item in range(size, 0, -1):
        left = int(counts[item])
        while left:
            at = bisect_left(rooms, item)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = alike[room].pop()
                if not alike[room]:
                    del rooms[at]
            else:
                room, pattern, times = size, (), left
            each = room // item
            full = min(times, left // each)
            keep(room - each * item, (*pattern, (item, each)), full)
            left, times = left - full * each, times - full
            if times and left:  # less than a sequence takes
                keep(room - left * item, (*pattern, (item, left)), 1)
                left, times = 0, times - 1
            if pattern:
                keep(room, pattern, times)
    return [p for found in alike.values() for p in found]


def plan(counts: np.ndarray) -> list[Pattern]:
    """All sequences for ``counts[n]`` pieces of each length n."""
    fixed, left = fix_dominant_sets(counts)
    return fixed + best_fit(left)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, number of its first piece, copies a sequence, first sequence, offset there), in order."""
    given: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, copies in pattern:
            rows.append((length, given[length], copies, sequence, offset))
            given[length] += times * copies
            offset += length * copies
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))].T


def _cut(definition: str, size: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for part, data, offsets in chunks(batches, "text"):
            data = data.tobytes()
            tokens = [t + end for t in encode([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])])]
            pieces = [(doc, at) for doc, t in enumerate(tokens) for at in range(0, len(t), 4 * size)]
            docs, starts = np.array(pieces, np.int64).reshape(-1, 2).T
            cuts = [tokens[doc][at:at + 4 * size] for doc, at in pieces]
            columns = {
                "id": part.column("id").take(pa.array(docs)), "piece": pa.array(starts // (4 * size), pa.int32()),
                "start": pa.array(starts // 4), "length": pa.array([len(c) // 4 for c in cuts], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(c) for c in cuts], pa.int64())}
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(c, "<i4") for c in cuts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def _numbered(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """``pieces`` with their number within their length, from 0 without gaps.

    A length gets blocks in proportion to its share, so no task sorts all pieces of a
    frequent one; there are at most ``BLOCKS`` blocks more than lengths.
    """
    lengths = np.flatnonzero(counts)
    total = max(int(counts.sum()), 1)
    spread = pieces.sparkSession.createDataFrame(
        [(int(n), int(counts[n]) * BLOCKS // total + 1) for n in lengths], "length long, blocks long")
    dealt = pieces.join(F.broadcast(spread), "length").withColumn(
        "block", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), "blocks")).drop("blocks")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").agg(F.count("*").alias("n")).select(
        "length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("id", "piece", "ids_crc32"))
    return (dealt.withColumn("within", within).join(F.broadcast(sizes), ["length", "block"])
            .withColumn("number", F.col("before") + F.col("within") - 1).drop("block", "within", "before"))


def _placed(places: np.ndarray):
    lengths, firsts, copies, sequences, offsets = places
    shift = int(firsts.max(initial=0)).bit_length() + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (lengths << shift) + firsts
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.searchsorted(keys, (length << shift) + np.minimum(number, (1 << shift) - 1), "right") - 1
            nth = number - firsts[row]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequences[row] + nth // copies[row]),
                 pa.array(offsets[row] + nth % copies[row] * length)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE,
         end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """(``id_col``, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row.

    ``tokenizer`` is the path of a definition that drops white space; the tasks need no
    copy of the file. Every text ends with ``end_id``, so a null or empty one is a piece of
    one token. Texts of more than ``size`` tokens are cut into pieces of that size and a
    rest. start counts the tokens of the text before the piece, offset those of the sequence;
    ids_crc32 is taken over little-endian unsigned 32-bit ids. ``with_ids`` adds the ids as
    a column. Repeated rows and null ids are documents of their own. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    pieces = settled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cut(definition, size, end_id, with_ids), fields), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r.length] = r["count"]
    numbered = _numbered(pieces, counts).select(*pieces.columns, "number")
    return numbered.mapInArrow(_placed(_places(plan(counts))), f"{fields}, sequence_id long, offset long").withColumnRenamed("id", id_col)
