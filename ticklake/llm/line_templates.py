"""Removal of boilerplate lines by a fixed-depth template tree, as used for parsing logs.

A line descends by its number of tokens and its leading tokens, with fields that
hold digits masked, to a leaf. A leaf may hold several templates: each line names
one by those of its further tokens that most texts hold at the same place, and
the rest are variable fields. Lines are dropped once enough different texts hold
their template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .hash_filter import hash_bits, may_hold
from .repeats import NO_ID, keyed
from .text_arrays import mix

DEPTH = 3
MIN_TEXTS = 10

# Percentage of the tokens after the leading ones that lines of one template share.
SIMILAR = 60

_FIELD = re.compile(rb"(?<!\S)[^\s0-9]*[0-9]\S*")
_WILD = b"<*>"

# Lines whose tokens a task remembers having passed on.
_SENT = 1 << 20


def _hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


_FIELD_TOKEN = _hash(_WILD)


def _lines(text: str | None) -> Iterator[tuple[int, int, list[bytes]]]:
    """(line number, leaf, masked tokens) of every line that holds more than fields."""
    for k, line in enumerate(_FIELD.sub(_WILD, (text or "").encode()).split(b"\n")):
        tokens = line.split()
        if tokens.count(_WILD) < len(tokens):
            yield k, _hash(b"%d " % len(tokens) + b" ".join(tokens[:DEPTH])), tokens


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves, tags = [], []
        for tag, text in zip(batch.column("tag").to_pylist(), batch.column("text").to_pylist()):
            own = {leaf for _, leaf, _ in _lines(text)}
            leaves += own
            tags += [tag] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), pa.array(tags, pa.int32())], names=["leaf", "tag"])


def _members(bits: np.ndarray):
    """The lines of recurring leaves, with a hash per token after the leading ones.

    ``again`` lists the places whose token an earlier, differing line of the text has in the same leaf.
    The hashes are null where the task has passed them on before and ``again`` is empty.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            out = []
            if len(sent) > _SENT:
                sent.clear()
            for doc, tag, text in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text"))):
                bodies: dict[tuple[int, int], tuple[list[int], list[int]]] = {}
                seen: dict[int, set[tuple[int, int]]] = {}
                for k, leaf, tokens in _lines(text):
                    slot = leaf & (8 * len(bits) - 1)
                    if bits[slot >> 3] >> (slot & 7) & 1:
                        body = _hash(b" ".join(tokens))
                        if (leaf, body) not in bodies:
                            rest = [_hash(t) for t in tokens[DEPTH:]]
                            held = seen.setdefault(leaf, set())
                            bodies[leaf, body] = rest, [p for p, t in enumerate(rest) if (p, t) in held]
                            held.update(enumerate(rest))
                        rest, again = bodies[leaf, body]
                        known = (leaf, body) in sent and not again
                        sent.add((leaf, body))
                        out.append((doc, tag, k, leaf, body, None if known else rest, again))
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(),
                                                          pa.list_(pa.int64()), pa.list_(pa.int32())))],
                names=["id", "tag", "line", "leaf", "body", "tokens", "again"])

    return members


def _places(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token of the lines of a batch: its line's row, its place, the token, and a hash of leaf, place and token."""
    tokens = part.column("tokens")
    sizes = np.diff(tokens.offsets.to_numpy())
    row = np.repeat(np.arange(part.num_rows), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    token = tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    leaf = part.column("leaf").to_numpy()[row].view(np.uint64)
    return row, place, token, mix(mix(leaf + place.astype(np.uint64)) + token.view(np.uint64))


def _held_bits(lines: DataFrame, min_texts: int) -> np.ndarray:
    """Bitmap of the tokens that enough texts may hold at their place: rare ones need no shuffle by leaf and token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            row, _, _, spots = _places(part)
            found, inverse = np.unique(spots, return_inverse=True)
            texts = np.bincount(inverse, part.column("texts").to_numpy()[row], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(texts)], names=["spot", "texts"])

    counts = lines.select("leaf", "texts", "tokens").mapInArrow(count, "spot long, texts long").groupBy("spot").agg(
        F.sum("texts").alias("texts"))
    return hash_bits(counts.where(F.col("texts") >= min_texts), "spot")


def _often_held(bits: np.ndarray):
    """Lines exploded to those of their tokens that ``bits`` may hold."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            row, place, token, spots = _places(part)
            kept = may_hold(bits, spots)
            sizes = np.diff(part.column("tokens").offsets.to_numpy())
            line = part.select(["leaf", "body", "texts"]).take(pa.array(row[kept]))
            yield pa.RecordBatch.from_arrays(
                [*line.columns, pa.array(sizes[row[kept]].astype(np.int32)), pa.array(place[kept].astype(np.int32)),
                 pa.array(token[kept])], names=["leaf", "body", "texts", "n", "place", "token"])

    return tokens


def _cores(members: DataFrame, lines: DataFrame, min_texts: int) -> DataFrame:
    """(leaf, body, texts, places, core) of lines that may share a template with others.

    ``places`` are the line's tokens that enough texts hold at their place, the most held first.
    ``core`` is the part that names its template: the most held word, and the most held of the others.
    """
    at = lines.mapInArrow(_often_held(_held_bits(lines, min_texts)),
                          "leaf long, body long, texts long, n int, place int, token long")
    # A text that holds a token in several lines of the leaf counts once.
    again = members.where(F.size("again") > 0).dropDuplicates(["leaf", "body", "tag"]).select(
        "leaf", "tokens", F.explode("again").alias("place")).select(
        "leaf", "place", F.expr("tokens[place]").alias("token"), F.lit(-1).cast("long").alias("texts"))
    held = at.select("leaf", "place", "token", "texts").unionByName(again).groupBy("leaf", "place", "token").agg(
        F.sum("texts").alias("held")).where(F.col("held") >= min_texts)
    need = F.ceil(F.col("n") * SIMILAR / 100).cast("int")
    word = F.expr(f"filter(places, x -> x.token <> {_FIELD_TOKEN}L)[0]")
    return (at.join(held, ["leaf", "place", "token"]).groupBy("leaf", "body", "texts", "n").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("held")).alias("rank"), "place", "token"))).alias("places"))
        .where(F.size("places") >= need).withColumn("word", word).where("word IS NOT NULL")
        .select("leaf", "body", "texts", "places", F.concat(F.array("word"), F.slice(
            F.expr("filter(places, x -> x.place <> word.place)"), F.lit(1), need - 1)).alias("core")))


def _near_cores(bits: np.ndarray):
    """Lines with each ``spot`` that ``bits`` may hold; most lines of prose have none and end here."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            spots = part.column("spots")
            row = np.repeat(np.arange(part.num_rows), np.diff(spots.offsets.to_numpy()))
            spot = spots.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            kept = may_hold(bits, spot)
            lines = part.select(["leaf", "body", "places"]).take(pa.array(row[kept]))
            yield pa.RecordBatch.from_arrays([*lines.columns, pa.array(spot[kept])], names=["leaf", "body", "places", "spot"])

    return near


def _holding_cores(lines: DataFrame, named: DataFrame) -> DataFrame:
    """(leaf, body) of lines that hold all of a core (leaf, core) at its places.

    They are looked up by the core's least held token. Only lines that may hold one are
    shuffled: repeated for every token, the lines' tokens would outgrow the corpus.
    """
    named = named.withColumn("spot", F.xxhash64("leaf", F.array_max("core")))
    near = lines.select("leaf", "body", "places", F.expr("transform(places, x -> xxhash64(leaf, x))").alias("spots")).mapInArrow(
        _near_cores(hash_bits(named, "spot")),
        "leaf long, body long, places array<struct<rank: long, place: int, token: long>>, spot long")
    return near.join(named, ["leaf", "spot"]).where(F.size(F.array_except("core", "places")) == 0).select("leaf", "body")


def _templates(members: DataFrame, min_texts: int) -> DataFrame:
    """(leaf, body): the lines that belong to a template held by at least ``min_texts`` different texts."""
    lines = members.groupBy("leaf", "body", "tag").agg(F.first("tokens", True).alias("tokens")).groupBy("leaf", "body").agg(
        F.count("*").alias("texts"), F.first("tokens", True).alias("tokens")).checkpoint()
    whole = lines.where(F.col("texts") >= min_texts).select("leaf", "body")
    cores = _cores(members, lines, min_texts).withColumn("key", F.xxhash64("core")).checkpoint()
    # Lines that enough texts hold settle their template; the texts of the others are told apart by tag.
    rare = cores.where(F.col("texts") < min_texts)
    tags = members.select("leaf", "body", "tag").join(rare.select("leaf", "body", "key"), ["leaf", "body"]).select(
        "leaf", "key", "tag").distinct().groupBy("leaf", "key").count().where(F.col("count") >= min_texts)
    found = cores.where(F.col("texts") >= min_texts).select("leaf", "key").unionByName(
        tags.select("leaf", "key")).distinct().checkpoint()
    own = rare.join(found, ["leaf", "key"], "left_semi")
    # A field may hold a token that other templates of the leaf made common: such lines hold a template's core too.
    named = cores.join(found, ["leaf", "key"], "left_semi").groupBy("leaf", "key").agg(F.first("core").alias("core"))
    close = _holding_cores(rare.join(found, ["leaf", "key"], "left_anti"), named.select("leaf", "core"))
    return whole.unionByName(own.select("leaf", "body")).unionByName(close)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
            lines, drop = (text.split("\n") if text is not None else []), set(drop or ())
            kept = "\n".join(x for k, x in enumerate(lines) if k not in drop) if text is not None else None
            out.append((len(lines), len(drop), kept))
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
            names=["id", "n_lines", "n_dropped", "kept"])


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_texts: int = MIN_TEXTS) -> DataFrame:
    """(``id_col``, n_lines, n_dropped, kept): every text without lines of recurring templates.

    Lines end at a newline. Exact copies of a text count once towards
    ``min_texts``, so copied documents do not make their own prose boilerplate.
    Lines of up to ``DEPTH`` tokens go only if the whole masked line recurs, and
    lines of nothing but fields stay. A null text stays null with no lines;
    repeated rows and null ids keep their rows. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    recurring = (texts.mapInArrow(_leaves, "leaf long, tag int").distinct().groupBy("leaf").count()
                 .where(F.col("count") >= min_texts))
    members = texts.mapInArrow(_members(hash_bits(recurring, "leaf")), "id long, tag int, line int, leaf long, body long, "
                               "tokens array<long>, again array<int>").checkpoint()
    dropped = members.join(_templates(members, min_texts), ["leaf", "body"], "left_semi").groupBy("id", "tag").agg(
        F.collect_set("line").alias("lines"))
    out = texts.join(dropped, ["id", "tag"], "left").mapInArrow(_cut, "id long, n_lines long, n_dropped long, kept string")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_lines", "n_dropped", "kept")
