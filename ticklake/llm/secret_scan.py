"""Secrets in text: fixed patterns, and random-looking strings told from identifiers by Markov models.

Two character-transition models, of random strings and of ordinary identifiers,
are counted from labelled samples. A token is a secret if its log-likelihood
ratio between them is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LEAST = 12
KINDS = ("assign", "access", "hex", "random")

# Tokens the models judge, and the shorter ones that also teach what identifiers look like.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SAMPLE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")

# Log-likelihood ratio, in nats, from which a token counts as random: odds of about 400 to one.
MIN_RATIO = 6.0

# The models are fitted on about this many documents at most.
TRAINING_DOCUMENTS = 20_000

PRIOR = 10.0

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.full(256, len(_ALPHABET), np.int64)  # anything else is one further character
_CODES[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(len(_ALPHABET))
_SIZE = len(_ALPHABET) + 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches, by start."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LEAST]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _transitions(token: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(token.encode("utf-8", "replace"), np.uint8)]
    return codes[:-1] * _SIZE + codes[1:]


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(value, secret): values the fixed patterns find, and the other long tokens of the same texts."""
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, labels = [], []
            for text in batch.column("text").to_pylist():
                at = 0
                for start, kind, end in [*base_spans(text or ""), (len(text or ""), 3, 0)]:
                    plain = SAMPLE.findall(text or "", at, max(start, at))
                    values += plain
                    labels += [False] * len(plain)
                    if kind < 3:
                        values.append(re.split("[ :=\"']", text[start:end].rstrip("="))[-1])
                        labels.append(True)
                        at = max(at, end)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(labels, pa.bool_())],
                                             names=["value", "secret"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(samples, "value string, secret boolean")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character transition, from labelled (value, secret) rows.

    Only the counts of character pairs reach the driver. Each character's
    transitions start from ``PRIOR`` draws by plain character frequency, and one
    sighting of each pair is set aside, so a secret hidden among the identifiers
    does not vouch for itself. Without samples all transitions are equally likely.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for value, secret in zip(batch.column("value").to_pylist(), batch.column("secret").to_pylist()):
                np.add.at(totals[int(bool(secret))], _transitions(value or ""), 1)
        secret, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(secret), pa.array(pair), pa.array(totals[secret, pair])],
                                         names=["secret", "pair", "n"])

    counts = np.zeros((2, _SIZE * _SIZE))
    for r in samples.mapInArrow(count, "secret long, pair long, n long").groupBy("secret", "pair").agg(
            F.sum("n").alias("n")).collect():
        counts[r.secret, r.pair] += r.n
    pairs = counts.reshape(2, _SIZE, _SIZE)
    single = pairs.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True)
    pairs = np.maximum(pairs - 1, 0)
    logs = np.log((pairs + PRIOR * single) / (pairs.sum(axis=2, keepdims=True) + PRIOR)).reshape(2, -1)
    return logs[1] - logs[0]


def ratio(token: str, model: np.ndarray) -> float:
    """How much likelier a token is as a random string than as an identifier, in nats."""
    return float(model[_transitions(token)].sum())


def _scan(model: np.ndarray, min_ratio: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                spans = base_spans(text or "")
                base = list(spans)
                for m in TOKEN.finditer(text or ""):
                    if ratio(m[0], model) >= min_ratio and not any(a < m.end() and m.start() < b for a, _, b in base):
                        spans.append((m.start(), 3, m.end()))
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, _SPANS)], names=["id", "spans"])

    return scan


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, model: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text",
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """(``id_col``, spans: kind, start, end) for every row, in code points, ordered by start.

    Kinds are assign, access and hex for the fixed patterns and random for
    tokens of 20 or more characters that the model finds and no pattern covers.
    Without a model one is trained on the table's own labelled samples. A null
    text is empty; repeated rows and null ids keep their rows. Other columns are ignored.
    """
    if model is None:
        share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
        model = train(labelled_samples(docs if share == 1.0 else docs.sample(share, seed=1), text_col))
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(model, min_ratio), "id long, spans array<struct<kind: string, start: long, end: long>>")
    return found.withColumnRenamed("id", id_col)
