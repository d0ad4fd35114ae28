"""Packing: token ids against the tokenizer itself, the reduction against the best packing there is."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm.packing import best_fit, fix_dominant_sets, pack, plan
from ticklake.llm.token_ids import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = ["it's 'small ''t a-'s don''T 'S'Sx", "Ünïcode É́x é İstanbul ΣΑΣ. x²½ 12ab", "a\x1cb\x85c　d e\xa0f \t\n\x0b\x0c g",
             "", "日本語 テキスト🙂🙂 'll've 're", "ß ẞ ÿŸ ×÷ _a_b_ \x00 \x7f ﬁ", "x<|endoftext|>y <|startoftext|>", "Plain words, twice. Plain words!"]


def test_ids_are_those_of_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as f:
        encode = TextEncoder(f.read())
    whole = Tokenizer.from_file(TOKENIZER)
    for _ in range(2):  # the second time from what is known
        for text, ids in zip(ODD_TEXTS, encode([t.encode() for t in ODD_TEXTS])):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def _fewest(items, size):
    """By trying every place for every item."""
    best = len(items)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - items[k]])
        place(k + 1, [*rooms, size - items[k]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(4))
def test_fixed_sets_belong_to_a_best_packing(seed):
    draw = random.Random(seed)
    for _ in range(150):
        size = draw.choice([10, 17, 30, 50])
        items = [draw.randint(draw.choice([1, size // 4]), size) for _ in range(draw.randint(1, 9))]
        counts = np.bincount(items, minlength=size + 1)
        fixed, left = fix_dominant_sets(counts)
        rest = np.repeat(np.arange(size + 1), left).tolist()
        assert sum(times for _, times in fixed) + _fewest(rest, size) == _fewest(items, size), (size, items)


def test_plan_holds_every_piece_once():
    counts = np.bincount(np.random.default_rng(1).integers(1, 101, 5000), minlength=101)
    for patterns in (plan(counts), best_fit(counts)):
        held = np.zeros_like(counts)
        for pattern, times in patterns:
            assert sum(length * copies for length, copies in pattern) <= 100
            for length, copies in pattern:
                held[length] += copies * times
        assert held.tolist() == counts.tolist()
    tokens = int((counts * np.arange(101)).sum())
    assert sum(t for _, t in plan(counts)) <= 1.005 * tokens / 100


def _check(docs, rows, size):
    whole = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in docs:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc.pop(doc), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32, r.ids) for r in pieces] == [
            (k, at, len(ids[at:at + size]), zlib.crc32(np.array(ids[at:at + size], "<u4").tobytes()), ids[at:at + size])
            for k, at in enumerate(range(0, len(ids), size))]
    assert not by_doc
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(by_sequence)


def test_round_trip(spark):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice(["one", "two,", "Überlong", "x9"]) for _ in range(draw.randint(0, 70)))) for i in range(400)]
    docs += [(400 + i, t) for i, t in enumerate([None, "", *ODD_TEXTS])]
    docs += [(500 + i, "the same copy") for i in range(300)] + [(900, "very long text " * 160_000)]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, sequence_id string").repartition(6)
    rows = pack(table, TOKENIZER, size=64, with_ids=True).collect()
    assert _check(docs, rows, 64) <= 1.005 * sum(r.length for r in rows) / 64 + 1


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    rows = pack(docs, TOKENIZER).collect()
    assert sorted((r.offset, r.length) for r in rows) in ([(0, 3), (3, 3), (6, 1)],)
    assert pack(docs.limit(0), TOKENIZER).count() == 0
