"""Mixtures: exponents, budgets and the order of blocks."""

import math
from collections import Counter

import pytest

from ticklake.llm.mixing import exponent_for, mix

SIZES = {"big": 2000, "mid": 400, "small": 100, None: 50}


def _docs(spark):
    rows = [(s, " ".join(["w"] * 10)) for s, n in SIZES.items() for _ in range(n)]
    return spark.createDataFrame([(i, s, t, "old") for i, (s, t) in enumerate(rows)],
                                 "doc_id long, source string, text string, epoch string")


def test_exponent_meets_entropy_or_repeats(spark):
    shares = [n / 2550 for n in SIZES.values()]
    table = spark.createDataFrame([(s,) for s in shares], "share double")
    exponent = exponent_for(table, entropy=1.1)
    weights = [s ** exponent / sum(x ** exponent for x in shares) for s in shares]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.1, abs=1e-5)
    assert (2000 / 50) ** (1 - exponent_for(table, max_repeats=3)) == pytest.approx(3, abs=1e-4)
    assert exponent_for(table, entropy=9) == 0 and exponent_for(table, max_repeats=1) == 1


def test_default_uses_every_document_and_keeps_the_limit(spark):
    used = mix(_docs(spark), max_repeats=4).collect()
    times = Counter(r.doc_id for r in used)
    assert len(times) == 2550 and max(times.values()) <= 4
    by_source = Counter(r.source for r in used)
    assert by_source["big"] == 2000 and by_source[None] == pytest.approx(200, abs=3)
    assert len({(r.doc_id, r.epoch) for r in used}) == len(used)


def test_budget_and_every_stretch_follow_the_weights(spark):
    used = mix(_docs(spark), entropy=1.1, budget_tokens=10000).collect()
    assert len(used) == pytest.approx(1000, abs=15)
    half = Counter(r.source for r in used if r.progress < 0.5)
    whole = Counter(r.source for r in used)
    assert all(half[s] == pytest.approx(whole[s] / 2, abs=8) for s in SIZES)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", ""), (1, "a", "")], "doc_id long, source string, text string")
    assert len({(r.doc_id, r.source) for r in mix(docs).collect()}) == 2
    assert mix(docs.limit(0)).count() == 0


def test_columns_of_any_name_come_through_mixing(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, 6)], "doc_id long, text string, source string, _block int, block int")
    assert [tuple(r)[:5] for r in mix(docs).collect()] == [(1, "a b", "s", 5, 6)]
