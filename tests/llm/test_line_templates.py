"""Boilerplate lines with variable fields go, prose stays. All texts are made up for the test."""

import random

from ticklake.llm import line_templates
from ticklake.llm.hash_filter import hash_bits
from ticklake.llm.line_templates import drop_template_lines


def test_templates_with_variable_fields_are_dropped(spark):
    pick = random.Random(1)
    names = ["anna", "bert", "carl", "dora", "emil", "fritz"]
    rows = []
    for k in range(40):
        prose = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 5) for _ in range(pick.randint(5, 30))) for _ in range(3)]
        boiler = [f"Posted on 2024-01-{k:02d} by {pick.choice(names)} in the news section", "Home | About | Contact | Help"]
        rows.append((k, "\n".join([boiler[0], *prose, boiler[1]]), "\n".join(prose)))
    copy = "one prose line that many copies of one text hold"
    rows += [(100 + k, copy, copy) for k in range(30)]
    rows += [(200, None, None), (201, "", ""), (202, "short\n\nline", "short\n\nline")]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, line int").repartition(3)
    assert {r.doc_id: r.kept for r in drop_template_lines(docs).collect()} == {i: kept for i, _, kept in rows}


def test_a_template_needs_enough_texts(spark):
    rows = [(k, f"Copyright {k} by the same old company\nown{k} text{k} is here") for k in range(9)]
    docs = spark.createDataFrame([*rows, (None, "x"), (3, rows[3][1])], "doc_id long, text string")
    assert {r.n_dropped for r in drop_template_lines(docs).collect()} == {0}
    found = drop_template_lines(docs, min_texts=9).collect()
    assert sorted(r.n_dropped for r in found)[:2] == [0, 1] or {r.n_dropped for r in found} == {0, 2}
    assert drop_template_lines(docs.limit(0)).count() == 0


def _kept(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.kept for r in drop_template_lines(docs).collect()}


def test_a_leaf_may_hold_several_templates(spark):
    lines = ["This article was written by our news editors in Berlin",
             "This article was first published on the company blog yesterday",
             "This article was paid for with a grant from {}"]
    places = ["Rome", "Oslo", "Bonn", "Kiel", "yesterday"]
    texts = [lines[k % 3].format(places[k // 3 % 5]) + f"\nword{'x' * k}" for k in range(45)]
    assert _kept(spark, texts) == {k: f"word{'x' * k}" for k in range(45)}


def test_prose_with_equal_beginnings_stays(spark):
    texts = [f"It was a {'d' * k} {'n' * k}\nIt was a long {'d' * k} {'n' * k} again" for k in range(1, 30)]
    assert _kept(spark, texts) == dict(enumerate(texts))


def test_short_lines_go_if_they_recur_whole(spark):
    texts = [f"All rights reserved.\nAll rights {'x' * k}\nPage {k}\n{k}\n\nShare" for k in range(1, 13)]
    assert _kept(spark, texts) == {k - 1: f"All rights {'x' * k}\n{k}\n" for k in range(1, 13)}


def test_one_text_counts_once_however_many_lines_it_holds(spark):
    long = "\n".join(f"Then the old king went to the town of {'x' * k}" for k in range(1, 30))
    texts = [long, *(f"Then the old {' '.join(c * k for c in 'abcdefg')}" for k in range(1, 15))]
    assert _kept(spark, texts) == dict(enumerate(texts))


def test_lines_without_a_core_are_not_repeated_for_every_token(spark):
    places = "transform(sequence({}, {}), k -> struct(-20L AS rank, k AS place, {} * 100L + k AS token))"
    lines = spark.range(50).selectExpr("7L AS leaf", "id AS body", f"{places.format(0, 29, 'id')} AS places")
    core = spark.range(1).selectExpr("7L AS leaf", f"{places.format(3, 5, 12)} AS core")
    assert [tuple(r) for r in line_templates._holding_cores(lines, core).collect()] == [(7, 12)]
    near = lines.selectExpr("leaf", "body", "places", "transform(places, x -> xxhash64(leaf, x)) AS spots").mapInArrow(
        line_templates._near_cores(hash_bits(core.selectExpr("xxhash64(leaf, array_max(core)) AS spot"), "spot")),
        "leaf long, body long, places array<struct<rank: long, place: int, token: long>>, spot long")
    assert near.count() < 5
