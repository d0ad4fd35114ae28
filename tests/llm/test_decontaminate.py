"""Planted passages of test items are found, whole or edited; chance phrases are not."""

import random

import numpy as np

from ticklake.llm.decontaminate import _SEEDS, _rare_seeds, _seeds, align, drop_leaks, find_leaks


def _plain_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_textbook_table():
    pick = np.random.default_rng(1)
    for _ in range(60):
        a, b = pick.integers(0, 5, pick.integers(1, 20)), pick.integers(0, 5, pick.integers(1, 30))
        assert align(a, b)[0] == _plain_alignment(a, b)


def _tables(spark):
    """Items and documents of random words, made up for the test."""
    pick = random.Random(4)
    words = [f"w{k}" for k in range(400)] + ["the", "of", "and"] * 60
    items = [[pick.choice(words) for _ in range(pick.randint(20, 60))] for _ in range(12)]

    def prose(n):
        return [pick.choice(words) for _ in range(n)]

    docs, leaked = [], {}
    for k in range(60):
        body, item = prose(pick.randint(20, 400)), items[k % 12]
        if k % 3 == 0:
            copy = list(item)
            if k % 2:
                for _ in range(len(copy) // 8):
                    copy[pick.randrange(len(copy))] = "edited"
                copy.insert(len(copy) // 2, "inserted")
            at = pick.randrange(len(body))
            body = body[:at] + [w.upper() + "," if k % 4 == 0 else w for w in copy] + body[at:]
            leaked[k] = (k % 12, at)
        docs.append((k, " ".join(body)))
    docs += [(100, None), (101, ""), (102, "the of and")]
    return (spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, item_id int").repartition(4),
            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "the of")],
                                  "item_id long, text string"), leaked)


def test_exact_and_edited_copies_are_found_where_they_stand(spark):
    docs, items, leaked = _tables(spark)
    found = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, (i, _) in leaked.items()}
    assert all(abs(r.first_word - leaked[r.doc_id][1]) <= 3 and r.score > 0.6 for r in found)
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - set(leaked)


def test_odd_tables(spark):
    text = " ".join(f"q{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(9, text), (9, text)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in find_leaks(docs, items).collect()) == [(0, 9), (1, 9)]
    assert [r.doc_id for r in drop_leaks(docs, items).collect()] == [2]
    assert find_leaks(docs.limit(0), items).count() == 0 and drop_leaks(docs, items.limit(0)).count() == 4


def test_an_edited_item_is_found_however_many_documents_hold_it(spark):
    item = [f"q{k}" for k in range(1, 16)]
    edited = " ".join("edited" if k in (4, 9, 14) else w for k, w in enumerate(item, 1))
    docs = spark.createDataFrame([(k, f"own{k} {edited} text{k}") for k in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, items).collect()} == set(range(40))


def test_short_items_are_found_where_they_stand_whole(spark):
    docs = spark.createDataFrame([(1, "He asked: who wrote the Iliad? Nobody knew."), (2, "who wrote the long Iliad"),
                                  (3, "who wrote the Odyssey"), (4, "name the largest moon of Saturn")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote the Iliad?"), (2, "Name the largest moon of Saturn.")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.score, r.first_word, r.end_word) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1, 1.0, 2, 6), (4, 2, 1.0, 0, 6)}


def test_items_with_a_common_opening_match_like_aligning_every_pair(spark):
    """Made-up questions that all open alike: the opening pairs none of them, and no match is lost."""
    pick = random.Random(9)
    words = [f"w{k}" for k in range(300)]
    opening = "read the passage below and answer the question about".split()
    items = {k: opening + [pick.choice(words) for _ in range(20)] for k in range(20)}
    docs = {}
    for k in range(30):
        held = list(items[k % 20])
        if k % 3:
            held[pick.randrange(9, 29)] = "edited"
        docs[k] = [pick.choice(words) for _ in range(10)] + (opening if k % 5 == 0 else held) + [pick.choice(words)]
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if _plain_alignment(item, text) >= len(item)}
    tables = [spark.createDataFrame([(k, " ".join(t)) for k, t in rows.items()], f"{name} long, text string")
              for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert want == {(d, d % 20) for d in docs if d % 5}
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).collect()} == want
    grams = tables[1].selectExpr("item_id AS id", "hash(text) AS tag", "text").mapInArrow(_seeds(None), _SEEDS)
    assert _rare_seeds(grams).agg({"place": "min"}).first()[0] == len(opening) - 3


def test_columns_of_any_name_come_through(spark):
    text = " ".join(f"q{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, "x", 5, 6, 7)], "doc_id long, text string, _id int, id int, tag int")
    items = spark.createDataFrame([(9, text)], "item_id long, text string")
    assert [tuple(r) for r in drop_leaks(docs, items).collect()] == [(2, "x", 5, 6, 7)]
