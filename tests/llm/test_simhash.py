"""SimHash groups against fingerprints and components worked out pair by pair."""

import random

import xxhash
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.simhash import fingerprints, keep_one_per_group, near_duplicate_groups, near_links


def _fingerprint(text, width=4):
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = lower.split()
    shingles = [b" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes, close):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and close(a, b) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(spark):
    pick = random.Random(3)
    words = [pick.choice("abcdefgh") * pick.randint(1, 4) + pick.choice("XYZé") for _ in range(80)]
    texts = [None, "", " \n", "One two", "one  TWO", "É a b c d"]
    for _ in range(15):
        base = [pick.choice(words) for _ in range(pick.randint(3, 300))]
        for _ in range(4):
            texts.append(" ".join(base))
            base[pick.randrange(len(base))] = "changed"
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    prints = {i: _fingerprint(t) for i, t in rows}
    assert {r[0]: r[1] % (1 << 64) for r in fingerprints(docs).collect()} == prints
    for bits in (0, 2, 4, 7):
        expected = _roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
        got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, max_bits=bits).collect()}
        assert got == expected
    kept = {r.doc_id for r in keep_one_per_group(docs).collect()}
    assert kept == set(_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4).values())


def test_links_join_dense_and_sparse_clusters(spark):
    pick = random.Random(9)
    values = set()
    for _ in range(12):
        centre = pick.getrandbits(64)
        values |= {centre ^ sum(1 << pick.randrange(24) for _ in range(3)) for _ in range(60)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(5))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = _roots(signed, lambda a, b: (a % (1 << 64) ^ b % (1 << 64)).bit_count() <= 4)
    assert {v: roots.get(v, v) for v in signed} == expected
    assert links.count() < 45 * len(signed)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "z")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert sorted(r.doc_id or 0 for r in keep_one_per_group(docs).collect()) == [0, 0, 4]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_each_group_keeps_a_document_when_texts_share_an_id(spark):
    rows = [(4, "a b c d e"), (4, "one two three four five"), (4, "x y z"), (1, "x y z"), (4, "a b c d e"), (7, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in keep_one_per_group(docs).collect()) == [(1, "x y z"), *sorted(rows[:2])]


def test_columns_of_any_name_come_through_deduplication(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 5, 6), (2, "a b c d e", 5, 6)], "doc_id long, text string, _tag int, tag int")
    assert [tuple(r) for r in keep_one_per_group(docs).collect()] == [(1, "a b c d e", 5, 6)]
