"""Placement by the hash tree: proportions, movement and slots."""

from collections import Counter

from pyspark.sql import functions as F

from ticklake.llm.shard_tree import Shard, even_tree, place, shard_of, with_slots


def _placed(spark, tree, n=20000):
    return [r.s for r in spark.range(n).orderBy("id").select(shard_of(F.col("id"), tree).alias("s")).collect()]


def test_shards_fill_in_proportion_to_weight(spark):
    tree = [Shard("a", "1", 0, 1.0), Shard("a", "1", 1, 3.0), Shard("a", "2", 2, 2.0), Shard("b", "1", 3, 4.0),
            Shard("b", "2", 4, 0.0)]
    found = Counter(_placed(spark, tree))
    assert set(found) == {0, 1, 2, 3}
    for shard in tree[:4]:
        assert abs(found[shard.number] - 2000 * shard.weight) < 250


def test_a_new_region_takes_rows_only_into_itself(spark):
    before, after = _placed(spark, even_tree(16)), _placed(spark, even_tree(17))
    moved = [(a, b) for a, b in zip(before, after) if a != b]
    assert {b for _, b in moved} == {16}
    assert abs(len(moved) - 20000 / 17) < 200 and len({a for a, _ in moved}) == 16


def test_a_changed_weight_moves_nothing_between_other_regions(spark):
    tree = even_tree(12)
    heavier = [Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    region = [s.region for s in tree]
    moves = {(region[a], region[b]) for a, b in zip(_placed(spark, tree), _placed(spark, heavier)) if a != b}
    assert moves <= {("region0", "region1"), ("region2", "region1"), ("region1", "region1")}


def test_slots_have_no_gaps_and_odd_rows_have_places(spark):
    rows = [(k, "é" * (k % 5)) for k in range(500)] + [(None, None), (7, "b"), (7, "b")]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, shard int")
    found = place(docs, even_tree(4), even_tree(5)).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(found) == len(rows) and all(r.grown_shard in (r.shard, 4) for r in found)
    assert [(r.size, r.text_crc32) for r in found if r.doc_id is None] == [(1, 0)]
    assert place(docs.limit(0), even_tree(4)).count() == 0


def test_columns_of_any_name_come_through_numbering(spark):
    rows = spark.createDataFrame([(k, 0, 5, 6, 7) for k in range(3)], "doc_id long, shard int, _block int, _before int, block int")
    got = with_slots(rows, "shard", "doc_id")
    assert got.columns == [*rows.columns, "slot"]
    assert sorted(r.slot for r in got.collect()) == [0, 1, 2] and {tuple(r)[2:5] for r in got.collect()} == {(5, 6, 7)}
