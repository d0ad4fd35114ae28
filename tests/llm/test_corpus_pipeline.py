"""The whole pipeline over a small corpus made up for the test."""

import random

import corpus_pipeline


def test_each_stage_decides_and_clean_documents_stay(spark, tmp_path):
    pick = random.Random(8)

    def prose(n):
        return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(n))

    item, copied = prose(40), prose(120)
    texts = {k: prose(pick.randint(40, 200)) for k in range(1, 60)}
    texts |= {100: copied, 101: copied, 102: copied + " more", 103: prose(30) + " " + item, 104: "junk", 105: None, 106: ""}
    docs = spark.createDataFrame([(k, t, "en", f"src{min(k % 9, 2)}", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    assert {r.doc_id for r in rows} == {*range(1, 60), 100}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
