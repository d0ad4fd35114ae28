"""Repeated bytes and passages against brute force over small made-up texts."""

import random
import re

from ticklake.llm import repeats, suffix_dedup
from ticklake.llm.substring_dedup import remove_repeated_passages
from ticklake.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, id string, runs int"


def _texts():
    """Random words with copies, near copies, shared passages and odd rows, all made up for the test."""
    pick = random.Random(5)
    words = [pick.choice("abcdefgh") * pick.randint(1, 3) + pick.choice("xyzé") for _ in range(60)]

    def prose(n):
        return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\n", "\t "]) for _ in range(n))

    shared, copy = prose(40), prose(150)
    texts = [None, "", "   ", "short", copy, copy, copy[:300] + "!" + copy[300:], "ab " * 200, "\x00" * 130, "\x00" * 131]
    texts += [prose(pick.randint(1, 60)) + shared + prose(pick.randint(0, 60)) for _ in range(8)]
    texts += [prose(5) + shared[7:], shared[:-9] + prose(30) + shared, prose(900)]
    pick.shuffle(texts)
    return list(enumerate(texts))


def _bytes_by_brute_force(rows, n):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for s in range(len(data) - n + 1):
            if data[s:s + n] in seen:
                cut[s:s + n] = b"\1" * n
            seen.add(data[s:s + n])
        spans = sum(c and not (k and cut[k - 1]) for k, c in enumerate(cut))
        out[i] = (len(data), sum(cut), spans, bytes(b for b, c in zip(data, cut) if not c))
    return out


def _words_by_brute_force(rows, n):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        cut, own = [False] * len(words), set()
        for s in range(len(words) - n + 1):
            window = tuple(words[s:s + n])
            own.add(window)
            if window in seen:
                cut[s:s + n] = [True] * n
        seen |= own
        out[i] = (len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode())
    return out


def test_bytes_that_stand_earlier_go(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    for length in (100, 20):
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_bytes(docs, min_bytes=length).collect()}
        assert got == _bytes_by_brute_force(rows, length)


def test_runs_of_very_frequent_grams_are_split_exactly(spark, monkeypatch):
    def every_gram(texts, unit):
        return [r.gram for r in texts.mapInArrow(repeats._scan(unit), repeats._RUNS).select("gram").distinct().collect()]

    monkeypatch.setattr(suffix_dedup, "hot_grams", every_gram)
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for length in (100, 20):
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_bytes(docs, min_bytes=length).collect()}
        assert got == _bytes_by_brute_force(rows, length)


def test_passages_of_earlier_documents_go(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    for length in (13, 5):
        got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, min_words=length).collect()}
        assert got == _words_by_brute_force(rows, length)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "other " * 3), (2, text)], "doc_id long, text string")
    for operator in (remove_repeated_bytes, remove_repeated_passages):
        rows = sorted((r.doc_id is not None, r.doc_id or 0, r.n_removed > 0) for r in operator(docs).collect())
        assert rows == [(False, 0, False), (True, 1, False), (True, 1, False), (True, 2, True)]
        assert operator(docs.limit(0)).count() == 0


def test_shuffled_runs_leave_the_disk_before_texts_are_shuffled(spark):
    """Of all shuffles only the last one, of the runs that were found, still has files."""
    def shuffles():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+_", blocks.getAllFiles().mkString(" ")))

    texts = repeats.keyed(spark.createDataFrame(_texts(), "doc_id long, text string").coalesce(1), "doc_id", "text")
    unit = repeats.Unit(words=False, window=100, gram=40, same_document=True)
    before = shuffles()
    assert repeats.runs_by_document(texts, unit, []).collect()
    assert len(shuffles() - before) == 1
