"""Resampling towards a target, against a version that loops over texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ticklake.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _runs(text, longest, buckets):
    words = WORD.findall((text or "").translate(UPPER))
    runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def _expected(docs, target, longest=1, buckets=10000, percent=10, min_words=20):
    own = [(i, *_runs(text, longest, buckets)) for i, text in docs]
    s = Counter(b for _, _, runs in own for b in runs)
    t = Counter(b for text in target for b in _runs(text, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))
            for b in range(buckets)]
    rows = []
    for i, n_words, runs in own:
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def _tables(spark):
    common, wanted = "the of and to in that Was é".split(), "proof lemma theorem 42 sum".split()
    docs = [(i, " ".join((wanted if (i * j) % 7 < i % 5 else common)[(i + j * j) % 5] for j in range(i % 60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "... !?"), (303, "Über-straße_x,Y\nz\x7fq " * 9)]
    docs += [(304, "word " * 700_000)]  # longer than one chunk of a task
    target = ["Lemma 42: the sum", None, "theorem, proof of theorem"]
    return (docs, target, spark.createDataFrame([(i, t, "old") for i, t in docs], "doc_id long, text string, score string"),
            spark.createDataFrame([(t,) for t in target], "text string"))


def test_equals_a_plain_version(spark):
    docs, target, table, wanted = _tables(spark)
    assert sorted(map(tuple, resample(table, wanted).collect())) == _expected(docs, target)
    got = resample(table.repartition(5), wanted, longest=3, buckets=512, percent=50, min_words=5)
    assert sorted(map(tuple, got.collect())) == _expected(docs, target, 3, 512, 50, 5)


def test_draws_texts_like_the_target(spark):
    docs, _, table, wanted = _tables(spark)
    rows = resample(table, wanted).where("n_words >= 20").collect()
    drawn, others = ([r.weight for r in rows if (r.rank is not None) == d] for d in (True, False))
    assert sum(drawn) / len(drawn) > sum(others) / len(others)


def test_odd_rows_and_empty_tables(spark):
    long = " ".join(["same"] * 30)
    docs = spark.createDataFrame([(None, long), (1, long), (1, long), (None, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    out = resample(docs, target, percent=100).collect()
    assert len(out) == 4 and sorted(r["rank"] for r in out if r.n_words) == [1, 2, 3]
    assert resample(docs.limit(0), target).count() == 0
