"""Phrase mining against a version that counts every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ticklake.llm.collocations import top_phrases

UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _expected(docs, min_count, top, covered=50):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        dropped = {q for p, n in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= covered * f[q]}
        rows = []
        for p, a in phrases.items():
            if p not in dropped:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _docs():
    draw = random.Random(5)
    common = [f"w{k}" for k in range(12)] + ["É", "É"]
    fixed = ["New York City", "ad hoc", "et al", "prime  minister", "a\tpriori claim", "x y"]
    docs = []
    for k in range(700):
        words = [draw.choice(fixed) if draw.random() < 0.25 else draw.choice(common[:3 + k % 11]) for _ in range(draw.randint(0, 30))]
        docs.append((draw.choice(["en", "de", None, "und"]), "".join(w + draw.choice([" ", " ", "  ", ", ", ".\n", "!"]) for w in words)))
    return [*docs, ("en", None), ("en", ""), ("fr", "once only"), ("long", "ring a bell " * 300_000), *[("en", "copied line of text")] * 40]


@pytest.mark.parametrize("top", [2000, 40, 3])
def test_equals_counting_everything(spark, top):
    docs = _docs()
    table = spark.createDataFrame([(*d, 1, "p") for d in docs], "lang string, text string, n int, phrase string").repartition(5)
    assert sorted(map(tuple, top_phrases(table, top=top).collect())) == _expected(docs, 10, top)


def test_prefixes_are_grown_until_the_last_place_is_settled(spark):
    """Pairs that only stand in longer phrases fill the first view, so a second round is needed."""
    docs = [("en", f"a{k} b{k} c{k}. d{k % 4} e{k % 4} {k}") for k in range(40) for _ in range(10)]
    table = spark.createDataFrame(docs, "lang string, text string")
    for top in (5, 41, 44):
        assert sorted(map(tuple, top_phrases(table, top=top).collect())) == _expected(docs, 10, top)


def test_empty_table(spark):
    assert top_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
