"""Quality measurements against plain Python, policies and ablations against the measured rows."""

import random
import re

from ticklake.llm import quality_rules as rules


def _measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def _texts():
    pick = random.Random(2)
    texts = [None, "", " \n\t ", "a", "é b c", "a b\n\na b\n \n \na b ", "x " * 40, "one two three four five six seven " * 3]
    for _ in range(30):
        words = [pick.choice("abcdefgh*|") * pick.randint(1, 3) for _ in range(pick.randint(1, 90))]
        words += words[pick.randrange(len(words)):] + ["end"]
        texts.append("".join(w + pick.choice(" \n\t") for w in words))
    return texts


def test_measurements_equal_plain_python(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in rules.ledger(docs).collect()}
    assert got == {i: _measure(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_ledger_only(spark):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    entries = rules.ledger(docs)
    kept = {r.doc_id for r in entries.where(~rules.rejected(rules.STANDARD)).collect()}
    assert kept == {r.doc_id for r in rules.keep_good(docs).collect()}
    rows = [r.failures & rules.STANDARD.mask for r in entries.collect()]
    for r in rules.ablation(entries, rules.STANDARD).collect():
        bit = 1 << list(rules.RULES).index(r.rule)
        assert (r.failed, r.rejected_alone) == (sum(x & bit > 0 for x in rows), sum(x == bit for x in rows))


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    good = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(None, good, 1, 2), (3, good, 1, 2), (3, good, 1, 2), (4, "bad", 1, 2)],
                                 "doc_id long, text string, failures int, measured int")
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3]
    assert rules.ledger(docs.limit(0)).count() == 0
