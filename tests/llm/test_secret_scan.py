"""Secret patterns on hand-worked lines, and held-out accuracy of the models. All credentials are made up."""

import random
import string

from ticklake.llm.secret_scan import MIN_RATIO, base_spans, find_secrets, labelled_samples, ratio, train


def test_patterns_on_hand_worked_lines():
    assert base_spans('API_KEY = "abcdefghijkl"') == [(0, 0, 23)]
    assert base_spans("token=short token=token=abcdefghijkl") == [(12, 0, 36)]
    assert base_spans("secret: secret: abcdefghijkl") == []  # the first match takes the second name
    assert base_spans("é AKIA" + "A" * 14 + " AKIA123") == [(2, 1, 20)]
    assert base_spans("x" + "0f" * 8 + "g" + "a" * 15) == [(1, 2, 17)]
    assert base_spans("toKen=abcdefghijklmn") == []  # the Kelvin sign is not a k


def _values(pick, n):
    parts = "get set user name list table index value page count open file read write last first".split()
    good = ["".join(pick.choice(parts).title() for _ in range(5)) + pick.choice(["", "_id", "2"]) for _ in range(n)]
    bad = ["".join(pick.choice(string.ascii_letters + string.digits) for _ in range(32)) for _ in range(n)]
    return [(v, False) for v in good] + [(v, True) for v in bad]


def test_held_out_accuracy(spark):
    pick = random.Random(6)
    model = train(spark.createDataFrame(_values(pick, 400), "value string, secret boolean"))
    held_out = _values(pick, 400)
    assert sum((ratio(v, model) >= MIN_RATIO) == secret for v, secret in held_out) >= 0.98 * len(held_out)


def test_documents_teach_their_own_model_and_odd_rows_pass(spark):
    pick = random.Random(7)
    rows = [(k, f"the {good} holds password={bad} here") for k, ((good, _), (bad, _)) in enumerate(
        zip(_values(pick, 300)[:300], _values(pick, 300)[300:]))]
    hidden = _values(pick, 1)[1][0]
    rows += [(900, f"see {hidden} there"), (901, None), (None, ""), (902, "x"), (902, "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    assert labelled_samples(docs).where("secret").count() == 300
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_secrets(docs).collect()]
    assert len(found) == len(rows)
    assert dict(found)[900] == [("random", 4, 36)]
    assert all([s[0] for s in spans] == ["assign"] for i, spans in found if i is not None and i < 300)
    assert find_secrets(docs.limit(0)).count() == 0
