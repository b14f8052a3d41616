"""Measuring the secret scanner on known places. All texts and credentials here are made up for the tests."""

from __future__ import annotations

from driftgrid.llm import tagging_accuracy

DOCS = "doc_id long, text string, secrets array<struct<kind:string,start:int,end:int>>, found string"


def place(text, secret, kind="key"):
    return (kind, text.index(secret), text.index(secret) + len(secret))


def test_known_secrets_and_needless_marks(spark):
    assigned, bearer = "é token = 'abcdefghijklmnop12' end", "Authorization: Bearer AbCdEfGhIjKlMnOpQrStUvWx now"
    rows = [
        (1, assigned, [place(assigned, "abcdefghijklmnop12")], "x"),
        (2, assigned, [place(assigned, "abcdefghijklmnop12' end")], "x"),
        (3, bearer, [], "x"),
        (4, None, None, None),
        (5, "the kelp is green", [place("the kelp is green", "kelp"), place("the kelp is green", "green")], "x"),
        (6, assigned, None, "x"),
        (7, bearer, [place(bearer, "AbCdEfGhIjKlMnOpQrStUvWx")], "x"),
        (7, bearer, [place(bearer, "AbCdEfGhIjKlMnOpQrStUvWx")], "x"),
    ]
    judged = tagging_accuracy.judge_spans(spark.createDataFrame(rows, DOCS))
    found = sorted((r.doc_id, r.kind, r.start, r.exact, round(r.covered, 3)) for r in judged.collect())
    assert found == [
        (1, "key", 11, True, 1.0), (2, "key", 11, False, round(18 / 23, 3)), (3, "none", 22, False, 0.0),
        (5, "key", 4, False, 0.0), (5, "key", 12, False, 0.0), (7, "key", 22, True, 1.0), (7, "key", 22, True, 1.0)]
    report = {r.kind: r for r in tagging_accuracy.accuracy(judged).collect()}
    assert (report["key"].spans, report["key"].touched, report["key"].exact, report["none"].spans) == (6, 4, 3, 1)


def test_no_documents(spark):
    judged = tagging_accuracy.judge_spans(spark.createDataFrame([], DOCS))
    assert judged.count() == 0 and tagging_accuracy.accuracy(judged).count() == 0
