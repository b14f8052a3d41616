"""The dataset manifest against a plain hash tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from driftgrid.llm import manifest

SCHEMA = "doc_id long, source string, text string, path string, top string, tree long"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def marked(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(digests):
    """Root, and each leaf's siblings level by level."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i - i % 3
            proof.append(["".join(level[first:i]), "".join(level[i + 1 : first + 3])])
        at = [i // 3 for i in at]
        level = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    rows = sorted(((r[1] is not None, (r[1] or "").encode(), r[0], sha(*map(marked, r[:3]))) for r in rows))
    groups = [[r[3] for r in g] for _, g in groupby(rows, key=lambda r: r[:2])]
    trees = [plain_tree(g) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    proofs = [p + top for (_, own), top in zip(trees, above, strict=True) for p in own]
    subroots = [t[0] for t, g in zip(trees, groups, strict=True) for _ in g]
    return root, sorted(zip([r[3] for r in rows], subroots, proofs, strict=True))


def proven(spark, rows):
    df = spark.createDataFrame([(*r, "clash", "clash", -1) for r in rows], SCHEMA)
    return manifest.prove(df.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("source"), F.col("text"))))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 40, None: 1, "é": 9, "Z": 10, "": 2}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(7 * i % 41, source, None if i == 3 else "text\n" * (i % 4)) for source, n in sizes.items() for i in range(n)]
    root, expected = plain_manifest(rows)
    found = proven(spark, rows).collect()
    assert {r.root for r in found} == {root}
    assert sorted((r.row.leaf, r.subroot, [list(p) for p in r.path]) for r in found) == expected


def test_changed_and_moved_rows_are_noticed(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", f"text {i}") for i in range(60)]
    received = F.when(F.col("row.doc_id") % 2 == 0, manifest.leaf(F.col("row.doc_id"), F.col("row.source"), F.lit("other"))).otherwise(F.col("row.leaf"))
    found = proven(spark, rows).select("row.doc_id", "root", "path", manifest.folded(received, F.col("path")).alias("folded"), manifest.proof_digest(F.col("path")).alias("proof")).collect()
    assert len(found) == 60 and all((r.folded == r.root) == bool(r.doc_id % 2) for r in found)
    assert all(r.proof == sha(*(left + right for left, right in r.path)) for r in found)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, None, None), (None, None, None)]
    root, expected = plain_manifest([(0 if r[0] is None else r[0], *r[1:]) for r in rows])
    found = proven(spark, rows).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    assert found[0].root != root and len(expected) == 5  # an id of zero is not a missing id
    assert all(r.path for r in found)
    assert proven(spark, []).collect() == []
