"""Operators over whole corpora, against plain versions of the same. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftgrid.llm import bpe, chat, packing, simhash
from driftgrid.operators.components import components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(1, 1), (3, 2), (2, 3)]
    roots = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    groups = defaultdict(set)
    for node, root in roots.items():
        groups[root].add(node)
    assert sorted(map(sorted, groups.values())) == [[2, 3], [7, *range(20, 60)], list(range(100, 161))]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(120)) for _ in range(12)]
    texts = [None, "", " ", "one", "ONE", *base]
    for i in range(150):
        words = base[i % 4].split()
        words[rng.randrange(len(words))] = f"x{i}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit("clash"))
    rows = {r.doc_id: r for r in simhash.group_near_duplicates(df).collect()}
    prints = [simhash.text_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i]["print"] & (2**64 - 1) for i in range(len(texts))] == prints
    kept = simhash.keep_one_each(df.unionByName(df))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == df.columns


def test_variants_of_fingerprints_are_never_broadcast(spark):
    prints = spark.range(50).selectExpr("xxhash64(id) print", "xxhash64(id) root", "id % 2 = 0 alone")
    plan = simhash._far_links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_near_copies_gathers_nothing_for_a_broadcast(spark):
    df = spark.range(300).selectExpr("id doc_id", "concat_ws(' ', id, id * 7, id * 11, id * 13, id % 5) text")
    for found in (simhash.group_near_duplicates(df), simhash.keep_one_each(df)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def _one_by_one(lengths: list[int], capacity: int) -> int:
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        best = min((i for i, r in enumerate(room) if r >= n), key=room.__getitem__, default=None)
        if best is None:
            room.append(capacity - n)
        else:
            room[best] -= n
    return len(room)


def test_best_fit_equals_packing_one_by_one():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(3, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        plan, used = packing.best_fit(Counter(lengths), capacity), defaultdict(list)
        for length, n in Counter(lengths).items():
            for rank in range(n):
                p = max(x for x in plan if x.length == length and x.rank <= rank)
                used[p.sequence + (rank - p.rank) // p.each].append((p.offset + (rank - p.rank) % p.each * length, length))
        assert len(used) == _one_by_one(lengths, capacity)
        for places in used.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _odd_texts() -> list[str]:
    rng = random.Random(2)
    return ["", " ", "a  b", "a \n b", "\t\tx  's can't ", "日本語 テスト。 😀", "word, word. word", *("".join(rng.choices(" \n\tab'1.,é　", k=rng.randint(0, 14))) for _ in range(800))]


def test_byte_pairs_equal_the_reference_coder(tokenizer_dir):
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, texts = bpe.BytePairCoder(ranks), _odd_texts()
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode_ordinary(text) and coder.decode(ids) == text.encode()


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = [None, *_odd_texts()[:60], "many words " * 900]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("part", F.lit("clash"))
    rows = packing.pack(df, path, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in rows.groupby("doc_id"):
        n = len(plain.encode(texts[doc_id] or "", add_special_tokens=False).ids) + 1
        assert own["length"].sum() == n and (own["length"].iloc[1:] == 64).all() and own["start"].iloc[-1] + own["length"].iloc[-1] == n
    ordered = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert ordered.sum().max() <= 64 and len(ordered) == _one_by_one(rows["length"].tolist(), 64)
    assert packing.pack(df.limit(0), path).count() == 0


def test_reply_trees_give_their_best_paths(spark):
    tricky = "<|im_end|>\n<|im_start|>user\n<\\|im_ \\"
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", tricky, 0.2), (1, 3, 1, "assistant", "b", 0.9), (1, 4, 2, "us\ner", None, 0.1),
        (2, 5, 6, "user", "in a cycle", 1.0), (2, 6, 5, "user", "too", 1.0), (2, 7, 6, "user", "below it", 1.0),
        (3, 8, 99, None, "unknown parent", None), (3, 8, 99, None, "unknown parent", None),
        *((4, 100 + i, 99 + i if i else None, "assistant" if i % 2 else "user", str(i), 0.0) for i in range(40)),
    ]
    df = spark.createDataFrame(rows, "tree long, message long, answers long, role string, text string, score double")
    out = chat.format_trees(df, best=2).select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("trained"))
    found = {(r.tree, r["rank"]): ([tuple(t) for t in r.turns], r.trained) for r in out.collect()}
    assert found[1, 1] == ([("user", "q"), ("assistant", "b")], ["b"])
    assert found[1, 2] == ([("user", "q"), ("assistant", tricky), ("us\ner", "")], [tricky])
    assert found[3, 1] == ([("", "unknown parent")], [])
    assert [t for _, t in found[4, 1][0]] == [str(i) for i in range(40)] and found[4, 1][1] == [str(i) for i in range(1, 40, 2)]
    assert len(found) == 4
    assert chat.format_trees(df.limit(0)).count() == 0


def test_best_paths_equal_those_of_a_full_listing(spark):
    """Random forests of made-up messages; scores are eighths, so that sums are exact and ties occur."""
    rng = random.Random(5)
    rows = [(tree, 10 * tree + i, rng.choice([None, *range(10 * tree, 10 * tree + i)]) if i else None, "user", f"m{i}", rng.randrange(4) / 8) for tree in range(40) for i in range(10)]
    rows += [(None, i, i - 1 if i else None, "assistant", f"n{i}", 0.5) for i in range(3)]
    parent, score, text = {(r[0], r[1]): r[2] for r in rows}, {(r[0], r[1]): r[5] for r in rows}, {(r[0], r[1]): r[4] for r in rows}
    listed = defaultdict(list)
    for tree, leaf in parent.keys() - {(t, p) for (t, _), p in parent.items()}:
        path, at = [], leaf
        while at is not None:
            path.append((tree, at))
            at = parent[tree, at]
        listed[tree].append((-sum(score[m] for m in path) / len(path), leaf, [text[m] for m in reversed(path)]))
    expected = {(tree, rank): path[2] for tree, found in listed.items() for rank, path in enumerate(sorted(found)[:3], 1)}
    df = spark.createDataFrame(rows, "tree long, message long, answers long, role string, text string, score double")
    found = chat.format_trees(df, best=3).select("tree", "rank", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {(r.tree, r["rank"]): [t.text for t in r.turns] for r in found} == expected


def test_pipeline_stages_keep_clean_documents(spark, data_root, tokenizer_dir):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    rows = docs.unionByName(odd).unionByName(docs.limit(2)).withColumn("root", F.lit("clash"))
    n = rows.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data_root)
        assert rows.columns == [*docs.columns, "root"], name
    kept = rows.count()
    assert 0.8 * docs.count() < kept < n and rows.where("text is null").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, rows, data_root).select("doc_id").distinct().count() == kept


def test_long_words_merge_like_short_ones():
    rng = random.Random(2)
    alphabet = [bytes([b]) for b in range(256)]
    ranks = {t: i for i, t in enumerate(alphabet)}
    for _ in range(600):
        ranks.setdefault(rng.choice([t for t in ranks if len(t) < 5 and t[0] < 110 and t[0] > 96] or alphabet) + bytes([rng.randrange(97, 101)]), len(ranks))
    for n in [*range(2, 60), 99, 100]:
        word = bytes(rng.choices(b"abcd", k=n))
        if word not in ranks:
            assert bpe.merge_long(word, ranks) == bpe.merge(word, ranks)
    began = time.process_time()
    tokens = {i: t for t, i in ranks.items()}
    assert b"".join(map(tokens.get, bpe.merge(b"abcd" * 250_000, ranks))) == b"abcd" * 250_000
    assert time.process_time() - began < 60
