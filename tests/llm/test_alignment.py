"""Alignment of two tokenizers against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from driftgrid.llm import alignment

TEXTS = [
    None, "", " ", "A tokenizer cuts texts into pieces.", "A tokenizer cuts texts into pieces.", "naïve 日本語 🐟 <|endoftext|> <s>",
    "literal ▁ sign", "12345678901234567890 " * 40, "  \n\t spaces   everywhere  ", "aaaaaaa" * 400, "ſ ﬁ ½ é", "Unbehagliche Fischereigewässer, étonnamment",
]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def token_bytes(text, tokenizer, pieces):
    """Ids and bytes on both sides, from the libraries' own tokens."""
    # The visible stand-ins of bytes, in the order of the byte-level alphabet.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
    a = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(map(byte_of.get, t))) for i, t in zip(a.ids, a.tokens, strict=True)]
    b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
    return a, [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]


def plain_groups(text, tokenizer, pieces):
    if not text:
        return []
    a, b = token_bytes(text, tokenizer, pieces)
    raw = f" {text}".encode()
    if any(b"".join(t for _, t in side) != raw for side in (a, b)):
        return []
    ends = [{sum(len(t) for _, t in side[: i + 1]) for i in range(len(side))} for side in (a, b)]
    cuts, groups = sorted(ends[0] & ends[1]), []
    for side in (a, b):
        found, at = defaultdict(list), 0
        for i, t in side:
            at += len(t)
            found[next(c for c in cuts if c >= at)].append(i)
        groups.append(found)
    return [(groups[0][c], groups[1][c]) for c in cuts]


def test_alignment_equals_a_plain_one(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON", 40)  # so that both ways of rating pairs are taken
    ranks, model, file = vocabularies
    tokenizer, pieces = Tokenizer.from_file(file), sentencepiece.SentencePieceProcessor(model_file=model)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string, row int")
    found = {r.doc_id: r for r in alignment.align(docs, ranks, model).collect()}
    groups = [plain_groups(t, tokenizer, pieces) for t in TEXTS]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    held = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert sum(bool(g) for g in groups) >= 7 and not groups[6]
    for i, (g, own) in enumerate(zip(groups, links, strict=True)):
        written = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        row = found[i]
        assert row.groups == written and row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert row.n_links == sum(own.values())
        assert row.n_best == sum(n for (a, b), n in own.items() if held[a, b] == most[a])
        assert row.count_sum == sum(n * held[pair] for pair, n in own.items())


def test_a_table_without_rows_or_tokens(spark, vocabularies):
    ranks, model, _ = vocabularies
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert alignment.align(docs.limit(0), ranks, model).collect() == []
    assert {tuple(r) for r in alignment.align(docs, ranks, model, keep=False).collect()} == {(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")}
