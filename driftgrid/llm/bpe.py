"""Byte-level byte-pair encoding and decoding of whole texts with a rank file.

A text is split by the vocabulary's pattern. Each distinct word starts as an
array of bytes, and the neighbours whose union has the lowest rank are merged
until no union has one. Decoding puts the tokens' bytes together again.

Defined results: a null text counts as empty and has no ids. Special tokens are
ordinary text. Rows are encoded one by one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.llm.words import WordEncoder, id_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = 1 << 62
#: Bytes above which a heap finds the next pair faster than a search does.
LONG_WORD = 100


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Rank, which is also the id, of every token in a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file.splitlines()))}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """What ``merge`` gives, with the pairs in a heap: the time grows little more than the word."""
    n = len(word)
    after, before = [*range(1, n + 1), n], [*range(-1, n)]
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, i, end = heappop(heap)
        middle = after[i]
        if gone[i] or middle == n or after[middle] != end:
            continue
        gone[middle], after[i], before[end] = 1, end, i
        for a, b in ((before[i], end), (i, after[end])):
            if a >= 0 and (a != i or end < n) and (rank := ranks.get(word[a:b])) is not None:
                heappush(heap, (rank, a, b))
    return [ranks[word[i : after[i]]] for i in range(n) if not gone[i]]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the pair of lowest rank, the leftmost of equals, while there is one."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
    return [ranks[p] for p in parts]


class BytePairCoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.words = WordEncoder(self._encode)

    def _encode(self, strings: list[str]) -> list[bytes]:
        return [id_bytes([i for w in self.split(s) for i in merge(w.encode(), self.ranks)]) for s in strings]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.words.texts(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _coder(file: bytes, pattern: str) -> BytePairCoder:
    """One coder for all tasks of a Python worker, which so merges each word once."""
    return BytePairCoder(read_ranks(file), pattern)


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, keep: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens``, digests of the ids and of the decoded bytes, and both themselves if ``keep``."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = ([], [], [], [], [])
                for ids in coder.encode([t or "" for t in part.column(1).to_pylist()]):
                    text = coder.decode(ids)
                    row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest(), ids if keep else None, text if keep else None)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                kinds = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary())
                arrays = [part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(arrays[: None if keep else 4], names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep else [])]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids binary, decoded binary" if keep else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
