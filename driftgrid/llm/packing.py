"""Packing of tokenised documents into training sequences: best-fit decreasing.

The longest pieces go first, each into the open sequence with the least room
that still takes it; a segment tree over the remaining capacities finds that
sequence in logarithmic time. Pieces of one length are alike to this rule, so it
runs once over the number of pieces of each length (at most ``capacity`` counts,
however many documents there are) and says, for each run of pieces of a length,
which sequences they go to. Spark then numbers the pieces within their length and
looks their places up. The result is that of packing all pieces one by one.

Defined results: a null text counts as empty and gives one piece that holds the
end token only. Rows are packed one by one, repeated ones too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.llm.bpe import PATTERN, read_ranks
from driftgrid.llm.words import id_bytes
from driftgrid.session import checkpointed

CAPACITY = 1024
END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class CapacityTree:
    """The open sequences by remaining capacity; finds the tightest that still has some room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = np.zeros(2 * self.leaves, dtype=bool)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        i = self.leaves + room
        self.filled[i] = bool(self.groups[room])
        while i > 1:
            i //= 2
            self.filled[i] = self.filled[2 * i] or self.filled[2 * i + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences numbered from ``first`` that have ``room`` tokens left."""
        if room and count:
            self.groups[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        group = self.groups[room].pop()
        self._mark(room)
        return group

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``, climbing up and then down the tree."""
        i = self.leaves + length
        if i >= len(self.filled):
            return None
        while not self.filled[i]:
            while i & 1:
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.filled[2 * i] else 2 * i + 1
        return i - self.leaves


class Placement(NamedTuple):
    """Where the pieces of a length from ``rank`` on go: ``each`` of them to a sequence, from ``offset`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Placements of all pieces, by length and rank, from the number of pieces of each length."""
    tree, opened, out = CapacityTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = tree.take(room)
            each = min(room // length, left)
            full = min(count, left // each)
            out.append(Placement(length, rank, first, each, capacity - room))
            tree.add(room - each * length, first, full)
            tree.add(room, first + full, count - full)
            rank, left = rank + full * each, left - full * each
    return sorted(out)


@lru_cache(maxsize=1)
def _coder(ranks_file: bytes):
    """One coder for all tasks of a Python worker."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def _piece_task(ranks_file: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_file)
        for part in (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000)):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = id_bytes([*coder.encode_ordinary(text or ""), END_ID])
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}), preserve_index=False)

    return run


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and an end token, cut into pieces of ``capacity`` if there are more.

    The first piece of a cut document takes what the full ones leave. The vocabulary
    is a file of byte-pair ranks, which are the ids.
    """
    with open(ranks_path, "rb") as f:
        task = _piece_task(f.read(), capacity)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, PIECES)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, with ``doc_id``, ``piece`` and ``length``) with ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in as many parts as there are shuffle
    partitions, since most pieces of long documents have the full length.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = checkpointed(dealt.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(best_fit(counts, capacity), dtype=np.int64).reshape(-1, 5)
    span = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * span + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        _, start, first, each, offset = plan[np.searchsorted(keys, length * span + rank, side="right") - 1].T
        nth = rank.to_numpy() - start
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    bases = sizes.select("length", "part", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("nth", nth).join(bases, ["length", "part"])
    placed = ranked.withColumn("place", look_up(F.col("length"), F.col("before") + F.col("nth")))
    return placed.select(*pieces.columns, "place.*")


def pack(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return place(checkpointed(token_pieces(docs, ranks_path, capacity)), capacity)
