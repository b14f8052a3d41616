"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes of a text. All tokens of a batch of texts are
sorted by start, and a group ends where the next start reaches the furthest end
so far: there both tokenizers have a cut. Tokens of one group are linked.

A pair of linked ids is rated by the number of documents that hold it. Pairs are
few and links are many, and some pairs stand in nearly every document. Pairs held
by more than one in ``COMMON`` of all links are at most ``COMMON`` in number, so
they are broadcast; links of the others, none of which is frequent, join by key.

Defined results: a text that is null or empty, or whose bytes a tokenizer does not
give back, has no tokens, groups or links. Strings that look like special tokens
are ordinary text. Every row counts as a document of its own, repeated ones too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.llm.records import CHARS_AT_ONCE, grouped, rank_coder, rows
from driftgrid.session import checkpointed

COMMON = 1 << 18
#: Links in a group above which repeated ids of the group are counted together before they are paired.
CROWDED = 256
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Side(NamedTuple):
    """Tokens of a batch of texts: ids, and the number of each token's group."""

    ids: np.ndarray
    group: np.ndarray


class Tokenizers:
    """Both vocabularies, with the bytes that each id stands for."""

    def __init__(self, ranks_file: bytes, model_file: bytes):
        import sentencepiece

        self.ranks = rank_coder(ranks_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.b_bytes = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in (self.ranks.decode_single_token_bytes(i) for i in range(self.ranks.n_vocab))])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        ids = np.arange(max(len(self.a_sizes), len(self.b_sizes)))
        width = len(str(ids[-1]))
        #: Decimal digits of every id, zeros in front, and room for a separator.
        self.digits = np.array([list(str(i).encode().rjust(width, b"\0") + b",") for i in ids], dtype=np.uint8)

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        byte = BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of every text on both sides; none where the bytes differ."""
        pieces = self.pieces.encode([t or "" for t in texts], num_threads=1)
        a, b, none = [], [], np.empty(0, dtype=np.int64)
        for text, ids in zip(texts, pieces, strict=True):
            raw = f" {text}".encode()
            same = bool(text) and b"".join(map(self.b_bytes.__getitem__, ids)) == raw
            a.append(self.ranks.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64) if same else none)
            b.append(np.array(ids, dtype=np.int64) if same else none)
        return a, b


@lru_cache(maxsize=1)
def _tokenizers(ranks_file: bytes, model_file: bytes) -> Tokenizers:
    """One pair of vocabularies for all tasks of a Python worker."""
    return Tokenizers(ranks_file, model_file)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token on both sides, from the tokens' lengths over the same bytes."""
    sizes = np.concatenate([a_sizes, b_sizes])
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - sizes
    side = np.repeat([0, 1], [len(a_sizes), len(b_sizes)])
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[: len(a_sizes)], group[len(a_sizes) :]


def _counted(side: Side, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, ids and counts, by group: each distinct id once in crowded groups, every token elsewhere."""
    many = crowded[side.group]
    if not many.any():
        return side.group, side.ids, np.ones(len(side.ids), dtype=np.int64)
    span = int(side.ids.max()) + 1
    keys, counts = np.unique(side.group[many] * span + side.ids[many], return_counts=True)
    group = np.concatenate([side.group[~many], keys // span])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([side.ids[~many], keys % span])
    return group[order], ids[order], np.concatenate([np.ones(int((~many).sum()), dtype=np.int64), counts])[order]


def linked_pairs(a: Side, b: Side, doc_of_group: np.ndarray, b_ids: int, a_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of each text as its number, ``a * b_ids + b`` and the number of links."""
    n = len(doc_of_group)
    crowded = np.bincount(a.group, minlength=n) * np.bincount(b.group, minlength=n) > CROWDED
    (a_group, a_id, a_n), (b_group, b_id, b_n) = _counted(a, crowded), _counted(b, crowded)
    partners = np.bincount(b_group, minlength=n)
    first = np.cumsum(partners) - partners
    each = partners[a_group]
    nth = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each)
    at = np.repeat(first[a_group], each) + nth
    keys = np.repeat((doc_of_group[a_group] * a_ids + a_id) * b_ids, each) + b_id[at]
    times = np.repeat(a_n, each) * b_n[at]
    if not len(keys):
        return keys, keys, times
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new] // (a_ids * b_ids), keys[new] % (a_ids * b_ids), np.add.reduceat(times[order], new)


def written_groups(a: Side, b: Side, doc_of_group: np.ndarray, digits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3``, and the number of characters of each group."""
    n = len(doc_of_group)
    a_n, b_n = np.bincount(a.group, minlength=n), np.bincount(b.group, minlength=n)
    a_end, b_end = np.cumsum(a_n), np.cumsum(b_n)
    out = np.empty((len(a.ids) + len(b.ids), digits.shape[1]), dtype=np.uint8)
    out[np.arange(len(a.ids)) + (b_end - b_n)[a.group]] = digits[a.ids]
    out[np.arange(len(b.ids)) + a_end[b.group]] = digits[b.ids]
    ends = a_end + b_end
    out[ends - b_n - 1, -1] = ord("|")
    last = np.ones(n, dtype=bool)
    last[:-1] = doc_of_group[1:] != doc_of_group[:-1]
    out[ends - 1, -1] = np.where(last, 0, ord(";"))
    kept = out != 0
    return out[kept].tobytes(), np.add.reduceat(kept.sum(axis=1), ends - a_n - b_n)


def _align_task(ranks_file: bytes, model_file: bytes, keep: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(ranks_file, model_file)
        for batch in grouped(rows(batches), lambda row: len(row[1] or ""), CHARS_AT_ONCE):
            a_texts, b_texts = both.encode([text for _, text in batch])
            n, docs = len(batch), np.arange(len(batch))
            n_a, n_b = (np.array([len(i) for i in side], dtype=np.int64) for side in (a_texts, b_texts))
            a_ids, b_ids = np.concatenate(a_texts), np.concatenate(b_texts)
            a_group, b_group = coalesce(both.a_sizes[a_ids], both.b_sizes[b_ids])
            a, b = Side(a_ids, a_group), Side(b_ids, b_group)
            doc_of_group = np.repeat(docs, n_a)[np.flatnonzero(np.diff(a_group, prepend=-1))]
            n_groups = np.bincount(doc_of_group, minlength=n)
            doc, pairs, times = linked_pairs(a, b, doc_of_group, len(both.b_sizes), len(both.a_sizes))
            n_links = np.bincount(doc, weights=times, minlength=n).astype(np.int64)
            texts = [""] * n
            if len(doc_of_group):
                written, sizes = written_groups(a, b, doc_of_group, both.digits)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(doc_of_group, weights=sizes, minlength=n))]).astype(np.int64).tolist()
                texts = [written[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))]).astype(np.int32))
            columns = [pa.array([doc_id for doc_id, _ in batch], pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_links))]
            columns.append(pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts]))
            columns += [pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))]
            columns += [pa.array([t.decode() if t else "" for t in texts])] if keep else []
            yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    return run


def rated_pairs(links: DataFrame, b_ids: int) -> DataFrame:
    """``pair``, ``documents`` that hold it, and ``best``: no pair with the same first id is held by more."""
    held = checkpointed(links.groupBy("pair").agg(F.count("*").alias("documents")))
    a_id = F.expr(f"pair div {b_ids}").alias("a_id")
    most = held.groupBy(a_id).agg(F.max("documents").alias("most"))
    return held.withColumn("a_id", a_id).join(most, "a_id").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align(docs: DataFrame, ranks_path: str, model_path: str, keep: bool = True) -> DataFrame:
    """Per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    The first vocabulary is a file of byte-pair ranks, the second a piece model; both
    read the text behind one space. ``n_best`` counts links to the most widely held
    partner of their first id, and ``count_sum`` adds up the documents that hold each
    link's pair. With ``keep`` the ``groups`` themselves follow, ids in decimal.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = ranks.read(), model.read()
    b_ids = len(Tokenizers(*files).b_sizes)
    counts = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    schema = f"{counts}, pairs array<long>, times array<long>" + (", groups string" if keep else "")
    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align_task(*files, keep), schema)
    aligned = checkpointed(aligned.withColumn("row", F.monotonically_increasing_id()))

    rated = checkpointed(rated_pairs(aligned.select(F.explode("pairs").alias("pair")), b_ids))
    common = F.col("documents") > (rated.agg(F.sum("documents")).first()[0] or 0) // COMMON
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    frequent = F.broadcast(rated.where(common))
    rare = links.join(frequent, "pair", "left_anti").join(rated.where(~common), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("documents") * F.col("times")).alias("count_sum")]
    per_row = links.join(frequent, "pair").groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    per_row = per_row.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.drop("pairs", "times").join(per_row, "row", "left")
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256", *(["groups"] if keep else []))
