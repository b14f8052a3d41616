"""Near-duplicate documents by SimHash, with deletion-variant signatures.

A document's fingerprint has 64 bits; a bit is set if it is set in more than half
of the hashes of the document's word shingles. Documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked documents form
groups.

With at most four differing bits and three segments, some segment differs in at
most one bit. Each segment is indexed under every variant that leaves out one
bit, an equality join on the variants proposes pairs, and the bit distance
decides.

Exact copies are merged before anything is joined. A large group of near copies
would still meet in the same variants, so fingerprints within two bits of each
other are linked first: both are one bit away from a common neighbour, which at
most 65 fingerprints can share. What is left to the join are links between
different groups.

Defined results: a null text, and one without words, has fingerprint zero and is
linked like any other. Repeated rows share their group. ``component_id`` is the
smallest document id in the group.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.operators.components import components
from driftgrid.session import checkpointed

BITS = 64
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = len(SEGMENTS) + 1
ROWS_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The fingerprint as an unsigned number."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:], strict=False)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[i : i + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed ``bigint`` with the same bits."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def bit_distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _flips(value: str) -> Column:
    """The fingerprint and its 64 neighbours at one bit."""
    return F.array(F.col(value), *(F.col(value).bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(BITS)))


def _variants(value: str) -> Column:
    """Signatures of each segment with one bit left out, tagged with segment and bit."""
    keys = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        keys += [segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << i))).bitwiseOR(F.lit((first + i) << 32)) for i in range(width)]
    return F.array(*keys)


def _close_links(prints: DataFrame) -> DataFrame:
    """Links within two bits: everyone around a common neighbour to the first of them."""
    around = prints.select("print", F.explode(_flips("print")).alias("at"))
    first = F.min("print").over(Window.partitionBy("at"))
    return around.select(F.col("print").alias("a"), first.alias("b")).where("a <> b")


def _far_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links within ``max_bits`` between different groups of ``print``, ``root``, ``alone``.

    Every fingerprint has 64 variants, which Spark's size estimates leave out. The joins
    name their method, or millions of variants would be gathered for a broadcast.
    """
    keyed = prints.select("print", "root", "alone", F.explode(_variants("print")).alias("key"))
    other = keyed.select("key", F.col("print").alias("print_b"), F.col("root").alias("root_b"), F.col("alone").alias("alone_b"))
    near = bit_distance("print", "print_b") <= max_bits
    single = keyed.where("alone").join(other.hint("merge"), "key").where(near & F.expr("print <> print_b and (not alone_b or print < print_b)"))
    # Grouped fingerprints: only where groups meet, and never those of the group with the most in a key with each other.
    grouped = keyed.where("not alone")
    held = grouped.groupBy("key", "root").agg(F.count("*").alias("n"))
    meeting = held.groupBy("key").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1")
    rest = grouped.join(meeting.hint("merge"), "key").where("root <> most.root").select("key", "print", "root")
    across = rest.join(other.where("not alone_b").hint("merge"), "key").where(near & F.expr("root <> root_b"))
    ends = (F.col("root").alias("a"), F.col("root_b").alias("b"))
    return single.select(*ends).unionByName(across.select(*ends))


def group_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for every row of ``docs``.

    No side of a join is gathered for a broadcast: each grows with the documents.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    printed = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")))
    prints = checkpointed(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    close = components(_close_links(prints) if max_bits >= 2 else prints.selectExpr("print a", "print b").limit(0))
    close = close.withColumnRenamed("node", "print")
    rooted = checkpointed(
        prints.join(close.hint("merge"), "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"), F.col("root").isNull().alias("alone"))
    )
    far = components(_far_links(rooted, max_bits)).select(F.col("node").alias("root"), F.col("root").alias("top"))
    topped = rooted.join(far.hint("merge"), "root", "left").select("print", "first_id", F.coalesce("top", "root").alias("top"))
    smallest = topped.groupBy("top").agg(F.min("first_id").alias("component_id"))
    groups = topped.join(smallest.hint("merge"), "top").select("print", "component_id")
    return printed.join(groups.hint("merge"), "print").select("doc_id", "print", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents whose id is the smallest of their group; of rows that repeat an id, one stays."""
    groups = checkpointed(group_near_duplicates(docs, shingle, max_bits))
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id").hint("merge"), "doc_id", "left_semi").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])
