"""Document fingerprints that survive edits: the set of a text's content-defined chunks.

A fingerprint lists every distinct chunk as its digest (twelve hexadecimal
digits) and length. ``containment`` says how much of one text, by length, is
found again in another one, from the fingerprints alone.

Defined results: a null text counts as empty and has an empty fingerprint, which
is contained in another empty one only. Equal texts have equal fingerprints.

``beside_next`` puts each document beside the one with the next smaller id, the
last beside the first. Rows without an id come last; rows that share an id are
ordered by text, and each has its own neighbour. A single row is its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgrid.llm.chunking import chunk_ends, digests

DIGITS = 12


def text_fingerprint(text: str | None) -> str:
    if not text:
        return ""
    ends = chunk_ends(text)
    sizes = (b - a for a, b in zip([0, *ends[:-1]], ends, strict=True))
    return " ".join(dict.fromkeys(f"{d & 0xFFFFFFFFFFFF:012x}{n:x}" for d, n in zip(digests(text, ends), sizes, strict=True)))


def weighted_containment(own: str, other: str) -> float:
    if not own:
        return float(not other)
    if own == other:
        return 1.0
    mine = own.split(" ")
    shared = set(mine).intersection(other.split(" "))
    total = sum(int(c[DIGITS:], 16) for c in mine)
    return sum(int(c[DIGITS:], 16) for c in shared) / total if shared else 0.0


def fingerprint(text: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return of(text)


def containment(own: Column, other: Column) -> Column:
    """Share of the first text, by length, whose chunks the second one holds too (0 to 1)."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_containment(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)

    return of(own, other)


def _pair_up(edit: Callable[[str, str], str]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows in order, each with the one that follows; of the guests only the first is needed."""
        last = None
        for batch in batches:
            rows = []
            for at in range(batch.num_rows):
                guest, doc_id, text = (batch.column(i)[at].as_py() for i in range(3))
                if guest and not last:
                    continue
                own = text_fingerprint(text)
                if last:
                    rows.append((last[0], len(last[1]), edit(last[1], text), last[2], own))
                last = None if guest else (doc_id, text, own)
            if rows:
                ids, *rest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, rest)], names=["doc_id", "n_chars", "edited", "fingerprint", "next_fingerprint"])

    return task


def beside_next(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """``doc_id``, ``n_chars``, own ``fingerprint``, ``next_fingerprint``, and the text ``edited`` with the help of the next one.

    Documents are dealt in ranges of ids. The rows with a range's highest id are
    sent to the range above it as well, where they follow the smallest id.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("order", [(i + 1) / parts for i in range(parts)], 10_000)).first()[0] or [0], dtype=np.int64))

    @F.pandas_udf("int")
    def between(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids))

    tops = rows.select("order", between("order").alias("range")).groupBy("range").agg(F.max("order").alias("top")).collect()
    ends = np.array(sorted(r.top for r in tops) or [0], dtype=np.int64)

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, ids)
        return pd.Series([[r, (r + 1) % len(ends)] if t else [r] for r, t in zip(own.tolist(), ends[own] == ids, strict=True)])

    dealt = rows.withColumn("ranges", ranges("order")).select(F.posexplode("ranges").alias("guest", "range"), "doc_id", "text", "order")
    ordered = dealt.repartitionById(len(ends), "range").sortWithinPartitions("guest", F.desc("order"), "text").select("guest", "doc_id", "text")
    return ordered.mapInArrow(_pair_up(edit), "doc_id long, n_chars long, edited string, fingerprint string, next_fingerprint string")
