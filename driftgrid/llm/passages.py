"""Removal of passages that repeat across documents.

A passage of ``min_chars`` characters or more that also stands in an earlier
place, in the document with the smallest id that holds it or further up in the
same text, is taken out, at whole words. Shorter ones stay, so that common
phrases and lines do no harm to a document.

Texts are cut into chunks where a gear hash is the lowest in its neighbourhood.
Equal passages have equal cuts inside, whatever stands before them, so insertions
shift nothing and chunks with one digest give repeats away. Chunks that meet an
earlier place one after the other form a run, and both ends of a run are then
extended character by character against the text at that place. A repeat that
holds no whole chunk stays; from some 250 characters on that hardly happens.

Every character taken out has its equal in an earlier place, so no text is lost
altogether.

Defined results: a null text stays null, an empty one empty. Rows that agree in id
and text are one document; others that repeat an id are documents of their own.
Rows without an id are left alone. A text that repeats as a whole becomes empty.
Repeats that follow each other without a gap count as one passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.llm.chunking import digests, nearby_ends
from driftgrid.session import checkpointed

MIN_CHARS = 120
#: A chunk ends where the hash is the lowest among so many characters on either side.
RADIUS = 24
#: How far a run is extended beyond its chunks at either end.
REACH = 200
SPACE = re.compile(r"\s")


def chunks(text: str | None, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and 64-bit digest of each chunk of a text that is long enough to hold a repeat."""
    ends = nearby_ends(text, RADIUS) if text and len(text) >= min_chars else []
    marks = np.array(digests(text, ends), dtype=np.uint64) if ends else np.empty(0, dtype=np.uint64)
    starts = np.array([0, *ends[:-1]][: len(ends)], dtype=np.int64)
    return starts, np.array(ends, dtype=np.int64) - starts, marks


def _chunk_task(min_chars: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per chunk, the first of each digest in a text."""
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                counts, places, sizes, marks = [], [], [], []
                for text in part.column(2).to_pylist():
                    at, size, found = chunks(text, min_chars)
                    found, first = np.unique(found, return_index=True)
                    counts.append(len(first))
                    places.append(at[first])
                    sizes.append(size[first])
                    marks.append(found)
                keys = [pa.array(np.repeat(part.column(i).to_numpy(), counts)) for i in (0, 1)]
                values = [np.concatenate(places).astype(np.int32), np.concatenate(sizes).astype(np.int32), np.concatenate(marks).view(np.int64)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, values)], names=["doc_id", "version", "at", "size", "digest"])

    return task


def _versions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, which tells texts with one id apart, and ``text``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """First and last chunk of every run that an earlier document holds too, with the text around the chunk there."""
    texts = _versions(docs).where("doc_id is not null and text is not null")
    found = checkpointed(texts.mapInArrow(_chunk_task(min_chars), "doc_id long, version long, at int, size int, digest long"))
    owners = found.groupBy("digest").agg(F.min(F.struct("doc_id", "version", "at")).alias("owner"), F.max(F.struct("doc_id", "version")).alias("last"))
    own = F.struct("owner.doc_id", "owner.version")
    owners = owners.where(own < F.col("last")).select("digest", own.alias("owner"), F.col("owner.at").alias("owner_at"))
    along = Window.partitionBy("doc_id", "version").orderBy("at")
    elsewhere = found.join(owners, "digest").where(F.struct("doc_id", "version") != F.col("owner"))
    ends = elsewhere.select(
        "doc_id", "version", "at", "size", "owner", "owner_at",
        F.coalesce(F.col("at") > F.lag(F.col("at") + F.col("size")).over(along), F.lit(True)).alias("opens"),
        F.coalesce(F.lead("at").over(along) > F.col("at") + F.col("size"), F.lit(True)).alias("closes"),
    )
    ends = checkpointed(ends.where("opens or closes").withColumns({"owner": F.col("owner.doc_id"), "owner_version": F.col("owner.version")}))

    places = ends.groupBy("owner", "owner_version").agg(F.collect_set(F.struct("owner_at", "size")).alias("places"))
    before = lambda at: F.col("text").substr(F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH)))
    after = lambda end: F.col("text").substr(end + 1, F.lit(REACH))
    around = F.transform("places", lambda p: F.struct(p["owner_at"].alias("owner_at"), p["size"].alias("size"), before(p["owner_at"]).alias("before"), after(p["owner_at"] + p["size"]).alias("after")))
    beside = texts.join(places, (F.col("doc_id") == F.col("owner")) & (F.col("version") == F.col("owner_version"))).select("owner", "owner_version", F.inline(around))
    return ends.join(beside, ["owner", "owner_version", "owner_at", "size"]).select("doc_id", "version", "at", "size", "opens", "closes", "before", "after")


def _shared_after(text: str, source: str) -> int:
    """Characters in common from the start; one less if only the source's last word goes on, so that it counts as cut."""
    n = len(commonprefix([text, source]))
    return n - (source[n : n + 1].strip() != "" and text[n : n + 1].strip() == "")


def _shared_before(text: str, source: str) -> int:
    return _shared_after(text[::-1], source[::-1])


def repeats_within(text: str, min_chars: int) -> list[tuple[int, int]]:
    """Spans that stand further up in the same text."""
    at, sizes, marks = chunks(text, min_chars)
    _, first, which = np.unique(marks, return_index=True, return_inverse=True)
    source = at[first][which]
    again = at > source
    at, ends, source = at[again], (at + sizes)[again], source[again]
    if not len(at):
        return []
    gaps = np.flatnonzero(at[1:] > ends[:-1])
    out = []
    for i, j in zip([0, *(gaps + 1)], [*gaps, len(at) - 1], strict=True):
        a, x, b = int(at[i]), int(source[i]), int(ends[j])
        y = int(source[j]) + b - int(at[j])
        a -= _shared_before(text[max(a - REACH, 0) : a], text[max(x - REACH, 0) : x])
        out.append((a, b + _shared_after(text[b : b + REACH], text[y : y + REACH])))
    return out


def extended(text: str, ends: list) -> list[tuple[int, int]]:
    """Spans of the runs whose first and last chunks are given."""
    out, a = [], 0
    for e in sorted(ends, key=lambda e: (e["at"], e["closes"])):
        at, end = e["at"], e["at"] + e["size"]
        if e["opens"]:
            a = at - _shared_before(text[max(at - REACH, 0) : at], e["before"])
        if e["closes"]:
            out.append((a, end + _shared_after(text[end : end + REACH], e["after"])))
    return out


def passages(text: str, spans: list[tuple[int, int]], min_chars: int) -> list[tuple[int, int]]:
    """Joined spans of some length, shrunk to whole words."""
    runs: list[list[int]] = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    out = []
    for a, b in runs:
        if b - a < min_chars:
            continue
        if a and not text[a - 1].isspace() and (m := SPACE.search(text, a, b)):
            a = m.end()
        if b < len(text) and not text[b].isspace():
            cut = b
            while cut > a and not text[cut - 1].isspace():
                cut -= 1
            b = cut if cut > a else b
        out.append((a, b))
    return out


def _without(text: Column, runs: Column, min_chars: int) -> Column:
    """The cut texts. Marked as non-deterministic, so that Spark does not cut once more for a filter on the result."""

    @F.pandas_udf("text string, n_passages int, n_removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ends in zip(texts, runs, strict=True):
            spans = repeats_within(text, min_chars) + extended(text, [] if ends is None else ends) if text else []
            gone = passages(text, spans, min_chars) if spans else []
            if gone:
                ends = [0, *(b for _, b in gone)]
                kept = "".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in gone), len(text)], strict=True))
                rows.append((kept, len(gone), sum(b - a for a, b in gone)))
            else:
                rows.append((text, 0, 0))
        return pd.DataFrame(rows, columns=["text", "n_passages", "n_removed"])

    return cut.asNondeterministic()(text, runs)


def remove_repeats(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``doc``, with the cut text in a struct ``cut``.

    ``cut`` holds ``text``, ``n_passages`` and ``n_removed`` (characters).
    """
    ends = F.collect_set(F.struct("at", "size", "opens", "closes", "before", "after"))
    runs = repeated_runs(docs, min_chars).groupBy("doc_id", "version").agg(ends.alias("runs"))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return whole.join(runs, ["doc_id", "version"], "left").select("doc", _without(F.col("doc.text"), F.col("runs"), min_chars).alias("cut"))
