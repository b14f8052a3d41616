"""License notices in text: an exact set-similarity join against known notices.

Every document is read as overlapping blocks of words, twice as long as the notice
that is sought, so that each place where it may stand lies whole in some block.
Notices of similar length share their blocks. A notice is found where a block holds
at least ``CONTAINED`` of its distinct words.

Words are ordered by how many documents of the corpus hold them, rarest first.
Then a block that holds enough of a notice shares a word with the notice's first
few, the prefix. Blocks without a prefix word are never built; the others are
joined with the notices on prefix words, and the numbers of words and their
positions rule out most pairs before the sets are compared.

Plain names of licenses ("mit license") count as well, wherever they stand.

Defined results: a null text counts as empty and has no label and score 0.
Repeated rows get equal answers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.session import checkpointed

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Least stride of blocks, in words; longer notices double it as often as they need.
STRIDE = 32
CONTAINED = 0.9

#: Words that name a license, and its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Customary notices and standard license paragraphs by label.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    (
        "mit",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at. Unless required by applicable law "
        "or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License",
    ),
    (
        "gpl",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details",
    ),
)

SCANNED = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, blocks array<struct<stride:int,words:array<int>>>"
BLOCKS = pa.list_(pa.struct([("stride", pa.int32()), ("words", pa.list_(pa.int32()))]))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case."""
    return WORD.findall(text.encode().lower()) if text else []


def _named(found: list[bytes]) -> list[tuple[int, str]]:
    """First word and label of every license name."""
    out = []
    for name, label in NAMES.items():
        parts, at = name.encode().split(), -1
        for _ in range(found.count(parts[-1])):
            at = found.index(parts[-1], at + 1)
            first = at - len(parts) + 1
            if first >= 0 and found[first : at + 1] == parts:
                out.append((first, label))
    return out


def _frequency_task(vocabulary: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(words(text)))
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in seen], "n": list(seen.values())}, schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    return run


def stride(n_words: int) -> int:
    """Stride of the blocks in which a notice of so many words is sought; each is two strides long."""
    return max(STRIDE, 1 << (n_words - 1).bit_length())


def _scan_task(rank: dict[bytes, int], prefixes: dict[int, frozenset[bytes]]):
    def blocks(found: list[bytes]) -> list[tuple[int, list[int]]]:
        """Distinct sets of known words in the blocks that hold a prefix word, by stride."""
        out: dict[tuple[int, tuple[int, ...]], None] = {}
        for step, sought in prefixes.items():
            at = {i // step for i, w in enumerate(found) if w in sought}
            for s in sorted({b * step for b in at} | {(b - 1) * step for b in at if b}):
                out[step, tuple(sorted({rank[w] for w in found[s : s + 2 * step] if w in rank}))] = None
        return [(step, list(block)) for step, block in out]

    any_prefix = frozenset().union(*prefixes.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.list_(pa.string())), ("blocks", BLOCKS)])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = words(text)
                named = _named(found)
                starts = [s for s, _ in named]
                rows.append((doc_id, len(found), len(named), min(starts, default=None), max(starts, default=None), sorted({x for _, x in named}), [] if any_prefix.isdisjoint(found) else blocks(found)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return run


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """One row per document: words, named licenses and their places, all labels, and the best containment."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lists = [words(text) for _, text in notices]
    sets = [frozenset(found) for found in lists]
    vocabulary = frozenset().union(*sets)
    counts = texts.select("text").mapInArrow(_frequency_task(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"].encode(): r["n"] for r in counts.collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}

    rows, prefixes = [], {}
    for i, (found, s, (label, _)) in enumerate(zip(lists, sets, notices, strict=True)):
        ordered, need = sorted(rank[w] for w in s), math.ceil(contained * len(s))
        for at, word in enumerate(ordered[: len(s) - need + 1]):
            rows.append((i, label, stride(len(found)), ordered, need, at, word))
        first = frozenset(w for w in s if rank[w] in ordered[: len(s) - need + 1])
        prefixes[stride(len(found))] = prefixes.get(stride(len(found)), frozenset()) | first
    known = spark.createDataFrame(rows, "notice int, label string, stride int, words array<int>, need int, notice_at int, word int")

    scanned = checkpointed(texts.mapInArrow(_scan_task(rank, prefixes), SCANNED))
    block = scanned.select("doc_id", F.inline("blocks")).select("doc_id", "stride", F.col("words").alias("block"), F.posexplode("words").alias("block_at", "word"))
    left = F.least(F.size("block") - F.col("block_at"), F.size("words") - F.col("notice_at"))
    pairs = block.join(F.broadcast(known), ["stride", "word"]).where((F.size("block") >= F.col("need")) & (left >= F.col("need")))
    shared = F.size(F.array_intersect("block", "words"))
    found = pairs.select("doc_id", "label", (shared / F.size("words")).alias("share"), (shared >= F.col("need")).alias("enough")).where("enough")
    labelled = found.groupBy("doc_id").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share"))
    joined = scanned.drop("blocks").join(labelled, "doc_id", "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("labels", F.array().cast("array<string>"))))
    score = F.greatest(F.when(F.col("n_base") > 0, 1.0).otherwise(0.0), F.coalesce("share", F.lit(0.0)))
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), score.alias("score"))
