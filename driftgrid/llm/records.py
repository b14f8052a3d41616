"""Token ids as files of length-delimited binary records, with an index for shuffled reads.

A record holds the ids of one document as little-endian unsigned integers, of 16
bits if the vocabulary allows it and else of 32, an end id last. It is framed the way common training loaders read it: the number
of bytes (64 bits), its masked checksum, the ids, their masked checksum; both
checksums are CRC-32C. The index is a table of its own: document, file, place and
number of ids of every record, so a reader can take records in any order.

Documents stand in ascending order of their ids, across files as well: the files'
``part`` numbers ascend. A task writes one file under a name of its own and
returns the file's part of the index. Spark commits the index as a whole, and
files of tasks that were lost or ran twice are not in it.

Defined results: a null text counts as empty and gives a record that holds the
end id only. Strings that look like special tokens are ordinary text. Documents
without an id come first, and those that repeat an id stand in the order of their
texts. A table without rows gives an empty index.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftgrid.llm.bpe import PATTERN, read_ranks
from driftgrid.llm.crc32c import checksums

END_ID = 0
HEADER, FOOTER = 12, 4
INDEX = "part int, file string, doc_id long, offset long, n_bytes long, n_tokens long, before long"
#: Characters and bytes that a task handles at once; a longer text goes alone.
CHARS_AT_ONCE, BYTES_AT_ONCE = 1 << 20, 1 << 22


def masked(crc: np.ndarray) -> np.ndarray:
    """A checksum that may itself stand in checked data: turned by 15 bits, plus the format's constant."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def _sums(data: list[bytes]) -> np.ndarray:
    """Masked checksums of byte strings of even length."""
    return masked(checksums(np.frombuffer(b"".join(data), "<u2"), np.array([len(d) // 2 for d in data], dtype=np.int64)))


def frames(records: list[bytes]) -> Iterator[bytes]:
    """The framed form of each record."""
    heads = [struct.pack("<Q", len(r)) for r in records]
    for record, head, head_sum, own_sum in zip(records, heads, _sums(heads).tolist(), _sums(records).tolist(), strict=True):
        yield head + struct.pack("<I", head_sum) + record + struct.pack("<I", own_sum)


def grouped(items: Iterable, size, limit: int) -> Iterator[list]:
    """Items in lists of about ``limit`` in total ``size``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += size(item)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def rank_coder(ranks_file: bytes):
    """One coder for all tasks of a Python worker."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)


def _write_task(ranks_file: bytes, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = rank_coder(ranks_file), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if max(coder.max_token_value, end_id) < 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        file, at, before = f"part-{part:05d}-{uuid.uuid4().hex}.tfrecord", 0, 0
        out = None
        for group in grouped(rows(batches), lambda row: len(row[1] or ""), CHARS_AT_ONCE):
            out = out or store.open_output_stream(f"{root}/{file}")
            ids = [np.append(coder.encode_to_numpy(text or "", disallowed_special=()), np.uint32(end_id)).astype(kind).tobytes() for _, text in group]
            for frame in frames(ids):
                out.write(frame)
            n_bytes = np.array([len(i) for i in ids], dtype=np.int64)
            framed, n_tokens = n_bytes + HEADER + FOOTER, n_bytes // kind.itemsize
            columns = [pa.array([part] * len(group), pa.int32()), pa.array([file] * len(group)), pa.array([doc_id for doc_id, _ in group], pa.int64())]
            columns += map(pa.array, (at + np.cumsum(framed) - framed, n_bytes, n_tokens, before + np.cumsum(n_tokens) - n_tokens))
            yield pa.RecordBatch.from_arrays(columns, names=["part", "file", "doc_id", "offset", "n_bytes", "n_tokens", "before"])
            before += int(n_tokens.sum())
            at += int(framed.sum())
        if out:
            out.close()

    return run


def write_records(docs: DataFrame, ranks_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents to ``folder``, which is new, and return the stored index.

    The folder is a full path or URI that all executors reach. Record files lie in
    ``records``, the index (``part``, ``file``, ``doc_id``, ``offset``, ``n_bytes``,
    ``n_tokens`` and ``before``, the number of ids before it in its file) in ``index``.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    records = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/records")
    store = records.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(records)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    index = dealt.mapInArrow(_write_task(ranks, store.makeQualified(records).toString(), end_id), INDEX)
    index.write.mode("errorifexists").parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of ids before each record, over all files."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    first = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return index.join(F.broadcast(first), "part").withColumn("start", F.col("first") + F.col("before")).drop("first")


def _unframed(frames: list[bytes], file: str) -> list[bytes]:
    """Records without their frames; fails if a length or a checksum is wrong."""
    records, heads = [f[HEADER:-FOOTER] for f in frames], [f[: HEADER - 4] for f in frames]
    right = zip(frames, records, _sums(heads).tolist(), _sums(records).tolist(), strict=True)
    if any(f[:HEADER] != struct.pack("<QI", len(r), head_sum) or f[-FOOTER:] != struct.pack("<I", own_sum) for f, r, head_sum, own_sum in right):
        raise ValueError(f"damaged record in {file}")
    return records


def _read_task(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for group in grouped(rows(batches), lambda row: row[2], BYTES_AT_ONCE):
            found = []
            for file, offset, n_bytes, *_ in group:
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{root}/{file}")
                found.append(source.read_at(n_bytes + HEADER + FOOTER, offset))
            ids = [np.frombuffer(r, f"<u{row[2] // row[3]}").astype("<u4").tobytes() for r, row in zip(_unframed(found, name), group, strict=True)]
            keys = [pa.array(c, pa.int64()) for c in zip(*(row[4:] for row in group), strict=True)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])
        if source:
            source.close()

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the records in an index from ``with_starts``, or in any part of it.

    Ids come as little-endian unsigned 32-bit integers, however they are stored.
    Rows are dealt out evenly by place, so each task reads a stretch of a file or two.
    A damaged record fails the read.
    """
    spark = index.sparkSession
    records = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/records")
    qualified = records.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(records).toString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = index.select("file", "offset", "n_bytes", "n_tokens", "doc_id", "start").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(_read_task(qualified), "doc_id long, start long, ids binary")
