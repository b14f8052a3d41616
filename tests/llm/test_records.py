"""Record files of token ids: checksums, round trips and damage. All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import struct

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftgrid.llm import records
from driftgrid.llm.crc32c import checksums

TEXTS = [None, "", " \n", "One text.", "One text.", "naïve 日本語 <|endoftext|>", "word " * 30_000, "x" * 50_000]


def plain_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_equal_bitwise_ones():
    assert plain_checksum(b"123456789") == 0xE3069283  # the published check value
    sizes = np.array([1, 2, 63, 64, 65, 128, 129, 1000])
    units = np.random.default_rng(1).integers(0, 1 << 16, sizes.sum(), dtype=np.uint16)
    parts = np.split(units, np.cumsum(sizes)[:-1])
    assert checksums(units, sizes).tolist() == [plain_checksum(p.tobytes()) for p in parts]
    assert len(checksums(units[:0], sizes[:0])) == 0


@pytest.fixture()
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_records_hold_all_documents_in_order(spark, out_dir, vocabulary):
    ids = [5, -3, 12, 7, 7, None, 100, 40]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in zip(ids, TEXTS, strict=True)], "doc_id long, text string, file string, offset int")
    folder = f"{out_dir}/shards"
    index = records.with_starts(records.write_records(docs, vocabulary, folder))
    found = sorted(records.read_records(index.orderBy(F.rand(3)), folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0))
    expected = [[*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0] for i in order]
    assert [r.doc_id for r in found] == [ids[i] for i in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_files_have_the_published_frame_and_damage_fails(spark, out_dir, vocabulary):
    docs = spark.createDataFrame([(1, "Some words"), (2, "and more")], "doc_id long, text string").coalesce(1)
    folder = f"{out_dir}/shards"
    index = records.with_starts(records.write_records(docs, vocabulary, folder))
    path = sorted(glob.glob(f"{folder}/records/*.tfrecord"))[0]
    with open(path, "rb") as f:
        data = f.read()
    mask = lambda crc: ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    size, head_sum = struct.unpack("<QI", data[:12])
    assert head_sum == mask(plain_checksum(data[:8]))
    assert struct.unpack("<I", data[12 + size : 16 + size])[0] == mask(plain_checksum(data[12 : 12 + size]))
    with open(path, "wb") as f:
        f.write(data[:13] + bytes([data[13] ^ 1]) + data[14:])
    with pytest.raises(PythonException, match="damaged record"):
        records.read_records(index, folder).collect()


def test_empty_table_gives_an_empty_index(spark, out_dir, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = records.write_records(docs, vocabulary, f"{out_dir}/shards")
    assert index.count() == 0 and records.read_records(records.with_starts(index), f"{out_dir}/shards").collect() == []
