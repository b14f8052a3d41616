"""Corpus jobs over stored tables: each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.llm import alignment, bpe, chat, credentials, language, licenses, packing, passages, quality, records, simhash
from driftgrid.session import new_run_id, output_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen, for measuring its accuracy.
    """
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of their places, and all places found."""
    spot = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = _read(spark, data_dir, "documents").select("doc_id", credentials.find(F.col("text")).alias("found"))
    base = F.filter("found", lambda f: f["kind"] != "crf")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.array_join(F.transform(base, spot), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("found", spot), ",").alias("spans"),
        count("crf"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.group_near_duplicates(_read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    cut = passages.remove_repeats(_read(spark, data_dir, "documents"))
    return cut.select("doc.doc_id", "cut.*")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens: one row per piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_read(spark, data_dir, "documents"), path)


def encoded(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both sides."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(_read(spark, data_dir, "documents"), path, keep=False)


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual its matches are."""
    paths = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align(_read(spark, data_dir, "documents"), *paths, keep=False)


def token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as files of token ids, and what each record holds when read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = output_dir(spark, f"token_records/{new_run_id()}")
    index = records.write_records(_read(spark, data_dir, "documents"), path, folder)
    found = records.read_records(records.with_starts(index), folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or noticed in every document, with their places."""
    found = licenses.find_licenses(_read(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: turns, and text under the loss mask."""
    read = formatted.select(
        F.col("tree").alias("conv_id"), F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"), F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("trained"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is written as its language usually is."""
    return quality.judge(_read(spark, data_dir, "documents"))
