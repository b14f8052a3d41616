"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), and all but the last return the same columns.
A run writes each stage's documents to the shared folder and reads them again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.llm import credentials, language, packing, passages, simhash
from driftgrid.session import checkpointed


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, and those that no known language explains."""
    found = language.identify(language.fit(docs), F.col("text"))
    return docs.where(found["known"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds too; documents that had nothing else go."""
    cut = passages.remove_repeats(docs).where("cut.n_removed = 0 or trim(cut.text) <> ''")
    changed = {"text": F.col("cut.text"), "n_chars": F.when(F.col("cut.n_removed") > 0, F.length("cut.text")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*(changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a placeholder."""
    masked = docs.withColumn("text", credentials.redact(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("languages", identify_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
