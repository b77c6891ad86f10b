"""Prepare a training corpus: clean, deduplicate, mix and encode documents.

Each stage takes the documents that the one before it kept, whole, and returns them with
the same columns; the last returns their encoded form.  Every result is written as
Parquet and read again, so a stage that fails restarts from its predecessor's table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daily_events.llm import exact, mixing, near, pieces, quality
from daily_events.llm.work import read_table, settled


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets overlap by 80 hundredths or more."""
    return near.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating or cutting as needed."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in the tokenizer folder, TOKENIZER_DIR."""
    return pieces.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
