"""From raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm import language, mixing, packing, reports, simhash, surrogates
from emberlog.llm.storage import arrow_batches, stored

#: Texts that Python gets at a time, so that several stages' workers fit beside the JVM.
BATCH_BYTES = 2 << 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with ``lang`` as found; null texts and texts without letters go."""
    return language.in_a_language(docs, language.fit(docs.where(~reports.held_out())))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(docs, shingle_words=3, distance=3)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose personal data and secrets are replaced by surrogates; ``n_chars`` follows.

    The key comes from the environment variable ``SURROGATE_KEY``; without it, each run has its own.
    """
    return surrogates.with_surrogates(docs, os.environ.get("SURROGATE_KEY")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources meet the target weights."""
    return mixing.mixed(docs, reports.WEIGHTS, reports.SHARE, reports.MOST)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens, one row for each piece of a document."""
    return packing.packed(docs, reports.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    with arrow_batches(spark, BATCH_BYTES):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs
