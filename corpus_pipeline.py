"""Turns raw documents into token ids for training, in stages that each keep what the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import byte_pairs, decontaminate, exact_dedup, languages, ngram_join
from tickwright.llm.stored import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return languages.in_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each text."""
    return exact_dedup.distinct_documents(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each class of near duplicates."""
    return ngram_join.without_similar(docs)


def outside_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's byte-pair ids, their number, and whether they decode to its text.

    Columns ids, n_tokens and restored are replaced; a null text has no ids.
    """
    rows = byte_pairs.with_checked_ids(docs, byte_pairs.ranks_file())
    return rows.select(*(c for c in docs.columns if c not in ("ids", "n_tokens", "restored")), "ids", F.size("ids").alias("n_tokens"), "restored")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", outside_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
