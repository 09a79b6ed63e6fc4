"""The text operators over a folder of tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    byte_pairs, collocations, decontaminate, exact_dedup, languages, license_digests, ngram_join, page_text, sharding, simhash, surrogates, url_rules,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: 90% of three-word shingles in common."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), length=3, percent=90)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses the site rules allow and block."""
    return url_rules.judged_pages(_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it is sure enough to keep the document."""
    return languages.document_languages(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return languages.page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are, or state in a line."""
    return license_digests.license_scan(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, with the upper half of the ids as a new batch."""
    return exact_dedup.equal_texts(*exact_dedup.halves(_table(spark, folder, "documents")))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extracted_pages(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents, each with the mixture of sources of them all."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=8)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in windows of benchmark items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids, and of the bytes they decode to."""
    ranks = byte_pairs.ranks_file()
    tokens = byte_pairs.with_ids(_table(spark, folder, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return (byte_pairs.with_decoded(tokens, ranks)
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def anonymous_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data. Give a secret key for texts that leave the house."""
    return surrogates.with_surrogates(_table(spark, folder, "documents"), key).select("doc_id", "n_replaced", "text")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of the documents whose words most belong together."""
    return collocations.collocations(_table(spark, folder, "documents"))


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document over three-word shingles, and its class of close ones."""
    return simhash.similar_fingerprints(_table(spark, folder, "documents"), length=3)
