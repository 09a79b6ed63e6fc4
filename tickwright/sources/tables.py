"""Batch readers of the landed tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Readers select only the columns a job needs so that the
scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_MESSAGES = "raw_messages"
QUOTE_RESPONSES = "quote_responses"
STORE_WRITES = "store_writes"
LISTINGS = "listings"
LATEST_BOARD = "latest_board"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Redistribute a scan that has fewer splits than the cluster has cores.

    JSON decoding is the costly step of every feed job and runs where the
    scan's splits are; a small table stored as one row group would otherwise
    be decoded by a single task. Large landed tables have plenty of splits
    and are left as they are. Rows are spread by msg_id, so landed copies of
    a frame stay together.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "msg_id")
    return df


def read_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed frames: msg_id (arrival order), received_at, value (JSON text)."""
    raw = read_table(spark, folder, RAW_MESSAGES).select("msg_id", "received_at", "value")
    return spread(spark, raw)


def read_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUOTE_RESPONSES)


def read_store_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORE_WRITES).select("write_seq", "written_at", "key", "value")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTINGS)


def read_latest_board(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LATEST_BOARD)
