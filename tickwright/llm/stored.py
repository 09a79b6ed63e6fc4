"""Intermediate tables in the shared folder, so that lost executors repeat one step and not a whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import job_dir


#: Rows of a few numbers each that every task may get whole; some 100 MB.
SHORT_LIST = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet under the session's checkpoint folder and read them back."""
    spark = frame.sparkSession
    path = job_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stored_list(keys: DataFrame, name: str) -> DataFrame:
    """Write a list of keys, for a join with whole texts.

    A list of up to ``SHORT_LIST`` rows is broadcast, so that the texts need no
    shuffle; a longer one is left to Spark.
    """
    rows = stored(keys, name)
    return F.broadcast(rows) if rows.count() <= SHORT_LIST else rows
