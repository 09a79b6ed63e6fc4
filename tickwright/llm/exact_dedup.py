"""Finds equal texts among a new batch and immutable snapshots of earlier rows.

A snapshot's distinct digests are dealt into buckets, each with a binary fuse
filter. New digests are grouped among themselves first, then screened by the
filter of their bucket. Most are new and end there. The others join the
bucket's exact digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm import fuse_filter
from tickwright.llm.stored import stored, stored_list
from tickwright.session import ship_package

#: Digests of both tables in a bucket, at most on average.
BUCKET_DIGESTS = 200_000

_FILTER = "bucket int, seed int, segment int, starts bigint, cells binary"


def digests(documents: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the text's digest: SHA-256, with the byte length and a second hash to tell other texts apart."""
    whole = F.coalesce(text, F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.struct(F.unhex(F.sha2(whole, 256)).alias("sha"), F.octet_length(whole).alias("bytes"), F.xxhash64(whole).alias("hash")).alias("digest"))


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("digest.hash"), F.lit(buckets)).cast("int")


def _keys(table: pa.Table) -> np.ndarray:
    """The first 8 bytes of each digest."""
    return np.array([int.from_bytes(x[:8], "little") for x in table.column("sha").to_pylist()], dtype=np.uint64)


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's distinct digests."""

    def build(table: pa.Table) -> pa.Table:
        made = fuse_filter.build(_keys(table))
        return pa.table({"bucket": pa.array([table.column("bucket")[0].as_py()], pa.int32()), "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()), "starts": pa.array([made.starts], pa.int64()), "cells": pa.array([made.cells], pa.binary())})

    return groups.select(_bucket(buckets).alias("bucket"), "digest.sha").groupBy("bucket").applyInArrow(build, _FILTER)


def screened(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests that a snapshot may hold, by the filter of their bucket."""

    def screen(new: pa.Table, filters: pa.Table) -> pa.Table:
        if not new.num_rows or not filters.num_rows:
            return new.slice(0, 0).drop_columns(["bucket"])
        known = filters.to_pylist()[0]
        known.pop("bucket")
        return new.filter(pa.array(fuse_filter.FuseFilter(**known).may_hold(_keys(new)))).drop_columns(["bucket"])

    new = groups.select(_bucket(buckets).alias("bucket"), "digest.sha", "digest.bytes", "digest.hash")
    return (new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, "sha binary, bytes int, hash bigint")
            .select(F.struct("sha", "bytes", "hash").alias("digest")))


def equal_texts(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """For every row of both tables (doc_id, text), which row of its text stays.

    Returns doc_id, keep_id (the largest doc_id with that text), group_size
    (the rows with it), kept (whether this row is the one) and text_sha256.
    A null text counts as empty. A row without doc_id stays only where no row
    of its text has one; keep_id is null then. Rows that repeat doc_id and
    text are all marked as kept; :func:`distinct_documents` leaves one.
    """
    ship_package(batch.sparkSession)
    rows = stored(digests(snapshot).withColumn("old", F.lit(True)).unionByName(digests(batch).withColumn("old", F.lit(False))), "digests")
    old, new = _groups(rows.where("old")), _groups(rows.where("not old"))
    buckets = rows.count() // BUCKET_DIGESTS + 1
    maybe = screened(new, snapshot_filters(old, buckets), buckets)
    met = stored(new.join(maybe, "digest", "left_semi").join(old.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")), "digest")
                 .select("digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("group_size")), "known-texts")
    groups = old.unionByName(new).join(met, "digest", "left_anti").unionByName(met)
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest.sha")).alias("text_sha256"))


def halves(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows up to the middle of the range of ids, as loaded earlier, and the others, as a new batch."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    earlier = F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(False))
    return documents.where(earlier), documents.where(~earlier)


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One row of each text, that with the largest doc_id, with its own columns."""
    marked = equal_texts(*halves(documents)).groupBy("doc_id", F.left("text_sha256", F.lit(16)).alias("text")).agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    marked = stored(marked.where("not kept or times > 1"), "copies")
    key = [F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), F.left(F.sha2(F.coalesce("d.text", F.lit("")), 256), F.lit(16)) == F.col("s.text")]
    once = documents.alias("d").join(stored_list(marked.select("doc_id", "text"), "dropped-copies").alias("s"), key, "left_anti")
    more = documents.alias("d").join(stored_list(marked.where("kept").select("doc_id", "text"), "repeated-rows").alias("s"), key, "left_semi")
    return once.unionByName(more.withColumn("digest of text", F.sha2(F.coalesce("text", F.lit("")), 256)).dropDuplicates(["doc_id", "digest of text"]).drop("digest of text"))
