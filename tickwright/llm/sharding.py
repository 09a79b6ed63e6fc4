"""Deals documents into shards that all have the mixture of sources of the whole table.

Each source's rows are shuffled by a seeded hash and ranked; a row's rank, as
a fraction of its source's rows, is its place. All rows sorted by place
interleave the sources in proportion, and equal cuts of that order are the
shards. Both rankings count rows in even ranges first and rank within a range
next, so no task sorts a whole source or the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.stored import stored

#: Rows that one range of an order holds on average.
RANGE_ROWS = 20_000


def _ranked(rows: DataFrame, group: list[str], place: Column, order: list[str], ranges: int, name: str) -> DataFrame:
    """Adds ``name``: each row's rank from 0 within ``group`` by its place (0 to under 1), then by ``order``."""
    cut = F.least(F.floor(place * ranges), F.lit(ranges - 1)).cast("int")
    rows = rows.withColumn("cut", cut)
    counts = rows.groupBy(*group, "cut").agg(F.count("*").alias("size_of_cut"))
    before = Window.partitionBy(*group).orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "cut", F.coalesce(F.sum("size_of_cut").over(before), F.lit(0)).alias("cut_start"))
    inside = F.row_number().over(Window.partitionBy(*group, "cut").orderBy(*order))
    return (rows.withColumn(name, inside - 1).join(starts, [*group, "cut"])
            .withColumn(name, F.col(name) + F.col("cut_start")).drop("cut", "cut_start"))


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """The shard of every document, and its slot there.

    ``documents`` needs doc_id, text and source. Returns per row: doc_id,
    size (UTF-8 bytes of the text plus 1), text_crc32, law (``rows``:
    the shards' row counts differ by one at most), shard, slot (gapless from
    0), grown_shard (null: another number of shards deals all rows anew) and source.
    A null text counts as empty and a null source as a source of its own.
    Rows that are alike in all of this are dealt in any order.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("\0")).alias("stratum"),
                            (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = stored(rows.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")), "shard-rows")
    total = rows.count()
    ranges = -(-total // RANGE_ROWS) or 1
    unit = (F.shiftrightunsigned("shuffle", 11).cast("double")) / float(1 << 53)
    rows = _ranked(rows, ["stratum"], unit, ["shuffle", "doc_id", "text_crc32", "size"], ranges, "rank")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("rows_of_stratum"))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "stratum"), 11).cast("double") / float(1 << 53)
    rows = rows.join(sizes, "stratum").withColumn("place", (F.col("rank") + offset) / F.col("rows_of_stratum"))
    rows = _ranked(rows.withColumn("all", F.lit(0)), ["all"], F.col("place"), ["place", "stratum", "rank"], ranges, "position")
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (rows.withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    "shard", (F.col("position") - first).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    F.when(F.col("stratum") != "\0", F.col("stratum")).alias("source")))
