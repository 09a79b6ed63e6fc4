"""Properties of the pipeline on the landed tables."""

from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tickwright.operators import dedup
from tickwright.plans import pipeline, queries
from tickwright.sources import tables


def test_dedup_is_idempotent(spark, sf0001):
    once = queries.dedup_latest(spark, sf0001)
    twice = dedup.dedup_latest(once)
    assert_frames_equal(twice.toPandas(), once.toPandas())


def test_price_lies_between_running_low_and_high(spark, sf001):
    rows = queries.enriched_trades(spark, sf001).where(F.col("ts").isNotNull())
    bad = rows.where((F.col("low") > F.col("price")) | (F.col("price") > F.col("high")))
    assert rows.count() > 0 and bad.count() == 0


def test_row_order_and_partitioning_change_nothing(spark, sf0001):
    raw = tables.read_raw_messages(spark, sf0001)
    shuffled = raw.repartition(13, F.col("value")).sortWithinPartitions(F.col("received_at").desc())
    quotes = tables.read_quote_responses(spark, sf0001)
    blocks = pipeline.blocks_for(raw)
    want = pipeline.enriched_trades(raw, quotes, blocks).toPandas()
    got = pipeline.enriched_trades(shuffled, quotes.repartition(5), blocks).toPandas()
    assert_frames_equal(got, want)
