"""Physical plans of the batch jobs: no Python per row, pruned scans, keyed windows."""

import contextlib
import io
import re

import pytest

from tickwright.operators import extremes
from tickwright.operators.scan import arrival_blocks
from tickwright.plans import pipeline, queries
from tickwright.streaming import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_raw_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(queries.daily_extremes(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("received_at" not in s for s in schemas)


def test_store_scan_prunes_columns(spark, sf0001):
    text = plan_text(queries.store_compact(spark, sf0001))
    assert "ReadSchema: struct<write_seq:bigint,written_at:timestamp,key:string,value:string>" in text


def test_watchlist_filter_before_shuffle(spark, sf0001):
    text = plan_text(queries.watchlist_enriched(spark, sf0001))
    assert "LeftSemi" in text


def test_update_log_shuffles_its_trades_once(spark, sf0001):
    """Beside the spread of a small scan over the cores."""
    text = plan_text(queries.dedup_changelog(spark, sf0001)).split("(1)")[0]
    assert text.count("Exchange") - text.count("ReusedExchange") == 2


def test_frames_in_many_blocks_are_decoded_once(spark, sf0001):
    """The steps after decoding read stored trades, and have more tasks for more frames."""
    feed = queries.Feed(spark, sf0001)
    feed._blocks = arrival_blocks(feed.raw, frames_per_block=50)
    for df in (pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks),
               pipeline.enriched_changelog(feed.raw, feed.quotes, feed.blocks),
               pipeline.price_updates(feed.flat(), feed.blocks),
               extremes.running_extremes(feed.stored_flat(), feed.blocks)):
        text = plan_text(df)
        assert "raw_messages" not in text
        tasks = [int(n) for n in re.findall(r"hashpartitioning\(_slot#\d+L?, (\d+)\)", text)]
        assert tasks and min(tasks) >= feed.blocks.count > 8


def test_records_are_read_back_by_ranges(spark):
    """Made-up records: no task has to sort all those of a frequent symbol."""
    records = spark.createDataFrame([(i, 0, '{"symbol":"A"}', '{"symbol":"A"}') for i in range(9)],
                                    "msg_id long, pos int, record_key string, record_value string")
    text = plan_text(jobs.read_records(records))
    assert "rangepartitioning(record_key" in text and "hashpartitioning" not in text


def test_dedup_sorts_and_shuffles_no_column_twice(spark, sf0001):
    text = plan_text(queries.dedup_latest(spark, sf0001))
    assert "_first_pos" in text and "symbol, symbol#" not in text
