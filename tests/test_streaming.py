"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

import os
import shutil
import tempfile
import time
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tests.frames import frame, raw_df, trade
from tickwright.operators import dedup, extremes, store
from tickwright.plans import pipeline, queries
from tickwright.sinks import writers
from tickwright.sources import tables
from tickwright.streaming import jobs

PARTS = 4


@pytest.fixture(scope="module")
def landed(sf0001):
    """The raw table of sf0.001 cut into files by msg_id, landed one after another."""
    table = pq.read_table(os.path.join(sf0001, "raw_messages.parquet")).sort_by("msg_id")
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    size = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def run_in_two_steps(landed, run):
    """Run a job over the first half of the files, stop, land the rest, restart."""
    source = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    half = len(landed) // 2
    for path in landed[:half]:
        shutil.copy2(path, source)
    run(source, root)
    for path in landed[half:]:
        shutil.copy2(path, source)
    run(source, root)
    return root


def test_raw_scan_and_flatten(spark, sf0001, landed):
    root = run_in_two_steps(landed, lambda s, r: jobs.run_raw_scan(spark, s, r, max_files=1))
    got = spark.read.parquet(os.path.join(root, "scan")).toPandas()
    assert_frames_equal(got[["msg_id", "received_at", "value"]],
                        tables.read_raw_messages(spark, sf0001).toPandas())
    root = run_in_two_steps(landed, lambda s, r: jobs.run_flatten(spark, s, r, max_files=1))
    got = spark.read.parquet(os.path.join(root, "trades")).drop("batch_id").toPandas()
    assert_frames_equal(got, queries.flatten(spark, sf0001).toPandas())
    messages = spark.read.parquet(os.path.join(root, "messages"))
    assert messages.count() == len(got)


def test_quarantine(spark, sf0001, landed):
    root = run_in_two_steps(landed, lambda s, r: jobs.run_quarantine(spark, s, r, max_files=1))
    got = spark.read.parquet(os.path.join(root, "dead_letter")).toPandas()
    want = (queries.admit_envelopes(spark, sf0001).where(~F.col("admitted"))
            .select("msg_id", "received_at", "value", "reason").toPandas())
    assert_frames_equal(got, want)


def test_dedup_updates_and_final_state(spark, sf0001, landed):
    root = run_in_two_steps(landed, lambda s, r: jobs.run_dedup(spark, s, r, max_files=1))
    updates = spark.read.parquet(os.path.join(root, "updates"))
    assert_frames_equal(jobs.final_per_key(updates).toPandas(), queries.dedup_latest(spark, sf0001).toPandas())
    want = queries.dedup_changelog(spark, sf0001)
    assert_frames_equal(updates.select(want.columns).toPandas(), want.toPandas())


def test_new_extremes(spark, sf0001, landed):
    root = run_in_two_steps(landed, lambda s, r: jobs.run_new_extremes(spark, s, r, max_files=1))
    got = spark.read.parquet(os.path.join(root, "new_extremes")).toPandas()
    trades = (queries.flatten(spark, sf0001).withColumn("day", pipeline.day_of("ts"))
              .select("msg_id", "day", "symbol", "price").dropna().toPandas().sort_values("msg_id"))
    want, high, low = [], {}, {}
    for (msg_id, day, symbol), prices in trades.groupby(["msg_id", "day", "symbol"])["price"]:
        for field, kept, value, beats in (("high", high, prices.max(), float.__gt__), ("low", low, prices.min(), float.__lt__)):
            before = kept.get((day, symbol))
            if before is None or beats(float(value), before):
                want.append((msg_id, day, symbol, field, value, before))
                kept[day, symbol] = float(value)
    assert_frames_equal(got, pd.DataFrame(want, columns=list(got.columns)))


def test_extremes_per_trade_and_final(spark, sf0001, landed):
    root = run_in_two_steps(landed, lambda s, r: jobs.run_extremes(spark, s, r, max_files=1))
    log = spark.read.parquet(os.path.join(root, "trade_log"))
    got = log.select("msg_id", "pos", "symbol", "day", "high", "low").toPandas()
    assert_frames_equal(got, queries.running_extremes(spark, sf0001).toPandas())


def test_main_job_outputs(spark, sf0001, landed):
    quotes_path = tables.table_path(sf0001, tables.QUOTE_RESPONSES)
    board = tables.read_latest_board(spark, sf0001)
    root = run_in_two_steps(landed, lambda s, r: jobs.run_enriched(
        spark, s, quotes_path, board, r, max_files=1))
    keyed = writers.read_latest_snapshot(spark, os.path.join(root, "keyed"))
    got = keyed.select(*[c for c in queries.upsert_sink(spark, sf0001).columns]).toPandas()
    assert_frames_equal(got, queries.upsert_sink(spark, sf0001).toPandas())
    gauges = writers.read_latest_snapshot(spark, os.path.join(root, "gauges"))
    assert_frames_equal(gauges.select("metric", "symbol", "value").toPandas(),
                        queries.symbol_gauges(spark, sf0001).toPandas())
    history = spark.read.parquet(os.path.join(root, "history"))
    assert_frames_equal(history.select("__time", "day", "symbol", "price").toPandas(),
                        queries.price_history(spark, sf0001).toPandas())
    records = spark.read.parquet(os.path.join(root, "records"))
    assert_frames_equal(records.select("msg_id", "pos", "record_key", "record_value").toPandas(),
                        queries.upsert_records(spark, sf0001).toPandas())


def test_main_job_from_the_latest_position(spark, sf0001, landed):
    """Frames received before the first start count for nothing, also after a restart."""
    started = "2026-02-12T00:00:00"
    raw = tables.read_raw_messages(spark, sf0001)
    later = raw.where(F.unix_micros("received_at") >= store.epoch_micros(started))
    quote_rows = tables.read_quote_responses(spark, sf0001)
    want = pipeline.enriched_changelog(later, quote_rows, pipeline.blocks_for(later))
    quotes_path = tables.table_path(sf0001, tables.QUOTE_RESPONSES)
    board = tables.read_latest_board(spark, sf0001)
    root = run_in_two_steps(landed, lambda s, r: jobs.run_enriched(
        spark, s, quotes_path, board, r, max_files=1, started=started))
    got = jobs.read_records(spark.read.parquet(os.path.join(root, "records")))
    assert_frames_equal(got.toPandas(), want.select(got.columns).toPandas())


def test_topics_get_frames_and_records_in_order(spark, sf0001, monkeypatch):
    """Both jobs hand their records to a topic: frames by arrival, keyed ones by arrival within each key."""
    sent = []
    save = writers.write_topic

    def to_folder(df, target, kafka_bootstrap=None, ordered_by=None):
        folder = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
        sent.append((target, kafka_bootstrap, folder))
        save(df, folder, None, ordered_by)

    monkeypatch.setattr(writers, "write_topic", to_folder)
    source, root = tables.table_path(sf0001, tables.RAW_MESSAGES), tempfile.mkdtemp(prefix="job-", dir="/tmp")
    jobs.run_feed_ingest(spark, source, tables.read_store_writes(spark, sf0001), root + "/feed", topic="kafka://one:1,two:2/raw")
    jobs.run_enriched(spark, source, tables.table_path(sf0001, tables.QUOTE_RESPONSES), tables.read_latest_board(spark, sf0001),
                      root + "/main", topic="kafka://one:1/enriched")
    assert [s[:2] for s in sent] == [("raw", "one:1,two:2"), ("enriched", "one:1")]
    assert spark.read.parquet(sent[0][2]).count() == queries.admitted_messages(spark, sf0001).count()
    for name in sorted(os.listdir(sent[1][2])):
        if name.endswith(".parquet"):
            rows = pq.read_table(os.path.join(sent[1][2], name)).to_pandas()
            assert rows.groupby("key")["msg_id"].apply(lambda ids: ids.is_monotonic_increasing).all()
    latest = queries.latest_per_symbol(spark, sf0001).toPandas()
    read = jobs.read_records(spark.read.parquet(root + "/main/records")).toPandas()
    assert_frames_equal(read.groupby("symbol").tail(1)[latest.columns], latest)


def test_replaced_snapshots_go(spark, tmp_path):
    (tmp_path / "v=000000000000").mkdir()  # not written by this run
    table = writers.RecentSnapshots(str(tmp_path), keep=2)
    for version in (1, 2, 3, 3, 4):
        table.publish(spark.range(version), version)
    assert sorted(os.listdir(tmp_path)) == [f"v={v:012d}" for v in (0, 3, 4)]
    assert writers.read_latest_snapshot(spark, str(tmp_path)).count() == 4


def brute_force_bounded(flat: pd.DataFrame, delay_ms: int) -> pd.DataFrame:
    """Late trades dropped by scanning frames in arrival order, then keep-latest per day key."""
    flat = flat[flat["ts"].notna()].sort_values(["msg_id", "pos"])
    newest = None
    kept = []
    for _, frame_rows in flat.groupby("msg_id", sort=True):
        for row in frame_rows.itertuples(index=False):
            if newest is None or row.ts >= newest - delay_ms:
                kept.append(row)
        frame_max = frame_rows["ts"].max()
        newest = frame_max if newest is None else max(newest, frame_max)
    df = pd.DataFrame(kept, columns=flat.columns)
    df["day"] = pd.to_datetime(df["ts"] // 86_400_000 * 86_400_000, unit="ms").dt.date
    df = df.sort_values(["ts", "msg_id", "pos"], ascending=[False, True, True])
    keys = ["day", "symbol", "price", "volume"]
    won = df.groupby(keys, dropna=False, sort=False).head(1)
    return won[["day", "symbol", "price", "volume", "trade_type", "ts", "msg_id", "pos"]]


def test_bounded_dedup_matches_brute_force(spark, sf0001, landed):
    delay = 3_600_000
    root = run_in_two_steps(landed, lambda s, r: jobs.run_dedup_bounded(
        spark, s, r, delay_ms=delay, max_files=1))
    got = spark.read.parquet(os.path.join(root, "winners")).select(
        "day", "symbol", "price", "volume", "trade_type", "ts", "msg_id", "pos").toPandas()
    flat = queries.flatten(spark, sf0001).toPandas()
    want = brute_force_bounded(flat, delay)
    want["ts"] = want["ts"].astype("int64")
    assert_frames_equal(got, want.reset_index(drop=True))


def test_copy_landed_later_is_dropped(spark, sf0001, landed):
    """A frame landed again in a later file (same msg_id and receive time) counts once."""
    extra = tempfile.mkdtemp(prefix="copies-", dir="/tmp")
    copy_path = os.path.join(extra, "part-999.parquet")
    pq.write_table(pq.read_table(landed[0]).slice(0, 50), copy_path)
    stamp = time.time()
    os.utime(copy_path, (stamp, stamp))
    root = run_in_two_steps(landed + [copy_path], lambda s, r: jobs.run_flatten(spark, s, r, max_files=1))
    got = spark.read.parquet(os.path.join(root, "trades")).drop("batch_id").toPandas()
    assert_frames_equal(got, queries.flatten(spark, sf0001).toPandas())


def test_continuous_job_keeps_running_until_stopped(spark, sf0001, landed):
    source = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    for path in landed:
        shutil.copy2(path, source)
    query = jobs.run_quarantine(spark, source, root, continuous=True)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = spark.read.parquet(os.path.join(root, "dead_letter")).toPandas()
    want = (queries.admit_envelopes(spark, sf0001).where(~F.col("admitted"))
            .select("msg_id", "received_at", "value", "reason").toPandas())
    assert_frames_equal(got, want)


def test_late_frames_stay_and_late_copies_go(spark, tmp_path):
    """Made-up frames: one received an hour behind the newest, and a copy landed after newer frames."""
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    row = lambda i, at: {"msg_id": i, "received_at": pd.Timestamp(at), "value": '{"type":"trade","data":[{"s":"A","p":%d,"v":1,"t":1770000000000}]}' % i}
    os.mkdir(source)
    for k, rows in enumerate([[row(1, "2026-02-02 10:00"), row(2, "2026-02-02 12:00")], [row(3, "2026-02-02 13:00")], [row(4, "2026-02-02 11:00"), row(1, "2026-02-02 10:00")]]):
        frame = pd.DataFrame(rows).astype({"received_at": "datetime64[us]"})
        frame["received_at"] = frame["received_at"].dt.tz_localize("UTC")
        frame.to_parquet(f"{source}/{k}.parquet")
        os.utime(f"{source}/{k}.parquet", (time.time() - 1000 + k,) * 2)
    jobs.run_flatten(spark, source, root, max_files=1)
    assert sorted(r.msg_id for r in spark.read.parquet(os.path.join(root, "trades")).collect()) == [1, 2, 3, 4]
    jobs.run_extremes(spark, source, root + "2", max_files=1)
    assert sorted(r.msg_id for r in spark.read.parquet(os.path.join(root + "2", "trade_log")).collect()) == [1, 2, 3, 4]


def test_records_of_one_symbol_are_written_by_several_tasks(spark, sf0001, tmp_path):
    """Made-up frames of a single symbol: its records fill several files, and are read back in the order of arrival."""
    values = [frame([trade(s="A", p=i + 1.0, t=1_770_056_564_053 + i, v=1.0)]) for i in range(400)]
    raw_df(spark, values).write.parquet(str(tmp_path / "raw"))
    jobs.run_enriched(spark, str(tmp_path / "raw"), tables.table_path(sf0001, tables.QUOTE_RESPONSES),
                      tables.read_latest_board(spark, sf0001), str(tmp_path / "job"), partitions=4)
    records = spark.read.parquet(str(tmp_path / "job" / "records"))
    assert records.select(F.input_file_name()).distinct().count() > 1
    assert [r.price for r in jobs.read_records(records).collect()] == [i + 1.0 for i in range(400)]


def test_new_extremes_remember_every_day(spark, tmp_path):
    """Made-up trades on 40 days, then a late one at the first day's price: it sets nothing new."""
    day = 86_400_000
    batches = [[frame([trade(s="A", p=5.0, t=1_770_000_000_000 + i * day, v=1.0)]) for i in range(40)],
               [frame([trade(s="A", p=5.0, t=1_770_000_000_000, v=1.0), trade(s="A", p=4.0, t=1_770_000_000_000 + day, v=1.0)])]]
    for i, values in enumerate(batches):
        raw_df(spark, values, start_id=100 + 1000 * i).coalesce(1).write.mode("append").parquet(str(tmp_path / "raw"))
        jobs.run_new_extremes(spark, str(tmp_path / "raw"), str(tmp_path / "job"), partitions=2)
    found = spark.read.parquet(str(tmp_path / "job" / "new_extremes"))
    assert found.where("msg_id < 1100 AND previous IS NULL").count() == 80
    assert [(r.field, r.value, r.previous) for r in found.where("msg_id >= 1100").collect()] == [("low", 4.0, 5.0)]


def test_bounded_dedup_computes_its_winners_once(spark, tmp_path, monkeypatch):
    """Made-up trades: each winner's day is worked out once, though it is read for the days and for the table."""
    made, keep_latest = spark.sparkContext.accumulator(0), dedup.keep_latest

    def counted(*args):
        def day(value):
            made.add(1)
            return value
        return keep_latest(*args).withColumn("day", F.udf(day, "date")("day"))

    monkeypatch.setattr(dedup, "keep_latest", counted)
    raw_df(spark, [frame([trade(s="A", p=i, t=1_770_000_000_000, v=1)]) for i in range(1, 6)]).coalesce(1).write.parquet(str(tmp_path / "raw"))
    jobs.run_dedup_bounded(spark, str(tmp_path / "raw"), str(tmp_path / "job"))
    assert spark.read.parquet(str(tmp_path / "job" / "winners")).count() == 5
    assert made.value == 5
