"""The streaming jobs.

Each job reads landed frames as a stream (a folder or file of landed frames
here, Kafka in production), keeps its position and state in a checkpoint, and
writes outputs that a restart never duplicates: file sinks with Spark's commit
log, or ``foreachBatch`` writes keyed by the batch id, which a re-run batch
replaces. The ``run_*`` functions start a job and block until it has taken in
all available input (``continuous=True`` keeps it running); the query
functions of (spark, folder) run a job to completion in a fresh folder under
the checkpoint root and return its result table.

The main job is one query, so its micro-batches may have any size: frames ->
trades -> every update of the keep-latest dedup marked (keys in buckets, some a
store entry in the RocksDB state store) -> per batch: running daily extremes over
all trades, enrichment of the updates with the previous closes as loaded so far,
topic records, history, keyed-table snapshot, gauges.

Every update is passed on once, whatever the sizes of the micro-batches, so
records and history equal what the batch jobs return.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwright.functions.columns import utc_day_of_epoch_ms
from tickwright.operators import dedup, enrich, envelopes, extremes, quotes, serving, store
from tickwright.operators.scan import Running, arrival_blocks, running_by_arrival
from tickwright.schemas import ENRICHED_COLUMNS
from tickwright.session import job_dir, shuffle_partitions_for
from tickwright.sinks import stats_store, writers
from tickwright.sources import stream as sources
from tickwright.sources import tables
from tickwright.streaming.day_extremes import DayExtremes
from tickwright.streaming.seen import SeenFrames
from tickwright.streaming.state import (
    EXTREMES_OUT, EXTREMES_STATE, NEW_EXTREMES_OUT, NO_TIME, REACHED_STATE, UpdateLog, new_extremes_state,
    running_extremes_state,
)

ENRICHED_TYPES = {"symbol": "string", "trade_type": "string", "ts": "bigint"}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, continuous: bool, spark: SparkSession | None = None,
           partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``partitions`` sets its shuffle and state partitions.

    A stream takes the session's settings when it starts and fixes its state
    partitions and state store in its checkpoint, so the session's settings
    are only changed around the start.
    """
    trigger = ({"processingTime": "10 seconds"} if continuous else {"availableNow": True})
    if spark is None:
        return writer.trigger(**trigger).start()
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        return writer.trigger(**trigger).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _finish(query: StreamingQuery, continuous: bool) -> StreamingQuery:
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _root(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or job_dir(spark, name)


def _raw_path(folder: str) -> str:
    return tables.table_path(folder, tables.RAW_MESSAGES)


def _partitions(spark: SparkSession, folder: str) -> int:
    """Shuffle and state partitions sized to the landed raw table."""
    return shuffle_partitions_for(spark, writers.content_bytes(spark, _raw_path(folder)))


def _write_batch(df: DataFrame, path: str, batch_id: int, extra: list[str] | None = None) -> None:
    """Write one micro-batch's rows under batch_id=<id>, replacing a re-run's."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    writers.write_partitioned(out, path, (extra or []) + ["batch_id"])


def _raw(spark: SparkSession, source: str, max_files: int | None,
         started: datetime | str | None = None) -> DataFrame:
    """The raw stream: ``kafka://host:port[,host:port]/topic`` or a landed path.

    For Kafka, ``max_files`` caps the records per micro-batch instead. Frames
    received before ``started`` are skipped.
    """
    if source.startswith("kafka://"):
        stream = sources.raw_kafka_stream(spark, *writers.kafka_address(source), started=started,
                                          max_offsets_per_trigger=max_files)
    else:
        stream = sources.raw_file_stream(spark, source, max_files)
    if started is None:
        return stream
    return stream.where(F.unix_micros("received_at") >= F.lit(store.epoch_micros(started)))


def _frames(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """The raw stream with every frame once. Records of a topic have unique numbers, so only landed files need a check."""
    stream = _raw(spark, source, max_files)
    return stream if source.startswith("kafka://") else sources.unique_frames(stream)


def _once(source: str, root: str) -> Callable[[DataFrame, int], DataFrame]:
    """As :func:`_frames`, for the frames of one micro-batch and its number."""
    if source.startswith("kafka://"):
        return lambda frames, batch_id: frames
    return SeenFrames(os.path.join(root, "seen")).unseen


# Raw scan


def run_raw_scan(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                 continuous: bool = False,
                 partitions: int | None = None) -> StreamingQuery:
    """Stream the raw topic as landed (copies included) into a Parquet folder."""
    writer = (_raw(spark, source, max_files).writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .option("path", os.path.join(root, "scan")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def raw_scan(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The raw topic read as a stream from the earliest record: every stored row."""
    root = _root(spark, "raw_scan", work_dir)
    run_raw_scan(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "scan")).select("msg_id", "received_at", "value")


# Quarantine


def run_quarantine(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                   continuous: bool = False,
                   partitions: int | None = None) -> StreamingQuery:
    """Route rejected frames, with their reason, to a dead-letter folder."""
    frames = _frames(spark, source, max_files)
    rejected = (envelopes.with_admission(envelopes.decode(frames))
                .where(~F.col("admitted"))
                .select("msg_id", "received_at", "value", "reason"))
    writer = (rejected.writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .option("path", os.path.join(root, "dead_letter")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def stream_quarantine(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The dead-letter store after streaming the whole raw topic."""
    root = _root(spark, "stream_quarantine", work_dir)
    run_quarantine(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "dead_letter")).select(
        "msg_id", "received_at", "value", "reason")


# Flatten only


def run_flatten(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                continuous: bool = False,
                partitions: int | None = None) -> StreamingQuery:
    """Raw frames to flat trades, appended as rows and as one JSON message each."""
    once = _once(source, root)
    trades_path = os.path.join(root, "trades")
    messages_path = os.path.join(root, "messages")

    def write(frames: DataFrame, batch_id: int) -> None:
        batch = envelopes.flatten(envelopes.decode(once(frames, batch_id))).persist()
        _write_batch(batch, trades_path, batch_id)
        value = F.to_json(F.struct("symbol", "price", "volume", "trade_type", "ts"),
                          {"ignoreNullFields": "false"})
        _write_batch(batch.select("msg_id", "pos", value.alias("value")), messages_path, batch_id)
        batch.unpersist()

    writer = (_raw(spark, source, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def stream_flatten(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Flat trades appended by the flatten-only streaming job."""
    root = _root(spark, "stream_flatten", work_dir)
    run_flatten(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "trades")).select(
        "msg_id", "pos", "symbol", "price", "volume", "trade_type", "ts")


# Feed ingest: publish, quarantine and the daily high/low store


def run_feed_ingest(spark: SparkSession, source: str, writes: DataFrame, root: str,
                    max_files: int | None = None, continuous: bool = False,
                    partitions: int | None = None, topic: str | None = None) -> StreamingQuery:
    """The feed job: admit frames, publish them, quarantine rejects, keep daily highs/lows.

    ``topic`` (``kafka://host:port[,host:port]/topic``) also sends the
    admitted frames there; a micro-batch that is run again sends them again.
    """
    store_path = os.path.join(root, "store")
    stats_store.init_store(spark, writes, store_path)
    once = _once(source, root)
    published = os.path.join(root, "raw_topic")
    dead_letter = os.path.join(root, "dead_letter")

    def write(frames: DataFrame, batch_id: int) -> None:
        session = frames.sparkSession
        batch = envelopes.with_admission(envelopes.decode(once(frames, batch_id))).persist()
        admitted = batch.where(F.col("admitted"))
        _write_batch(admitted.select("msg_id", "value").orderBy("msg_id"), published, batch_id)
        if topic:
            servers, name = writers.kafka_address(topic)
            writers.write_topic(admitted.select("msg_id", "value"), name, servers, ordered_by="msg_id")
        _write_batch(batch.where(~F.col("admitted"))
                     .select("msg_id", "received_at", "value", "reason"), dead_letter, batch_id)
        trades = envelopes.flatten(batch)
        stats_store.merge_into_store(session, store_path,
                                     extremes.daily_extremes(trades).drop("trades"))
        batch.unpersist()

    writer = (_raw(spark, source, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def feed_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Frames published by the feed job: msg_id and the text exactly as received."""
    root = _root(spark, "feed_ingest", work_dir)
    run_feed_ingest(spark, _raw_path(folder), tables.read_store_writes(spark, folder), root,
                    partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "raw_topic")).select("msg_id", "value")


# Running daily extremes with per-trade output


def trades_with_extremes(flat: DataFrame) -> DataFrame:
    """Streaming trades with their running daily high and low, for streams of small micro-batches.

    One call handles all trades that a symbol has in a micro-batch; the jobs
    here, whose batches may have any size, use :class:`DayExtremes`.
    Trades without a symbol or a time carry null extremes. The state holds the
    days on which a symbol traded last (``state.KEEP_DAYS`` of them), so it is
    bounded by the number of symbols.
    """
    return flat.withColumn("day", utc_day_of_epoch_ms("ts")).groupBy("symbol").applyInPandasWithState(
        running_extremes_state, EXTREMES_OUT, EXTREMES_STATE, "append", GroupStateTimeout.NoTimeout)


def run_extremes(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                 continuous: bool = False,
                 partitions: int | None = None) -> StreamingQuery:
    """Append every trade with its running daily high and low to a trade log."""
    once, reached = _once(source, root), DayExtremes(os.path.join(root, "days"))

    def write(frames: DataFrame, batch_id: int) -> None:
        trades = envelopes.flatten(envelopes.decode(once(frames, batch_id))).persist()
        _write_batch(reached.running(trades, batch_id), os.path.join(root, "trade_log"), batch_id)
        trades.unpersist()

    writer = (_raw(spark, source, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint_extremes")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def stream_extremes(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Daily high, low and trade count per symbol, from the streamed trade log."""
    root = _root(spark, "stream_extremes", work_dir)
    run_extremes(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    log = spark.read.parquet(os.path.join(root, "trade_log"))
    return (log.where(F.col("symbol").isNotNull() & F.col("day").isNotNull()
                      & F.col("price").isNotNull())
            .groupBy("day", "symbol")
            .agg(F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count("*").alias("trades")))


def run_new_extremes(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                     continuous: bool = False, partitions: int | None = None) -> StreamingQuery:
    """Append a row for every frame that sets a symbol's new daily high or low.

    The state holds two numbers for each symbol and day, so a late trade finds
    its day's values however late it comes. Landed copies set nothing new, so
    frames need no check.
    """
    frames = _raw(spark, source, max_files)
    priced = (envelopes.flatten(envelopes.decode(frames))
              .select("msg_id", utc_day_of_epoch_ms("ts").alias("day"), "symbol", "price").dropna())
    news = priced.groupBy("symbol", "day").applyInPandasWithState(
        new_extremes_state, NEW_EXTREMES_OUT, REACHED_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (news.writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .option("path", os.path.join(root, "new_extremes")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def new_extremes_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every new daily high and low as it happened, for price alerts."""
    root = _root(spark, "new_extremes_stream", work_dir)
    run_new_extremes(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "new_extremes"))


# Keep-latest dedup on a stream


# A call takes in a bucket's trades of one micro-batch: some 80,000 of a partition of
# ``session.PARTITION_BYTES``, however large the topic.
BUCKETS_PER_PARTITION = 32
# Entries of a bucket in the state store. A key costs less the more share an entry, but a
# batch rewrites all keys of the entries it touches: for some 400 keys each, over the
# stream's whole life, this serves 13,000 keys a bucket.
SLOTS = 32


def dedup_updates(trades: DataFrame, partitions: int | None = None, slots: int = SLOTS,
                  mark: str | None = None) -> DataFrame:
    """The stream of updates that keep-latest dedup emits, each once.

    Keys are spread by hash over a fixed number of buckets and slots in them
    (``partitions`` and ``slots`` must stay the same for one checkpoint, as
    the state's partitions must). With ``mark`` all trades are returned, and a
    boolean column of that name tells which are updates.
    """
    spark = trades.sparkSession
    buckets = BUCKETS_PER_PARTITION * (partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Adding 0.0 turns -0.0 into 0.0, which Spark groups together. Hashes pass over nulls, so these are told apart.
    key = [F.col("symbol"), F.col("price") + 0.0, F.col("volume") + 0.0,
           *[F.col(c).isNull() for c in dedup.DEDUP_KEYS]]
    # A time column without nulls reaches Python as whole numbers.
    timed = trades.withColumn("time", F.coalesce("ts", F.lit(NO_TIME))).drop("ts")
    keyed = (timed.withColumn("key_a", F.xxhash64(*key)).withColumn("key_b", F.xxhash64(F.lit("b"), *key))
             .withColumn("bucket", F.pmod("key_a", F.lit(buckets)))
             .withColumn("slot", F.pmod("key_b", F.lit(slots)).cast("int")))
    marks = [T.StructField(mark, T.BooleanType())] if mark else []
    updates = keyed.groupBy("bucket").transformWithStateInPandas(
        UpdateLog(timed.columns, mark), T.StructType(timed.schema.fields + marks), "Append", "None")
    return updates.withColumn("ts", F.nullif("time", F.lit(NO_TIME))).select(*trades.columns, *[m.name for m in marks])


def run_dedup(spark: SparkSession, source: str, root: str, max_files: int | None = None,
              continuous: bool = False,
              partitions: int | None = None) -> StreamingQuery:
    """Append every update of the keep-latest dedup to an update log."""
    flat = envelopes.flatten(envelopes.decode(_raw(spark, source, max_files)))
    writer = (dedup_updates(flat, partitions).writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .option("path", os.path.join(root, "updates")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def final_per_key(updates: DataFrame) -> DataFrame:
    """The dedup's final state: each key's last update."""
    return dedup.dedup_latest(updates)


def stream_dedup(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The final dedup state after streaming the whole raw topic."""
    root = _root(spark, "stream_dedup", work_dir)
    run_dedup(spark, _raw_path(folder), root, partitions=_partitions(spark, folder))
    return final_per_key(spark.read.parquet(os.path.join(root, "updates")))


# Bounded keep-latest dedup


def run_dedup_bounded(spark: SparkSession, source: str, root: str, delay_ms: int = 86_400_000,
                      max_files: int | None = None, continuous: bool = False,
                      partitions: int | None = None) -> StreamingQuery:
    """Keep-latest dedup keyed by UTC day, dropping trades too far behind the stream.

    A trade is late when its time is more than ``delay_ms`` below the newest
    time of all trades that arrived before its frame. The newest time seen is
    kept per batch; the winners live in a day-partitioned table of which a
    batch rewrites only the days it touches, and days older than the delay
    are never touched again.
    """
    frames = _raw(spark, source, max_files)
    flat = envelopes.flatten(envelopes.decode(frames)).where(F.col("ts").isNotNull())
    newest_path = os.path.join(root, "newest")
    table_path = os.path.join(root, "winners")

    def prior_newest(session: SparkSession, batch_id: int):
        """The newest time after the previous batch (batch ids run without gaps)."""
        path = os.path.join(newest_path, f"batch_id={batch_id - 1}")
        if batch_id == 0 or not writers.path_exists(session, path):
            return None
        row = session.read.schema("newest long").parquet(path).first()
        return None if row is None else row["newest"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        before = prior_newest(session, batch_id)
        per_frame = batch.groupBy("msg_id").agg(F.max("ts").alias("frame_newest"))
        blocks = arrival_blocks(per_frame)
        earlier = running_by_arrival(per_frame, [], ["msg_id"], blocks,
                                     [Running("seen", "max", "frame_newest")],
                                     include_current=False)
        bound = F.greatest(F.col("seen"), F.lit(before).cast("long"))
        marked = batch.join(earlier.select("msg_id", "seen"), on="msg_id", how="left")
        kept = (marked.where(bound.isNull() | (F.col("ts") >= bound - F.lit(delay_ms)))
                .drop("seen").withColumn("day", utc_day_of_epoch_ms("ts")))
        cols = ["day", "symbol", "price", "volume", "trade_type", "ts", "msg_id", "pos"]
        # Read for its days and for the table.
        fresh = dedup.keep_latest(kept, ["day"] + dedup.DEDUP_KEYS, cols).persist()
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        if days:
            merged = fresh
            if writers.path_exists(session, table_path):
                old = session.read.parquet(table_path).where(F.col("day").isin(days)).select(*cols)
                merged = dedup.keep_latest(old.unionByName(fresh), ["day"] + dedup.DEDUP_KEYS, cols).checkpoint(eager=True)
            writers.write_partitioned(merged.select(*cols[1:], "day"), table_path, ["day"])
        fresh.unpersist()
        newest = batch.agg(F.max("ts")).first()[0]
        if before is not None and (newest is None or before > newest):
            newest = before
        _write_batch(session.createDataFrame([(newest,)], "newest long"), newest_path, batch_id)
        batch.unpersist()

    writer = (flat.writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def stream_dedup_bounded(spark: SparkSession, folder: str, work_dir: str | None = None,
                         delay_ms: int = 86_400_000) -> DataFrame:
    """Day-keyed keep-latest dedup with late trades dropped (delay one day)."""
    root = _root(spark, "stream_dedup_bounded", work_dir)
    run_dedup_bounded(spark, _raw_path(folder), root, delay_ms,
                      partitions=_partitions(spark, folder))
    return spark.read.parquet(os.path.join(root, "winners")).select(
        "day", "symbol", "price", "volume", "trade_type", "ts", "msg_id", "pos")


# The main job: enriched trades upserted by symbol


def _arrival_order():
    return F.struct(F.col("msg_id").isNotNull(), F.col("msg_id"), F.col("pos"))


def run_enriched(spark: SparkSession, source: str, quotes_path: str, board: DataFrame, root: str,
                 max_files: int | None = None, continuous: bool = False,
                 partitions: int | None = None, started: datetime | str | None = None,
                 topic: str | None = None) -> StreamingQuery:
    """Start the main job; without ``continuous`` run it to the end.

    The previous closes are re-read in every batch, so each day's load is
    seen as soon as it lands. With ``started``, the moment of the job's first
    start, the job begins at the topic's latest position of that moment;
    restarts go on from the checkpoint. ``topic``
    (``kafka://host:port[,host:port]/topic``) also sends the records there.
    """
    # Landed copies change neither the extremes nor the updates, so frames need no check.
    trades = envelopes.flatten(envelopes.decode(_raw(spark, source, max_files, started)))
    # Trades without a volume are no updates, but count for the extremes.
    priced = trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    reached = DayExtremes(os.path.join(root, "days"))
    keyed = writers.RecentSnapshots(os.path.join(root, "keyed"))
    latest_rows = writers.RecentSnapshots(os.path.join(root, "latest"))
    records_path = os.path.join(root, "records")
    history_path = os.path.join(root, "history")
    gauges = writers.RecentSnapshots(os.path.join(root, "gauges"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        closes = quotes.previous_close(session.read.parquet(quotes_path))
        batch.persist()
        changed = reached.running(batch, batch_id).where(F.col("is_update") & F.col("volume").isNotNull())
        updates = enrich.finish(enrich.attach_previous_close(changed, closes),
                                extra=["msg_id", "pos"]).persist()
        # Sorted before they are encoded: rows are much smaller than their JSON.
        serving.upsert_records(writers.in_key_order(updates, "symbol")).write.mode("overwrite").parquet(
            os.path.join(records_path, f"batch_id={batch_id}"))
        if topic:
            servers, name = writers.kafka_address(topic)
            writers.write_topic(serving.upsert_records(updates).withColumnsRenamed({"record_key": "key", "record_value": "value"}), name, servers)
        _write_batch(serving.price_history(updates), history_path, batch_id, ["day"])
        cols = ENRICHED_COLUMNS + ["msg_id", "pos"]
        # Micro-batch ids run without gaps, so the state before this batch is
        # the previous batch's snapshot; reading it directly keeps each batch
        # independent of how many came before.
        previous = writers.read_snapshot(session, latest_rows.base, batch_id - 1)
        fresh = updates.select(*cols)
        pool = fresh if previous is None else previous.select(*cols).unionByName(fresh)
        row = F.struct(*[F.col(c) for c in cols])
        latest = (pool.groupBy("symbol").agg(F.max_by(row, _arrival_order()).alias("_r"))
                  .select("_r.*"))
        latest = session.read.schema(latest.schema).parquet(latest_rows.publish(latest, batch_id))
        keyed.publish(serving.upsert_keyed(board, latest), batch_id)
        gauges.publish(serving.symbol_gauges(latest), batch_id)
        updates.unpersist()
        batch.unpersist()

    writer = (dedup_updates(priced, partitions, mark="is_update").writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    return _finish(_start(writer, continuous, spark, partitions), continuous)


def _run_main(spark: SparkSession, folder: str, name: str, work_dir: str | None,
              started: datetime | str | None = None) -> str:
    root = _root(spark, name, work_dir)
    run_enriched(spark, _raw_path(folder), tables.table_path(folder, tables.QUOTE_RESPONSES),
                 tables.read_latest_board(spark, folder), root,
                 partitions=_partitions(spark, folder), started=started)
    return root


def enriched_trades_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The keyed table after the main streaming job has taken in the whole topic."""
    root = _run_main(spark, folder, "enriched_trades_stream", work_dir)
    table = writers.read_latest_snapshot(spark, os.path.join(root, "keyed"))
    if table is None:
        table = tables.read_latest_board(spark, folder)
    return table.select(*ENRICHED_COLUMNS)


def stream_gauges(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The gauge table kept current by the main streaming job."""
    root = _run_main(spark, folder, "stream_gauges", work_dir)
    table = writers.read_latest_snapshot(spark, os.path.join(root, "gauges"))
    if table is None:
        return spark.createDataFrame([], "metric string, symbol string, value double")
    return table.select("metric", "symbol", "value")


def stream_price_history(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The price history appended by the main streaming job, stored by day."""
    root = _run_main(spark, folder, "stream_price_history", work_dir)
    return spark.read.parquet(os.path.join(root, "history")).select("__time", "day", "symbol", "price")


def read_records(records: DataFrame) -> DataFrame:
    """The processed topic's records as typed rows, one a record, each symbol's in the order of arrival."""
    fields = ", ".join(f"{c} {ENRICHED_TYPES.get(c, 'double')}" for c in ENRICHED_COLUMNS)
    return writers.in_key_order(records, "record_key").select(F.from_json("record_value", fields).alias("r")).select("r.*")


def enriched_topic_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          started: datetime | str = "2026-02-09T00:00:00") -> DataFrame:
    """The processed topic, read back, of the main job first started at ``started``."""
    root = _run_main(spark, folder, "enriched_topic_stream", work_dir, started)
    return read_records(spark.read.parquet(os.path.join(root, "records")))
