"""Named jobs over a folder of landed tables.

Every function takes a SparkSession and the folder holding the tables
(``raw_messages``, ``quote_responses``, ``store_writes``, ``listings``,
``latest_board``), plus optional parameters, and returns a DataFrame. They
read the whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import (
    dedup, enrich, envelopes, extremes, quotes, reports, serving, store,
)
from tickwright.functions import sql as fsql
from tickwright.plans import pipeline
from tickwright.plans.pipeline import EnrichOptions
from tickwright.session import job_dir
from tickwright.sinks import writers
from tickwright.sources import tables


class Feed:
    """The landed tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._blocks = None

    @property
    def raw(self) -> DataFrame:
        return tables.read_raw_messages(self.spark, self.folder)

    @property
    def quotes(self) -> DataFrame:
        return tables.read_quote_responses(self.spark, self.folder)

    @property
    def writes(self) -> DataFrame:
        return tables.read_store_writes(self.spark, self.folder)

    @property
    def listings(self) -> DataFrame:
        return tables.read_listings(self.spark, self.folder)

    @property
    def board(self) -> DataFrame:
        return tables.read_latest_board(self.spark, self.folder)

    @property
    def blocks(self):
        """Arrival blocks sized from the landed msg_ids (one pass over that column)."""
        if self._blocks is None:
            landed = tables.read_table(self.spark, self.folder, tables.RAW_MESSAGES)
            self._blocks = pipeline.blocks_for(landed.select("msg_id"))
        return self._blocks

    def decoded(self) -> DataFrame:
        return envelopes.with_admission(envelopes.decode(self.raw))

    def flat(self, float32: bool = False) -> DataFrame:
        return pipeline.flat_trades(self.raw, float32)

    def stored_flat(self) -> DataFrame:
        return pipeline.stored_trades(self.flat(), self.blocks)


# Frames


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame decoded leniently: type, typed trade array, corrupt flag."""
    dec = envelopes.decode(Feed(spark, folder).raw).dropDuplicates(["msg_id"])
    return dec.select("msg_id", "received_at", "type", "data", "corrupt")


def drop_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Frames without heartbeats (type exactly "ping"); null or missing types kept."""
    dec = envelopes.decode(Feed(spark, folder).raw)
    return (envelopes.drop_heartbeats(dec).select("msg_id", "received_at", "value")
            .dropDuplicates(["msg_id"]))


def admit_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Frames split into admitted and rejected, with the rejection reason."""
    return (Feed(spark, folder).decoded()
            .select("msg_id", "received_at", "value", "admitted", "reason")
            .dropDuplicates(["msg_id"]))


def admit_envelopes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The main producer's literal admission: also whole frames with bad trades."""
    dec = envelopes.decode(Feed(spark, folder).raw)
    reason = envelopes.strict_reason(dec)
    return (dec.select("msg_id", "received_at", "value", reason.alias("reason"))
            .withColumn("admitted", F.col("reason").isNull())
            .select("msg_id", "received_at", "value", "admitted", "reason")
            .dropDuplicates(["msg_id"]))


def envelope_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per admitted frame: first trade's symbol and time, highest price, element count."""
    return envelopes.envelope_summary(Feed(spark, folder).flat())


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily frame counts by outcome (admitted, ping, malformed, no_type) and their trades."""
    return reports.feed_quality_report(Feed(spark, folder).decoded())


def admitted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted frames once each: msg_id and the text exactly as received."""
    dec = Feed(spark, folder).decoded()
    return dec.where(F.col("admitted")).select("msg_id", "value").dropDuplicates(["msg_id"])


# Flat trades and dedup


def flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trade element of every admitted frame."""
    return extremes.distinct_arrivals(Feed(spark, folder).flat())


def append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each flat trade as an unkeyed JSON message of its five columns."""
    flat = extremes.distinct_arrivals(Feed(spark, folder).flat())
    value = F.to_json(F.struct("symbol", "price", "volume", "trade_type", "ts"),
                      {"ignoreNullFields": "false"})
    return flat.select("msg_id", "pos", value.alias("value"))


def write_append_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the messages of :func:`append_sink` to a topic folder, and return what it holds."""
    target = target or job_dir(spark, "messages")
    writers.write_topic(append_sink(spark, folder), target)
    return spark.read.parquet(target)


def write_enriched_trades(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the enriched table, and return what was written."""
    path = path or job_dir(spark, "enriched")
    enriched_trades(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Flat trades of watched symbols only."""
    feed = Feed(spark, folder)
    return extremes.distinct_arrivals(reports.watched(feed.flat(), feed.listings))


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-latest dedup: one trade per (symbol, price, volume), the latest in time."""
    return dedup.dedup_latest(Feed(spark, folder).flat())


def distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flat trades over all five columns."""
    return dedup.distinct_trades(Feed(spark, folder).flat())


def handle_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup winners with symbol, price and volume present; null type as UNKNOWN."""
    return pipeline.winners(Feed(spark, folder).flat()).select(
        "symbol", "price", "volume", "trade_type", "ts")


def dedup_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's first trade and every later trade with a strictly newer time."""
    feed = Feed(spark, folder)
    return dedup.dedup_changelog(feed.stored_flat(), feed.blocks)


def dedup_collapse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: flat trades, trades kept by dedup, and how many it folded away."""
    return reports.dedup_collapse_report(Feed(spark, folder).flat())


def out_of_order_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that arrived after a later-timed trade of their symbol."""
    feed = Feed(spark, folder)
    return reports.out_of_order_trades(feed.stored_flat(), feed.blocks)


def unlisted_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Feed symbols that no listing holds exactly, with their trade counts."""
    feed = Feed(spark, folder)
    return reports.unlisted_symbols(feed.flat(), feed.listings)


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct (symbol, price, volume) and the trade count, both exact."""
    return reports.distinct_trades_per_day(Feed(spark, folder).flat())


# Extremes


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """High, low and trade count per UTC day and symbol."""
    return extremes.daily_extremes(Feed(spark, folder).flat())


def daily_extremes_zoned(spark: SparkSession, folder: str,
                         zone: str = "America/New_York") -> DataFrame:
    """Daily high and low with days cut at midnight in ``zone``."""
    return extremes.daily_extremes(Feed(spark, folder).flat(), zone=zone)


def daily_extremes_ingest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily high and low bucketed by the day the frame was received."""
    flat = envelopes.flatten(envelopes.decode(Feed(spark, folder).raw), keep=("received_at",))
    return extremes.daily_extremes_by_receive_day(flat)


def daily_extremes_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's literal daily high and low from frame maxima."""
    return extremes.daily_extremes_literal(
        envelopes.envelope_summary(Feed(spark, folder).flat()))


def running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat trade with its symbol's high and low so far that day."""
    feed = Feed(spark, folder)
    return extremes.running_extremes(feed.stored_flat(), feed.blocks)


def running_extremes_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat trade with the producer's literal running high and low."""
    feed = Feed(spark, folder)
    flat = feed.stored_flat()
    return extremes.running_extremes_literal(flat, envelopes.envelope_summary(flat), feed.blocks)


# Quotes and the statistics store


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Previous close per day and symbol from good quote responses."""
    return quotes.previous_close(Feed(spark, folder).quotes)


def previous_close_stop_on_bad(spark: SparkSession, folder: str) -> DataFrame:
    """Previous closes as the literal loader stores them: a day stops at its first bad response."""
    return quotes.previous_close_stop_on_bad(Feed(spark, folder).quotes)


def quote_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Quote responses that fail validation, with the reason."""
    return quotes.quote_rejections(Feed(spark, folder).quotes)


def quote_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day and status: rejected responses, how many a retry recovered, and the wait."""
    return quotes.quote_retry_report(Feed(spark, folder).quotes)


def stat_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store keys split into day, symbol and field."""
    return store.stat_keys(Feed(spark, folder).writes)


def store_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every store key."""
    return store.store_compact(Feed(spark, folder).writes)


def store_snapshot(spark: SparkSession, folder: str,
                   as_of: datetime | str | None = None) -> DataFrame:
    """The typed statistics store as it stood at ``as_of`` (default: now)."""
    return store.store_snapshot(Feed(spark, folder).writes, as_of)


def stats_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store after merging this run's daily extremes and previous closes."""
    feed = Feed(spark, folder)
    return store.stats_upsert(store.store_snapshot(feed.writes),
                              extremes.daily_extremes(feed.flat()),
                              quotes.previous_close(feed.quotes))


def store_audit(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Stored highs, lows and closes that differ from those of the feed and the quotes."""
    feed = Feed(spark, folder)
    return store.store_audit(store.store_snapshot(feed.writes, as_of), extremes.daily_extremes(feed.flat()),
                             quotes.previous_close(feed.quotes))


def stats_to_kv(spark: SparkSession, folder: str) -> DataFrame:
    """The merged statistics in the key-value layout."""
    return store.stats_to_kv(stats_upsert(spark, folder))


def previous_close_load(spark: SparkSession, folder: str,
                        day: date | str | None = None) -> DataFrame:
    """The store's rows for run day ``day`` after loading that day's closes.

    Without a day, the latest day in the quote responses is loaded.
    """
    feed = Feed(spark, folder)
    if day is None:
        day = feed.quotes.agg(F.max("day")).first()[0]
    return store.load_previous_closes(store.store_snapshot(feed.writes),
                                      quotes.previous_close(feed.quotes), day)


def stat_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup winners with their stored high, low and previous close (0.0 when missing)."""
    feed = Feed(spark, folder)
    rows = pipeline.winners(feed.flat()).withColumn("day", pipeline.day_of("ts"))
    got = store.stat_lookup(rows, store.store_snapshot(feed.writes))
    return got.select("symbol", "price", "volume", "day", "high", "low", "previous_close")


def enrich_from_snapshot(spark: SparkSession, folder: str,
                         as_of: datetime | str | None = None) -> DataFrame:
    """Dedup winners enriched from the statistics store as of a time."""
    feed = Feed(spark, folder)
    rows = pipeline.winners(feed.flat()).withColumn("day", pipeline.day_of("ts"))
    got = store.stat_lookup(rows, store.store_snapshot(feed.writes, as_of))
    return enrich.finish(got)


# Enrichment


def enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct trade: running high and low, previous close, change from it."""
    feed = Feed(spark, folder)
    return pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks)


def enriched_trades_null_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship with missing statistics left null."""
    feed = Feed(spark, folder)
    return pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks, EnrichOptions(missing=None))


def enriched_trades_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship computed in 32-bit floats, time included."""
    feed = Feed(spark, folder)
    return pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks, EnrichOptions(float32=True))


def enriched_trades_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship with the producer's literal frame-maximum extremes."""
    feed = Feed(spark, folder)
    return pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks,
                                    EnrichOptions(extremes="literal"))


def watchlist_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship for watched symbols only, filtered before any shuffle."""
    feed = Feed(spark, folder)
    symbols = feed.listings.where(F.col("watched")).select("symbol")
    return pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks, symbols=symbols)


def missing_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trades without a previous close, per day and symbol."""
    feed = Feed(spark, folder)
    rows = pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks, EnrichOptions(missing=None))
    return reports.missing_previous_close(rows, feed.listings)


def daily_symbol_board(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and symbol: the last enriched trade by arrival and the trade count."""
    feed = Feed(spark, folder)
    return serving.daily_symbol_board(
        pipeline.enriched_with_arrival(feed.raw, feed.quotes, feed.blocks))


def daily_movers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the symbols that rose and fell most against their previous close."""
    return serving.daily_movers(daily_symbol_board(spark, folder), k)


def latest_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table: per symbol, the enriched row that arrived last."""
    feed = Feed(spark, folder)
    return serving.latest_per_symbol(
        pipeline.enriched_with_arrival(feed.raw, feed.quotes, feed.blocks))


def latest_per_symbol_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the enriched row with the latest trade time."""
    feed = Feed(spark, folder)
    return serving.latest_per_symbol_by_time(
        pipeline.enriched_with_arrival(feed.raw, feed.quotes, feed.blocks))


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after merging the latest rows into the existing board."""
    feed = Feed(spark, folder)
    latest = latest_per_symbol(spark, folder)
    return serving.upsert_keyed(feed.board, latest)


def publish_upsert(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Merge the latest rows into the keyed table kept at ``base`` and publish it.

    The table starts from the landed board. Each merge is written as a new
    complete snapshot that readers pick up only once it is committed, so no
    reader sees half a merge; merging the same input again gives the same
    table. Returns the published table.
    """
    base = base or job_dir(spark, "keyed")
    current = writers.read_latest_snapshot(spark, base)
    if current is None:
        current = Feed(spark, folder).board
    merged = serving.upsert_keyed(current, latest_per_symbol(spark, folder))
    versions = [int(d.split("=")[1]) for d in writers.list_dirs(spark, base) if d.startswith("v=")]
    path = writers.publish_snapshot(merged, base, max(versions, default=0) + 1)
    return spark.read.parquet(path)


def replay_from_offset(spark: SparkSession, folder: str, start: int | None = None) -> DataFrame:
    """The keyed table rebuilt from the raw topic read from msg_id ``start`` on.

    Without a start the whole topic is replayed.
    """
    feed = Feed(spark, folder)
    raw = feed.raw if start is None else feed.raw.where(F.col("msg_id") >= F.lit(start))
    blocks = pipeline.blocks_for(raw)
    return serving.latest_per_symbol(pipeline.enriched_with_arrival(raw, feed.quotes, blocks))


def enriched_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every emitted dedup update, null-filtered and enriched, with its arrival."""
    feed = Feed(spark, folder)
    return pipeline.enriched_changelog(feed.raw, feed.quotes, feed.blocks)


def restate_previous_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched updates that went out before their previous close was loaded or corrected."""
    feed = Feed(spark, folder)
    updates = pipeline.enriched_changelog(feed.raw, feed.quotes, feed.blocks, keep=("received_at",))
    return enrich.restated(updates, quotes.closes_known(feed.quotes))


def write_restated_closes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the corrections of :func:`restate_previous_closes`; a rerun replaces them."""
    path = path or job_dir(spark, "restated")
    restate_previous_closes(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_records(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed topic's records: JSON key and JSON value per enriched update."""
    return serving.upsert_records(enriched_changelog(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The chart's price history: every update with a time."""
    feed = Feed(spark, folder)
    return serving.price_history(pipeline.price_updates(feed.flat(), feed.blocks))


def write_price_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append this input's price history to the day-partitioned history at ``path``.

    Rows are stored under (day, run) partitions, the run named by the input's
    highest msg_id. Only updates that arrived after the last stored run are
    added: none by a rerun over the same input, the new ones once it has
    grown. Returns the whole stored history.
    """
    feed = Feed(spark, folder)
    run = feed.raw.agg(F.max("msg_id")).first()[0]
    path = path or job_dir(spark, "history")
    changes = pipeline.price_updates(feed.flat(), feed.blocks)
    if writers.list_dirs(spark, path):
        done = spark.read.parquet(path).agg(F.max("run")).first()[0]
        changes = changes.where(F.col("msg_id") > F.lit(done))
    history = serving.price_history(changes)
    writers.write_partitioned(history.withColumn("run", F.lit(run).cast("long")), path, ["day", "run"])
    return spark.read.parquet(path).select("__time", "day", "symbol", "price")


def price_series(spark: SparkSession, folder: str,
                 symbols: Sequence[str] = ("ORVN",)) -> DataFrame:
    """Price over time for chosen symbols, one column per symbol.

    Only their trades are deduplicated; the symbol is part of the dedup key.
    """
    feed = Feed(spark, folder)
    chosen = feed.flat().where(F.col("symbol").isin(list(symbols)))
    return serving.price_series(
        serving.price_history(pipeline.price_updates(chosen, feed.blocks)), symbols)


def symbol_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Last price and last volume per symbol as gauge rows."""
    kept = pipeline.winners(Feed(spark, folder).flat())
    last = F.max_by(F.struct("price", "volume"), F.struct("msg_id", "pos"))
    return serving.symbol_gauges(kept.groupBy("symbol").agg(last.alias("l")).select("symbol", "l.*"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and symbol: approximate median and 95th percentile of the history's prices."""
    return reports.approx_price_quantiles(price_history(spark, folder))



# Publishing and SQL access


def publish_raw(spark: SparkSession, folder: str, target: str | None = None, topic: str | None = None) -> DataFrame:
    """Write admitted frames whole, in msg_id order, to the raw topic folder.

    Returns what was written. Writing again replaces the same set. ``topic``
    (``kafka://host:port[,host:port]/topic``) also sends the frames there.
    """
    target = target or job_dir(spark, "publish_raw")
    if topic:
        servers, name = writers.kafka_address(topic)
        writers.write_topic(admitted_messages(spark, folder), name, servers, ordered_by="msg_id")
    writers.write_topic(admitted_messages(spark, folder), target, ordered_by="msg_id")
    return spark.read.parquet(target).select("msg_id", "value")


def register_stage_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the pipeline's stages as temporary views, read by name from SQL."""
    feed = Feed(spark, folder)
    flat = feed.flat()
    return fsql.register_views({
        "raw_messages": feed.raw,
        "decoded_frames": feed.decoded().drop("data"),
        "flat_trades": flat,
        "deduped_trades": dedup.dedup_latest(flat),
        "clean_trades": pipeline.winners(flat),
        "previous_closes": quotes.previous_close(feed.quotes),
        "daily_stats": store.store_snapshot(feed.writes),
        "enriched_trades": pipeline.enriched_trades(feed.raw, feed.quotes, feed.blocks),
    })


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Stages as named views; this query reads them back by name in SQL.

    Per symbol: flat trades, distinct trades after dedup and the last
    enriched change against the previous close.
    """
    register_stage_views(spark, folder)
    return spark.sql("""
        SELECT f.symbol, f.flat_trades, e.enriched_trades, e.max_change_percentage
        FROM (SELECT symbol, count(*) AS flat_trades FROM flat_trades
              WHERE symbol IS NOT NULL GROUP BY symbol) f
        LEFT JOIN (SELECT symbol, count(*) AS enriched_trades,
                          max(change_percentage) AS max_change_percentage
                   FROM enriched_trades GROUP BY symbol) e
        ON f.symbol = e.symbol
    """)


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The pipeline's functions called from SQL over the clean trades and closes."""
    fsql.register_sql_functions(spark)
    feed = Feed(spark, folder)
    fsql.register_views({
        "clean_trades": pipeline.winners(feed.flat()).withColumn("day", pipeline.day_of("ts")),
        "previous_closes": quotes.previous_close(feed.quotes),
    })
    return spark.sql("""
        SELECT t.symbol, t.price, t.day, c.previous_close,
               price_change(t.price, c.previous_close) AS price_change,
               change_percentage(t.price, c.previous_close) AS change_percentage,
               stat_key(t.day, t.symbol, 'pc') AS key,
               stat_key_symbol(stat_key(t.day, t.symbol, 'pc')) AS key_symbol
        FROM clean_trades t
        JOIN previous_closes c ON c.day = t.day AND c.symbol = t.symbol
    """)


# Market-data and feed-health reports


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC bars, volume and VWAP per symbol over distinct trades."""
    return reports.daily_bars(Feed(spark, folder).flat())


def minute_bars(spark: SparkSession, folder: str, interval_ms: int = 60_000) -> DataFrame:
    """One-minute OHLC bars, volume and VWAP per symbol over distinct trades."""
    return reports.interval_bars(Feed(spark, folder).flat(), interval_ms)


def volume_at_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, symbol and traded price: volume, trades and share of the day's volume."""
    return reports.volume_at_price(Feed(spark, folder).flat())


def feed_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive day: frames with timed trades and how many arrived late."""
    flat = envelopes.flatten(envelopes.decode(Feed(spark, folder).raw), keep=("received_at",))
    return reports.feed_lag_report(flat)
