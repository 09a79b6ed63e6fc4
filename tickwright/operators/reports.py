"""Monitoring and data-quality reports over the feed and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import (
    epoch_ms_to_timestamp, utc_day_of_epoch_ms, utc_day_of_timestamp,
)
from tickwright.operators.scan import ArrivalBlocks, Running, running_by_arrival


def feed_quality_report(admission: DataFrame) -> DataFrame:
    """Daily counts of received frames by outcome, and the trades they carried.

    ``admission`` has one row per frame (msg_id, received_at, reason, data).
    Outcome is the rejection reason or 'admitted'; trades counts array
    elements, null elements included, 0 when data is not an array.
    """
    per_frame = admission.select(
        "msg_id", utc_day_of_timestamp("received_at").alias("day"),
        F.coalesce(F.col("reason"), F.lit("admitted")).alias("outcome"),
        F.coalesce(F.size("data"), F.lit(0)).alias("n"))
    return (per_frame.dropDuplicates(["msg_id"])
            .groupBy("day", "outcome")
            .agg(F.count("*").alias("messages"), F.sum("n").cast("long").alias("trades")))


def watched(flat: DataFrame, listings: DataFrame) -> DataFrame:
    """Trades whose symbol is exactly a watched listing (case and spaces matter)."""
    symbols = listings.where(F.col("watched")).select("symbol")
    return flat.join(symbols, on="symbol", how="left_semi").select(*flat.columns)


def unlisted_symbols(flat: DataFrame, listings: DataFrame) -> DataFrame:
    """Symbols in the feed that no listing holds exactly, with trade counts."""
    counts = (flat.where(F.col("symbol").isNotNull())
              .dropDuplicates(["msg_id", "pos"])
              .groupBy("symbol")
              .agg(F.count("*").alias("trades"), F.min("msg_id").alias("first_msg_id")))
    return counts.join(listings.select("symbol"), on="symbol", how="left_anti")


def dedup_collapse_report(flat: DataFrame) -> DataFrame:
    """Per symbol (null its own row): flat trades, kept by dedup, folded away.

    Dedup keeps one trade per (symbol, price, volume), so the kept count is
    the number of such keys; one pass over the trades gives both counts.
    """
    per_key = (flat.dropDuplicates(["msg_id", "pos"])
               .groupBy("symbol", "price", "volume").agg(F.count("*").alias("n")))
    return (per_key.groupBy("symbol")
            .agg(F.sum("n").alias("flat_trades"), F.count("*").alias("kept"))
            .select("symbol", "flat_trades", "kept",
                    (F.col("flat_trades") - F.col("kept")).alias("folded")))


def out_of_order_trades(flat: DataFrame, blocks: ArrivalBlocks) -> DataFrame:
    """Trades that arrived after a later-timed trade of the same symbol.

    lead_ts is the greatest time among earlier arrivals of the symbol;
    behind_ms how far this trade's time lies behind it.
    """
    timed = flat.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()).select(
        "msg_id", "pos", "symbol", "ts")
    running = running_by_arrival(
        timed, ["symbol"], ["msg_id", "pos"], blocks,
        [Running("lead_ts", "max", "ts")], include_current=False,
        distinct_on=["msg_id", "pos"])
    return (running.where(F.col("ts") < F.col("lead_ts"))
            .select("msg_id", "pos", "symbol", "ts", "lead_ts",
                    (F.col("lead_ts") - F.col("ts")).alias("behind_ms")))


def missing_previous_close(enriched_nulls: DataFrame, listings: DataFrame) -> DataFrame:
    """Enriched trades without a previous close, per (day, symbol), and whether listed."""
    gaps = (enriched_nulls.where(F.col("previous_close").isNull())
            .groupBy(utc_day_of_epoch_ms("ts").alias("day"), "symbol")
            .agg(F.count("*").alias("trades")))
    listed = listings.select("symbol", F.lit(True).alias("_listed"))
    return (gaps.join(listed, on="symbol", how="left")
            .select("day", "symbol", "trades",
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("listed")))


def distinct_trades_per_day(flat: DataFrame) -> DataFrame:
    """Per UTC day, how many distinct (symbol, price, volume) traded, and in how many trades.

    Landed copies must be taken out for the second number, which moves every
    trade anyway, so the first is counted exactly too rather than estimated.
    """
    rows = (flat.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                       & F.col("volume").isNotNull() & F.col("ts").isNotNull())
            .select("msg_id", "pos", "symbol", "price", "volume",
                    utc_day_of_epoch_ms("ts").alias("day")))
    return (rows.dropDuplicates(["msg_id", "pos"])
            .groupBy("day", "symbol", "price", "volume").agg(F.count("*").alias("times"))
            .groupBy("day").agg(F.count("*").alias("distinct_trades"), F.sum("times").alias("trades")))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (day, symbol): exact row count, approximate median and 95th percentile.

    The quantile sketch merges across tasks, so a hot symbol is summarised
    in parts; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (history.groupBy("day", "symbol")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("day", "symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def _distinct_timed_trades(flat: DataFrame) -> DataFrame:
    """Distinct complete trades (symbol, price, volume, time) with their first arrival."""
    return (flat.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                       & F.col("volume").isNotNull() & F.col("ts").isNotNull())
            .groupBy("symbol", "price", "volume", "ts")
            .agg(F.min(F.struct("msg_id", "pos")).alias("_first")))


def _bar_aggregates() -> list:
    first = F.struct(F.col("ts"), F.col("_first.msg_id"), F.col("_first.pos"), F.col("price"))
    last = F.struct(F.col("ts"), (-F.col("_first.msg_id")).alias("m"),
                    (-F.col("_first.pos")).alias("p"), F.col("price"))
    return [F.min(first)["price"].alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max(last)["price"].alias("close"),
            F.sum("volume").alias("volume"),
            F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
            F.count("*").alias("trades")]


def daily_bars(flat: DataFrame) -> DataFrame:
    """Daily open/high/low/close bars per symbol with volume and VWAP.

    Built on distinct trades (symbol, price, volume, time), so a trade
    repeated inside a frame or in a later frame counts once. Open and close
    are the prices of the earliest and latest trade by time, ties broken by
    arrival. Aggregates only: a hot symbol is folded in every task first.
    """
    return (_distinct_timed_trades(flat)
            .groupBy(utc_day_of_epoch_ms("ts").alias("day"), "symbol")
            .agg(*_bar_aggregates()))


def interval_bars(flat: DataFrame, interval_ms: int = 60_000) -> DataFrame:
    """Open/high/low/close bars per symbol over fixed intervals of trade time.

    ``bar_start`` is the interval's start (epoch intervals of ``interval_ms``,
    aligned to the epoch in UTC); otherwise as ``daily_bars``.
    """
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(interval_ms))
    return (_distinct_timed_trades(flat)
            .groupBy(epoch_ms_to_timestamp(start).alias("bar_start"), "symbol")
            .agg(*_bar_aggregates()))


def volume_at_price(flat: DataFrame) -> DataFrame:
    """Per UTC day, symbol and traded price: volume, trades and share of the day.

    The volume profile of each symbol's day over distinct trades; the share
    is the price level's part of the symbol's volume that day (null when the
    day's volume is 0). Two aggregates and a join on (day, symbol) of the
    small per-day totals.
    """
    levels = (_distinct_timed_trades(flat)
              .groupBy(utc_day_of_epoch_ms("ts").alias("day"), "symbol", "price")
              .agg(F.sum("volume").alias("volume"), F.count("*").alias("trades")))
    totals = levels.groupBy("day", "symbol").agg(F.sum("volume").alias("_day_volume"))
    return (levels.join(totals, on=["day", "symbol"])
            .select("day", "symbol", "price", "volume", "trades",
                    F.try_divide(F.col("volume"), F.col("_day_volume")).alias("share")))


# Receive delays that the lag report counts beyond, in milliseconds.
LAG_MINUTE_MS = 60_000
LAG_HOUR_MS = 3_600_000
LAG_DAY_MS = 86_400_000


def feed_lag_report(flat_with_received: DataFrame) -> DataFrame:
    """Per receive day: frames with timed trades and how late they arrived.

    A frame's lag is its receive time minus the newest trade time it holds;
    counts of frames later than a minute, an hour and a day, and the largest
    lag, show late deliveries that shift daily statistics.
    """
    per_frame = (flat_with_received.where(F.col("ts").isNotNull())
                 .groupBy("msg_id")
                 .agg(F.max("ts").alias("newest"), F.max("received_at").alias("received_at")))
    lag = F.unix_millis(F.col("received_at")) - F.col("newest")
    return (per_frame.select(utc_day_of_timestamp("received_at").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count("*").alias("frames"),
                 F.count_if(F.col("lag") > LAG_MINUTE_MS).alias("late_minute"),
                 F.count_if(F.col("lag") > LAG_HOUR_MS).alias("late_hour"),
                 F.count_if(F.col("lag") > LAG_DAY_MS).alias("late_day"),
                 F.max("lag").alias("max_lag_ms")))
