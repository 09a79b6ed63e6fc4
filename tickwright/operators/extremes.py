"""Daily highs and lows per symbol: final per day, and running per trade.

A day is the UTC calendar date of the trade time unless a zone or the
receive day is chosen. Each trade counts for its own symbol by default; the
literal variants reproduce the feed producer, which credits a frame's highest
price to the symbol of the frame's first trade, as both its high and low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import (
    utc_day_of_epoch_ms, utc_day_of_timestamp, zoned_day_of_epoch_ms,
)
from tickwright.operators.scan import ArrivalBlocks, Running, running_by_arrival


def distinct_arrivals(flat: DataFrame) -> DataFrame:
    """Flat trades once per arrival (msg_id, pos): landed copies removed."""
    return flat.dropDuplicates(["msg_id", "pos"])


def daily_extremes(flat: DataFrame, zone: str | None = None) -> DataFrame:
    """High, low and trade count per (day, symbol) over priced, timed trades.

    A null volume does not exclude a trade. ``zone`` cuts days at midnight in
    an IANA zone instead of UTC.
    """
    day = utc_day_of_epoch_ms("ts") if zone in (None, "UTC") else zoned_day_of_epoch_ms("ts", zone)
    priced = (flat.select("msg_id", "pos", "symbol", "price", "ts")
              .where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                     & F.col("ts").isNotNull()))
    return (distinct_arrivals(priced)
            .groupBy(day.alias("day"), "symbol")
            .agg(F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count("*").alias("trades")))


def daily_extremes_by_receive_day(flat_with_received: DataFrame) -> DataFrame:
    """High and low per symbol, bucketed by the UTC day the frame was received.

    Late trades count for the day they arrived; a null time no longer
    excludes a trade.
    """
    priced = (flat_with_received
              .select("msg_id", "pos", "symbol", "price", "received_at")
              .where(F.col("symbol").isNotNull() & F.col("price").isNotNull()))
    return (distinct_arrivals(priced)
            .groupBy(utc_day_of_timestamp("received_at").alias("day"), "symbol")
            .agg(F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count("*").alias("trades")))


def frame_credits(summary: DataFrame) -> DataFrame:
    """The producer's credit per frame: its highest price, to its first symbol."""
    return (summary
            .where(F.col("first_symbol").isNotNull() & F.col("first_ts").isNotNull()
                   & F.col("max_price").isNotNull())
            .select("msg_id", F.col("first_symbol").alias("symbol"),
                    utc_day_of_epoch_ms("first_ts").alias("day"),
                    F.col("max_price").alias("credit")))


def daily_extremes_literal(summary: DataFrame) -> DataFrame:
    """The producer's literal daily high and low from frame credits.

    ``summary`` has one row per frame, so every credit counts once.
    """
    credits = frame_credits(summary)
    return (credits.groupBy("day", "symbol")
            .agg(F.max("credit").alias("high"), F.min("credit").alias("low"),
                 F.count("*").alias("frames")))


def _running_from_events(events: DataFrame, probes: DataFrame, blocks: ArrivalBlocks,
                         distinct_on: list[str] | None = None) -> DataFrame:
    """Running high/low at each probe from price events of the same (symbol, day).

    ``events`` carry (symbol, day, msg_id, hi, lo); ``probes`` carry (symbol,
    day, msg_id) and any other columns. An event counts for a probe when its
    msg_id is at most the probe's, so a whole frame sees itself.
    """
    probe_cols = [c for c in probes.columns if c not in ("symbol", "day", "msg_id")]
    ev = events.select("symbol", "day", "msg_id", "hi", "lo",
                       *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols],
                       F.lit(False).alias("_probe"))
    pr = probes.select("symbol", "day", "msg_id",
                       F.lit(None).cast("double").alias("hi"), F.lit(None).cast("double").alias("lo"),
                       *probe_cols, F.lit(True).alias("_probe"))
    running = running_by_arrival(
        ev.unionByName(pr), ["symbol", "day"], ["msg_id"], blocks,
        [Running("high", "max", "hi"), Running("low", "min", "lo")],
        include_current=True, ties_included=True, distinct_on=distinct_on)
    return running.where(F.col("_probe")).drop("_probe", "hi", "lo")


def frame_price_events(flat: DataFrame) -> DataFrame:
    """Per (symbol, day, frame): highest and lowest price of its priced trades.

    Partial aggregation folds each frame before any shuffle; landed copies
    change nothing.
    """
    return (flat.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                       & F.col("ts").isNotNull())
            .groupBy("symbol", utc_day_of_epoch_ms("ts").alias("day"), "msg_id")
            .agg(F.max("price").alias("hi"), F.min("price").alias("lo")))


def _null_unless_known(rows: DataFrame) -> DataFrame:
    known = F.col("symbol").isNotNull() & F.col("day").isNotNull()
    return (rows.withColumn("high", F.when(known, F.col("high")))
            .withColumn("low", F.when(known, F.col("low"))))


def running_extremes_for(probes: DataFrame, flat: DataFrame, blocks: ArrivalBlocks) -> DataFrame:
    """Attach running high/low to chosen trades (probes: symbol, ts, msg_id, ...).

    Adds ``day`` (UTC day of ts). Probes with a null symbol or time get null
    values.
    """
    timed = probes.withColumn("day", utc_day_of_epoch_ms("ts"))
    return _null_unless_known(_running_from_events(frame_price_events(flat), timed, blocks))


def with_running_extremes(flat: DataFrame, blocks: ArrivalBlocks,
                          distinct_on: list[str] | None = None) -> DataFrame:
    """Flat trades with ``day`` and their symbol's running high and low that day.

    Counts all trades of its own frame and of earlier frames, including
    trades later dropped for a null volume. Trades with a null symbol or time
    get null values. Landed copies change no value; ``distinct_on`` removes
    them in the same shuffle.
    """
    timed = flat.withColumn("day", utc_day_of_epoch_ms("ts"))
    running = running_by_arrival(
        timed, ["symbol", "day"], ["msg_id"], blocks,
        [Running("high", "max", "price"), Running("low", "min", "price")],
        include_current=True, ties_included=True, distinct_on=distinct_on)
    return _null_unless_known(running)


def running_extremes(flat: DataFrame, blocks: ArrivalBlocks) -> DataFrame:
    """Every flat trade, once, with its symbol's high and low so far that UTC day."""
    trades = flat.select("msg_id", "pos", "symbol", "price", "ts")
    return (with_running_extremes(trades, blocks, distinct_on=["msg_id", "pos"])
            .select("msg_id", "pos", "symbol", "day", "high", "low"))


def running_extremes_literal_for(probes: DataFrame, summary: DataFrame,
                                 blocks: ArrivalBlocks) -> DataFrame:
    """Attach the producer's literal running high/low to chosen trades."""
    credits = frame_credits(summary).select(
        "symbol", "day", "msg_id", F.col("credit").alias("hi"), F.col("credit").alias("lo"))
    timed = probes.withColumn("day", utc_day_of_epoch_ms("ts"))
    return _null_unless_known(_running_from_events(credits, timed, blocks))


def running_extremes_literal(flat: DataFrame, summary: DataFrame,
                             blocks: ArrivalBlocks) -> DataFrame:
    """Every flat trade with the producer's literal running high and low."""
    trades = distinct_arrivals(flat.select("msg_id", "pos", "symbol", "ts"))
    got = running_extremes_literal_for(trades, summary, blocks)
    return got.select("msg_id", "pos", "symbol", "day", "high", "low")
