"""Keep-latest deduplication of flat trades, its update log and null handling.

Trades are keyed by (symbol, price, volume) over all time; a null equals a
null. The kept trade has the greatest time, a null time losing to any time,
and the earliest arrival (msg_id, pos) among equal times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.scan import ArrivalBlocks, Running, running_of_many_keys

DEDUP_KEYS = ["symbol", "price", "volume"]
FLAT_COLUMNS = ["msg_id", "pos", "symbol", "price", "volume", "trade_type", "ts"]
# Stands for "no time" and sorts below every time.
NO_TIME = -(2**63)


def _winner_order(ts: str = "ts") -> list[Column]:
    """Greater is better: a time beats no time, later beats earlier, then first arrival."""
    return [
        F.col(ts).isNotNull().alias("_has_ts"),
        F.coalesce(F.col(ts), F.lit(0)).alias("_ts"),
        (-F.col("msg_id")).alias("_first_msg"),
        (-F.col("pos")).alias("_first_pos"),
    ]


def keep_latest(trades: DataFrame, keys: list[str] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """One row per key: the winning trade's columns.

    The winner is the maximum of (order, payload) structs; the order fields
    are unique per arrival, so the payload only rides along. It holds no column
    that the keys or the order give, since it is sorted and shuffled. It is an
    aggregate, so each task folds its own rows first and a hot key is reduced
    before the shuffle.
    """
    keys = keys or DEDUP_KEYS
    columns = columns or FLAT_COLUMNS
    known = {c: F.col(c) for c in keys} | {
        "ts": F.when(F.col("_w._has_ts"), F.col("_w._ts")).cast(trades.schema["ts"].dataType),
        "msg_id": -F.col("_w._first_msg"), "pos": -F.col("_w._first_pos")}
    ranked = F.struct(*_winner_order(), *[F.col(c).alias(c) for c in columns if c not in known])
    won = trades.groupBy(*keys).agg(F.max(ranked).alias("_w"))
    return won.select(*[known.get(c, F.col(f"_w.{c}")).alias(c) for c in columns])


def dedup_latest(flat: DataFrame) -> DataFrame:
    """Keep-latest dedup over all flat trades, nulls included."""
    return keep_latest(flat).select(
        "symbol", "price", "volume", "trade_type", "ts", "msg_id", "pos")


def distinct_trades(flat: DataFrame) -> DataFrame:
    """Distinct flat trades: trades that differ only in time stay separate."""
    return flat.select("symbol", "price", "volume", "trade_type", "ts").distinct()


def handle_nulls(deduped: DataFrame) -> DataFrame:
    """Drop trades missing symbol, price or volume; a null type becomes UNKNOWN.

    A missing time is kept. The filter tests only dedup keys, so applying it
    before or after dedup gives the same rows.
    """
    return (deduped
            .where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                   & F.col("volume").isNotNull())
            .withColumn("trade_type", F.coalesce(F.col("trade_type"), F.lit("UNKNOWN"))))


def dedup_changelog(flat: DataFrame, blocks: ArrivalBlocks,
                    columns: list[str] | None = None, source: DataFrame | None = None) -> DataFrame:
    """The updates keep-latest dedup emits over time, in arrival order.

    A trade is emitted when it is its key's first arrival, or when its time is
    newer than every time of earlier arrivals of its key (no time counts
    lowest). The last emitted trade of each key is the dedup winner.
    ``source`` may give the same trades without costly columns.
    """
    def ranked(trades: DataFrame) -> DataFrame:
        return trades.withColumn("_time", F.coalesce("ts", F.lit(NO_TIME).cast(trades.schema["ts"].dataType)))

    running = running_of_many_keys(
        ranked(flat), DEDUP_KEYS, ["msg_id", "pos"], blocks, [Running("_newest", "max", "_time")],
        include_current=False, distinct_on=["msg_id", "pos"], source=None if source is None else ranked(source))
    emitted = F.col("_newest").isNull() | (F.col("_time") > F.col("_newest"))
    return running.where(emitted).select(*(columns or FLAT_COLUMNS))
