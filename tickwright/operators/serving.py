"""Serving tables built from enriched trades.

The keyed table holds one row per symbol (what the upsert topic stands for);
the price history feeds the price chart; gauges expose the last price and
volume per symbol; the daily board is the dashboard's closing view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.columns import epoch_ms_to_timestamp, utc_day_of_epoch_ms
from tickwright.schemas import ENRICHED_COLUMNS


def _arrival():
    return F.struct(F.col("msg_id"), F.col("pos"))


def latest_per_symbol(enriched: DataFrame) -> DataFrame:
    """Per symbol, the enriched row whose trade arrived last (msg_id, pos).

    An aggregate: each task keeps its own latest row per symbol before the
    shuffle, so a hot symbol costs one row per task.
    """
    row = F.struct(F.col("msg_id").alias("_msg_id"), F.col("pos").alias("_pos"),
                   *[F.col(c) for c in ENRICHED_COLUMNS])
    return (enriched.groupBy("symbol").agg(F.max(row).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in ENRICHED_COLUMNS]))


def latest_per_symbol_by_time(enriched: DataFrame) -> DataFrame:
    """Per symbol, the row with the latest trade time; ties to the later arrival."""
    row = F.struct(*[F.col(c) for c in ENRICHED_COLUMNS])
    order = F.struct(F.col("ts").isNotNull(), F.coalesce(F.col("ts"), F.lit(0).cast("long")),
                     F.col("msg_id"), F.col("pos"))
    return (enriched.groupBy("symbol").agg(F.max_by(row, order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in ENRICHED_COLUMNS]))


def upsert_keyed(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the latest rows into the keyed table by symbol.

    A symbol with an update takes the new row whole; others keep theirs; no
    symbol is deleted. Merging twice gives the same table.
    """
    new = updates.select(*ENRICHED_COLUMNS).withColumn("_new", F.lit(True))
    old = current.select(*ENRICHED_COLUMNS).join(new.select("symbol"), on="symbol", how="left_anti")
    return new.drop("_new").unionByName(old)


def upsert_records(changelog: DataFrame) -> DataFrame:
    """Topic records: JSON key {symbol}, JSON value of the ten columns, nulls kept."""
    opts = {"ignoreNullFields": "false"}
    return changelog.select(
        "msg_id", "pos",
        F.to_json(F.struct("symbol"), opts).alias("record_key"),
        F.to_json(F.struct(*ENRICHED_COLUMNS), opts).alias("record_value"))


def symbol_gauges(latest: DataFrame) -> DataFrame:
    """Two gauge rows per symbol: its last price and its last volume."""
    return latest.select(
        "symbol",
        F.explode(F.array(
            F.struct(F.lit("symbol_price").alias("metric"), F.col("price").alias("value")),
            F.struct(F.lit("symbol_volume").alias("metric"), F.col("volume").alias("value")),
        )).alias("g")).select("g.metric", "symbol", "g.value")


def price_history(changelog: DataFrame) -> DataFrame:
    """The chart's history: every enriched update with a time, as event time."""
    return (changelog.where(F.col("ts").isNotNull())
            .select(epoch_ms_to_timestamp("ts").alias("__time"),
                    utc_day_of_epoch_ms("ts").alias("day"), "symbol", "price"))


def price_series(history: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Price over time for chosen symbols, one price column named after each.

    One scan of the history: the filter keeps only the chosen symbols and each
    symbol's column holds the price on its own rows.
    """
    chosen = list(dict.fromkeys(symbols))
    return (history.where(F.col("symbol").isin(chosen))
            .select("__time", *[F.when(F.col("symbol") == F.lit(s), F.col("price")).alias(s)
                                for s in chosen]))


def daily_symbol_board(enriched: DataFrame) -> DataFrame:
    """Per (day, symbol): the last enriched trade by arrival and the trade count."""
    cols = ["price", "high", "low", "previous_close", "price_change", "change_percentage"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), _arrival())
    return (enriched.where(F.col("ts").isNotNull())
            .groupBy(utc_day_of_epoch_ms("ts").alias("day"), "symbol")
            .agg(last.alias("_l"), F.count("*").alias("trades"))
            .select("day", "symbol", *[F.col(f"_l.{c}").alias(c) for c in cols], "trades"))


def daily_movers(board: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` symbols of the board that rose most ('up') and fell most ('down')."""
    change = F.col("change_percentage")
    sides = board.where(change != 0).withColumn("side", F.when(change > 0, "up").otherwise("down"))
    order = Window.partitionBy("day", "side").orderBy(F.abs(change).desc(), "symbol")
    return (sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "side", "rank", "symbol", "price", "previous_close", "change_percentage"))
