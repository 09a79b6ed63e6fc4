"""Enrichment of trades with daily statistics and the change from the close.

The enriched row has ten columns: symbol, price, volume, high, low,
previous_close, price_change, change_percentage, trade_type, ts. ``high`` and
``low`` are the trade's running daily extremes, ``previous_close`` the day's
close from the daily load; a missing statistic reads as 0.0 by default, as the
original lookups did, or stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import change, change_percent, utc_day_of_epoch_ms


def attach_previous_close(rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Left-join each row's (UTC day of ts, symbol) close; rows must carry ``day``.

    The closes table has one row per (day, symbol) and grows only with days
    and symbols, so adaptive execution turns this into a broadcast join once
    its real size is known to be small, and keeps a shuffle join otherwise.
    """
    return rows.join(closes.select("day", "symbol", "previous_close"),
                     on=["day", "symbol"], how="left")


def finish(rows: DataFrame, missing: float | None = 0.0, extra: list[str] | None = None) -> DataFrame:
    """Fill missing statistics, compute the change columns and project.

    ``rows`` carry symbol, price, volume, high, low, previous_close,
    trade_type and ts. With ``missing=None`` absent statistics stay null and
    so does the change against them.
    """
    def fill(c: str):
        return F.coalesce(F.col(c), F.lit(missing)) if missing is not None else F.col(c)

    filled = rows.select(
        *(extra or []), "symbol", "price", "volume",
        fill("high").alias("high"), fill("low").alias("low"),
        fill("previous_close").alias("previous_close"),
        F.coalesce(F.col("trade_type"), F.lit("UNKNOWN")).alias("trade_type"), "ts")
    return filled.select(
        *(extra or []), "symbol", "price", "volume", "high", "low", "previous_close",
        change("price", "previous_close").alias("price_change"),
        change_percent("price", "previous_close").alias("change_percentage"),
        "trade_type", "ts")


def restated(updates: DataFrame, known: DataFrame) -> DataFrame:
    """Enriched updates that went out with another previous close than they have now.

    ``updates`` carry ``received_at``; ``known`` has each (day, symbol)'s good
    closes with their request times. What went out is the latest close
    requested by then, 0.0 without one.
    """
    timed = updates.where(F.col("ts").isNotNull()).withColumn("day", utc_day_of_epoch_ms("ts"))
    by_then = F.filter("known", lambda c: c["requested_at"] <= F.col("received_at"))
    return (timed.join(known, on=["day", "symbol"], how="left")
            .withColumn("published_close", F.coalesce(F.array_max(by_then)["pc"], F.lit(0.0)))
            .where(F.col("published_close") != F.col("previous_close"))
            .select("msg_id", "pos", "symbol", "ts", "published_close", "previous_close",
                    "price_change", "change_percentage"))
