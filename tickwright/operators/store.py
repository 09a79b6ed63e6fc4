"""The daily statistics store: a key-value log turned into a typed table.

The store holds text values under keys ``yyyyMMdd-SYMBOL-field`` with field
``high``, ``low`` or ``pc``; the last write of a key counts. Here it is read as
a typed table (day, symbol, high, low, previous_close), merged with new
statistics and written back, or exported in the key-value layout.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import number_text, parse_stat_key, stat_key


def stat_keys(writes: DataFrame) -> DataFrame:
    """Every write with its key split into day, symbol and field, and validity."""
    parts = parse_stat_key("key")
    return writes.select("write_seq", *[parts[c].alias(c) for c in ("day", "symbol", "field", "valid")])


def store_compact(writes: DataFrame) -> DataFrame:
    """The current value of every key (last write wins), junk values kept as text."""
    latest = F.struct("write_seq", "written_at", "value")
    return (writes.groupBy("key").agg(F.max_by(latest, F.col("write_seq")).alias("_w"))
            .select("key", "_w.value", "_w.write_seq", "_w.written_at"))


def epoch_micros(at: datetime | str) -> int:
    """Microseconds since the epoch; a time without a zone is taken as UTC."""
    when = datetime.fromisoformat(at) if isinstance(at, str) else at
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    delta = when - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def store_snapshot(writes: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """The store as it stood at ``as_of`` (default: after all writes), typed.

    ``as_of`` without a zone is UTC, whatever the session's zone. Invalid
    keys are ignored. Per (day, symbol, field) the latest write holds;
    a value that is not a decimal number reads as null. One row per (day,
    symbol) with any valid write.
    """
    parts = parse_stat_key("key")
    rows = writes
    if as_of is not None:
        rows = rows.where(F.unix_micros("written_at") <= F.lit(epoch_micros(as_of)))
    typed = (rows.select("write_seq", parts["day"].alias("day"), parts["symbol"].alias("symbol"),
                         parts["field"].alias("field"), number_text("value").alias("number"))
             .where(F.col("day").isNotNull()))

    def latest(field: str):
        return F.max_by(F.col("number"), F.when(F.col("field") == field, F.col("write_seq")))

    return typed.groupBy("day", "symbol").agg(
        latest("high").alias("high"), latest("low").alias("low"),
        latest("pc").alias("previous_close"))


def stats_upsert(stored: DataFrame, extremes: DataFrame, closes: DataFrame) -> DataFrame:
    """Merge new daily highs, lows and previous closes into the stored table.

    As compare-and-set writes would: the high is the larger of stored and
    new, the low the smaller (a missing side is skipped), the previous close
    is the new one when there is one. Other rows are unchanged.
    """
    new = (extremes.select("day", "symbol", F.col("high").alias("_nh"), F.col("low").alias("_nl"))
           .join(closes.select("day", "symbol", F.col("previous_close").alias("_npc")),
                 on=["day", "symbol"], how="full_outer"))
    merged = stored.join(new, on=["day", "symbol"], how="full_outer")
    return merged.select(
        "day", "symbol",
        F.greatest("high", "_nh").alias("high"),
        F.least("low", "_nl").alias("low"),
        F.coalesce("_npc", "previous_close").alias("previous_close"))


def stats_to_kv(stats: DataFrame) -> DataFrame:
    """One key-value row per non-null statistic, in the store's key layout."""
    fields = F.array(
        F.struct(F.lit("high").alias("field"), F.col("high").alias("number")),
        F.struct(F.lit("low").alias("field"), F.col("low").alias("number")),
        F.struct(F.lit("pc").alias("field"), F.col("previous_close").alias("number")))
    exploded = stats.select("day", "symbol", F.explode(fields).alias("f"))
    return (exploded.where(F.col("f.number").isNotNull())
            .select(stat_key("day", "symbol", F.col("f.field")).alias("key"),
                    F.col("f.number").cast("string").alias("value")))


def stat_lookup(trades: DataFrame, stats: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Attach each trade's stored high, low and previous close for its day and symbol.

    ``trades`` must carry ``day`` (null when unknown). A missing row, a null
    field or an unknown day read as ``missing`` (0.0 by default; None keeps
    nulls).
    """
    got = trades.join(stats.select("day", "symbol", F.col("high").alias("_sh"),
                                   F.col("low").alias("_sl"),
                                   F.col("previous_close").alias("_spc")),
                      on=["day", "symbol"], how="left")

    def read(c: str):
        return F.coalesce(F.col(c), F.lit(missing)) if missing is not None else F.col(c)

    return (got.withColumn("high", read("_sh")).withColumn("low", read("_sl"))
            .withColumn("previous_close", read("_spc")).drop("_sh", "_sl", "_spc"))


def load_previous_closes(stored: DataFrame, closes: DataFrame, day) -> DataFrame:
    """The store's rows for one run day after writing that day's good closes.

    ``stored`` is the typed store, ``closes`` the day's good previous closes.
    Symbols with a stored row for the day or a good close are kept; the new
    close replaces the stored one.
    """
    day_lit = F.lit(day).cast("date")
    old = stored.where(F.col("day") == day_lit)
    new = closes.where(F.col("day") == day_lit).select(
        "day", "symbol", F.col("previous_close").alias("_npc"))
    merged = old.join(new, on=["day", "symbol"], how="full_outer")
    return merged.select("day", "symbol", "high", "low",
                         F.coalesce("_npc", "previous_close").alias("previous_close"))


def store_audit(stored: DataFrame, extremes: DataFrame, closes: DataFrame) -> DataFrame:
    """Statistics whose stored and recomputed numbers differ, or that only one side has."""
    computed = (extremes.select("day", "symbol", F.col("high").alias("_high"), F.col("low").alias("_low"))
                .join(closes.select("day", "symbol", F.col("previous_close").alias("_pc")),
                      on=["day", "symbol"], how="full_outer"))
    both = stored.join(computed, on=["day", "symbol"], how="full_outer")
    pairs = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(old).alias("stored"), F.col(new).alias("computed"))
        for field, old, new in (("high", "high", "_high"), ("low", "low", "_low"), ("pc", "previous_close", "_pc"))])
    return (both.select("day", "symbol", F.explode(pairs).alias("p")).select("day", "symbol", "p.*")
            .where(~F.col("stored").eqNullSafe(F.col("computed"))))
