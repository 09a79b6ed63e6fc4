"""The trade pipeline: frames -> flat trades -> dedup -> nulls -> enrichment.

``enriched_trades`` is the flagship. Its plan, for the default options:

* decode and admit frames, unnest trades (no shuffle, one JSON parse);
* keep-latest dedup as an aggregate over (symbol, price, volume), after
  dropping trades without symbol, price or volume (the filter only tests
  dedup keys, so it commutes with the dedup);
* running daily extremes: per (symbol, day, frame) price events folded map
  side, then one arrival-ordered pass over events and winning trades together,
  balanced by arrival blocks so a hot symbol is spread over many tasks;
* the previous close joined on (day, symbol), a small table that adaptive
  execution broadcasts once its size is known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import change, utc_day_of_epoch_ms
from tickwright.operators import dedup, enrich, envelopes, extremes, quotes
from tickwright.operators.scan import ArrivalBlocks, arrival_blocks
from tickwright.schemas import ENRICHED_COLUMNS
from tickwright.session import job_dir


@dataclass(frozen=True)
class EnrichOptions:
    """Variants of the enrichment.

    missing: value read for a missing statistic (0.0), or None to keep nulls.
    extremes: 'running' (each trade for its own symbol) or 'literal' (frame
        maxima credited to the frame's first symbol, as the producer did).
    float32: round price, volume and time to 32-bit floats right after
        decoding and compute everything after in 32-bit floats.
    """

    missing: float | None = 0.0
    extremes: str = "running"
    float32: bool = False


def flat_trades(raw: DataFrame, float32: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    flat = envelopes.flatten(envelopes.decode(raw), keep=keep)
    if float32:
        flat = (flat.withColumn("price", F.col("price").cast("float"))
                .withColumn("volume", F.col("volume").cast("float"))
                .withColumn("ts", F.col("ts").cast("float")))
    return flat


def blocks_for(raw: DataFrame, frames_per_block: int | None = None) -> ArrivalBlocks:
    if frames_per_block:
        return arrival_blocks(raw, frames_per_block)
    return arrival_blocks(raw)


def stored_trades(flat: DataFrame, blocks: ArrivalBlocks) -> DataFrame:
    """Flat trades for steps that read them several times.

    Decoding is the costly step, so the trades of more than one arrival block
    are written once to a folder under the checkpoint root.
    """
    if blocks.count <= 1:
        return flat
    path = job_dir(flat.sparkSession, "trades")
    flat.write.parquet(path)
    return flat.sparkSession.read.parquet(path)


def winners(flat: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep-latest winners with symbol, price and volume present, type filled.

    ``columns`` are carried from the winning trade (the flat columns by
    default).
    """
    present = flat.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                         & F.col("volume").isNotNull())
    return dedup.handle_nulls(dedup.keep_latest(present, columns=columns))


def _enrich_rows(rows: DataFrame, quote_rows: DataFrame, options: EnrichOptions,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with day, high and low: previous close, fills and changes."""
    closes = quotes.previous_close(quote_rows)
    if options.float32:
        closes = closes.withColumn("previous_close", F.col("previous_close").cast("float"))
    joined = enrich.attach_previous_close(rows, closes)
    if options.float32:
        return _finish_float32(joined)
    return enrich.finish(joined, missing=options.missing, extra=["msg_id", "pos", *keep])


def enrich_trades(rows: DataFrame, flat: DataFrame, quote_rows: DataFrame,
                  blocks: ArrivalBlocks, options: EnrichOptions = EnrichOptions()) -> DataFrame:
    """Enrich chosen trades (msg_id, pos, symbol, price, volume, trade_type, ts).

    Their running extremes are looked up among ``flat``'s frames. Returns
    msg_id, pos and the ten enriched columns.
    """
    if options.extremes == "literal":
        summary = envelopes.envelope_summary(flat)
        with_ext = extremes.running_extremes_literal_for(rows, summary, blocks)
    else:
        with_ext = extremes.running_extremes_for(rows, flat, blocks)
    return _enrich_rows(with_ext, quote_rows, options)


def _finish_float32(rows: DataFrame) -> DataFrame:
    f32 = "float"
    out = rows
    for c in ("high", "low", "previous_close"):
        out = out.withColumn(c, F.coalesce(F.col(c).cast(f32), F.lit(0.0).cast(f32)))
    out = (out.withColumn("trade_type", F.coalesce(F.col("trade_type"), F.lit("UNKNOWN")))
           .withColumn("price_change", change("price", "previous_close").cast(f32)))
    pc = F.col("previous_close")
    ratio = F.try_divide(F.col("price_change"), F.when(pc != 0, pc)).cast(f32)
    out = out.withColumn("change_percentage", ratio * F.lit(100.0).cast(f32))
    return out.select("msg_id", "pos", *[
        F.col(c).cast(f32).alias(c) if c in ("price", "volume", "ts") else F.col(c)
        for c in ENRICHED_COLUMNS])


def enriched_with_arrival(raw: DataFrame, quote_rows: DataFrame, blocks: ArrivalBlocks,
                          options: EnrichOptions = EnrichOptions(),
                          symbols: DataFrame | None = None) -> DataFrame:
    """The flagship rows plus the winning trade's arrival (msg_id, pos).

    ``symbols`` (a one-column DataFrame of symbols) restricts the whole job
    to those symbols; every step groups by symbol, so filtering first gives
    the same rows as filtering the result.

    The frames are decoded once. With the default extremes every trade gets
    its running extremes in one arrival-ordered pass, and the dedup then
    carries them with the winning trade.
    """
    flat = flat_trades(raw, options.float32)
    if symbols is not None:
        flat = flat.join(symbols.select(F.col(symbols.columns[0]).alias("symbol")),
                         on="symbol", how="left_semi")
    flat = stored_trades(flat, blocks)
    if options.extremes == "literal":
        return enrich_trades(winners(flat), flat, quote_rows, blocks, options)
    running = extremes.with_running_extremes(flat, blocks)
    kept = winners(running, columns=dedup.FLAT_COLUMNS + ["day", "high", "low"])
    return _enrich_rows(kept, quote_rows, options)


def enriched_trades(raw: DataFrame, quote_rows: DataFrame, blocks: ArrivalBlocks,
                    options: EnrichOptions = EnrichOptions(),
                    symbols: DataFrame | None = None) -> DataFrame:
    """Per distinct trade: running high and low, previous close and the change."""
    return enriched_with_arrival(raw, quote_rows, blocks, options, symbols).select(*ENRICHED_COLUMNS)


def enriched_changelog(raw: DataFrame, quote_rows: DataFrame, blocks: ArrivalBlocks,
                       options: EnrichOptions = EnrichOptions(),
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Every update keep-latest dedup emits, null-filtered and enriched.

    ``keep`` names frame columns (such as ``received_at``) to carry along with
    the default extremes.

    One decode: running extremes for every trade, then the update log over
    them, keeping the values of each emitted trade.
    """
    flat = stored_trades(flat_trades(raw, options.float32, keep), blocks)
    if options.extremes == "literal":
        log = dedup.dedup_changelog(flat, blocks)
        present = log.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                            & F.col("volume").isNotNull())
        return enrich_trades(present, flat, quote_rows, blocks, options)
    running = extremes.with_running_extremes(flat, blocks)
    log = dedup.dedup_changelog(running, blocks, columns=dedup.FLAT_COLUMNS + ["day", "high", "low", *keep], source=flat)
    present = log.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                        & F.col("volume").isNotNull())
    return _enrich_rows(present, quote_rows, options, keep)


def price_updates(flat: DataFrame, blocks: ArrivalBlocks) -> DataFrame:
    """The updates of :func:`enriched_changelog` without the statistics, which a price chart leaves out."""
    present = flat.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull())
    return dedup.dedup_changelog(stored_trades(present, blocks), blocks)


def day_of(ts_col: str = "ts"):
    return utc_day_of_epoch_ms(ts_col)
