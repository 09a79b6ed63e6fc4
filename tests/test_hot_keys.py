"""A symbol holding most trades, spread over many arrival blocks (made-up trades)."""

import random

import pandas as pd

from tests.compare import assert_frames_equal
from tests.frames import frame, raw_df, trade
from tests.test_plans import plan_text
from tickwright.operators import dedup, extremes, reports, scan
from tickwright.operators.scan import ArrivalBlocks, arrival_blocks
from tickwright.plans import pipeline

DAY = 1_770_076_800_000


def hot_frames(n=1500, seed=7):
    rng = random.Random(seed)
    values = []
    for i in range(n):
        trades = []
        for _ in range(rng.randint(1, 4)):
            symbol = "HOT" if rng.random() < 0.9 else rng.choice(["A", "B", None])
            trades.append(trade(s=symbol, p=round(rng.uniform(10, 12), 2),
                                v=rng.choice([100, 200, None]),
                                t=DAY + rng.randint(-3_600_000, 3_600_000) + i * 1000))
        values.append(frame(trades))
    return values


def brute_running(flat: pd.DataFrame) -> pd.DataFrame:
    flat = flat.copy()
    flat["day"] = pd.to_datetime(flat["ts"] // 86_400_000 * 86_400_000, unit="ms").dt.date
    rows = []
    for r in flat.itertuples(index=False):
        if r.symbol is None or pd.isna(r.ts):
            rows.append((r.msg_id, r.pos, r.symbol, r.day if not pd.isna(r.ts) else None, None, None))
            continue
        seen = flat[(flat["symbol"] == r.symbol) & (flat["day"] == r.day)
                    & (flat["msg_id"] <= r.msg_id)]["price"].dropna()
        rows.append((r.msg_id, r.pos, r.symbol, r.day,
                     seen.max() if len(seen) else None, seen.min() if len(seen) else None))
    return pd.DataFrame(rows, columns=["msg_id", "pos", "symbol", "day", "high", "low"])


def test_hot_symbol_running_extremes_over_many_blocks(spark):
    raw = raw_df(spark, hot_frames())
    blocks = arrival_blocks(raw, frames_per_block=60)
    assert blocks.count >= 20
    flat = pipeline.flat_trades(raw)
    got = extremes.running_extremes(flat, blocks).toPandas()
    want = brute_running(flat.toPandas())
    assert_frames_equal(got, want)


def test_hot_symbol_changelog_and_out_of_order(spark):
    raw = raw_df(spark, hot_frames(800, seed=11))
    many = arrival_blocks(raw, frames_per_block=40)
    one = arrival_blocks(raw)
    flat = pipeline.flat_trades(raw)
    assert_frames_equal(dedup.dedup_changelog(flat, many).toPandas(),
                        dedup.dedup_changelog(flat, one).toPandas())
    assert_frames_equal(reports.out_of_order_trades(flat, many).toPandas(),
                        reports.out_of_order_trades(flat, one).toPandas())


def test_only_frequent_keys_are_cut_into_blocks(spark, monkeypatch):
    """Most keys of the update log are rare: they need no summary of earlier blocks, which would be as large as the trades."""
    raw = raw_df(spark, hot_frames(800, seed=3))
    blocks, flat = arrival_blocks(raw, frames_per_block=40), pipeline.flat_trades(raw)
    want = dedup.dedup_changelog(flat, ArrivalBlocks()).toPandas()
    whole = dedup.dedup_changelog(flat, blocks)
    assert "Union" not in plan_text(whole)
    assert_frames_equal(whole.toPandas(), want)
    monkeypatch.setattr(scan, "MANY_ROWS", 8)
    cut = dedup.dedup_changelog(flat, blocks)
    assert "Union" in plan_text(cut)
    assert_frames_equal(cut.toPandas(), want)


def test_plans_stay_small_for_many_blocks(spark, monkeypatch):
    """With few quantiles, evenly spaced blocks between them give the same rows."""
    monkeypatch.setattr(scan, "MAX_QUANTILES", 4)
    raw = raw_df(spark, hot_frames(800, seed=5))
    blocks = arrival_blocks(raw, frames_per_block=20)
    assert len(blocks.cuts) <= 5 and blocks.count >= 40
    flat = pipeline.flat_trades(raw)
    assert_frames_equal(extremes.running_extremes(flat, blocks).toPandas(), extremes.running_extremes(flat, ArrivalBlocks()).toPandas())
    assert_frames_equal(dedup.dedup_changelog(flat, blocks).toPandas(), dedup.dedup_changelog(flat, ArrivalBlocks()).toPandas())


def test_block_numbers_never_fall(spark):
    blocks = ArrivalBlocks((-5, 0, 7, 2**62), 1000)
    ids = sorted([-2**63, -6, -5, -4, -1, 0, 1, 6, 7, 8, 2**61, 2**62 - 1, 2**62, 2**63 - 1])
    found = [r.b for r in spark.createDataFrame([(i,) for i in ids], "msg_id bigint").select(blocks.block().alias("b")).collect()]
    assert found == sorted(found) and found[0] == 0 and found[-1] == blocks.count - 1
