"""Edge cases of dedup, extremes, closes, the store and enrichment (made-up trades)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.frames import frame, raw_df, trade
from tickwright.functions.columns import epoch_to_timestamp, utc_day_of_epoch
from tickwright.operators import dedup, enrich, envelopes, extremes, quotes, store
from tickwright.operators.scan import arrival_blocks
from tickwright.plans import pipeline

DAY = 1_770_076_800_000  # 2026-02-03 00:00 UTC in epoch milliseconds


def flat_of(spark, values):
    return pipeline.flat_trades(raw_df(spark, values))


def test_keep_latest_and_changelog(spark):
    values = [frame([trade(s="K", p=1.0, v=5, t=10)]),
              frame([trade(s="K", p=1.0, v=5, t=12)]),
              frame([trade(s="K", p=1.0, v=5, t=11)]),
              frame([trade(s="T", p=2.0, v=1, t=7), trade(s="T", p=2.0, v=1, t=7)]),
              frame([trade(s="N", p=3.0, v=1), trade(s="N", p=3.0, v=1, t=4)])]
    flat = flat_of(spark, values)
    won = {r.symbol: r for r in dedup.dedup_latest(flat).collect()}
    assert won["K"].ts == 12 and won["K"].msg_id == 110
    assert (won["T"].msg_id, won["T"].pos) == (130, 0)
    assert won["N"].ts == 4
    log = dedup.dedup_changelog(flat, arrival_blocks(raw_df(spark, values)))
    got = sorted(((r.symbol, r.ts) for r in log.collect()),
                 key=lambda x: (x[0], -1 if x[1] is None else x[1]))
    assert got == [("K", 10), ("K", 12), ("N", None), ("N", 4), ("T", 7)]


def test_handle_nulls_after_dedup(spark):
    values = [frame([trade(s="A", p=1.0, v=None, t=20), trade(s="A", p=1.0, v=1, t=5),
                     trade(s=None, p=1.0, v=1, t=5), trade(s="B", p=2.0, v=1)], type_=None)]
    rows = pipeline.winners(flat_of(spark, values)).collect()
    assert sorted((r.symbol, r.ts, r.trade_type) for r in rows) == [
        ("A", 5, "UNKNOWN"), ("B", None, "UNKNOWN")]


def test_running_extremes_see_whole_frame_and_reset_daily(spark):
    values = [frame([trade(s="S", p=10.0, v=1, t=DAY - 1000)]),
              frame([trade(s="S", p=11.0, v=1, t=DAY + 1000), trade(s="S", p=12.0, v=None, t=DAY + 2000),
                     trade(s="S", p=10.5, v=1, t=DAY + 3000)]),
              frame([trade(s="S", p=9.0, v=1, t=DAY + 4000), trade(s="S", p=None, v=1, t=DAY + 5000)])]
    raw = raw_df(spark, values)
    flat = pipeline.flat_trades(raw)
    got = {(r.msg_id, r.pos): (r.high, r.low)
           for r in extremes.running_extremes(flat, arrival_blocks(raw)).collect()}
    assert got[(100, 0)] == (10.0, 10.0)
    assert got[(110, 0)] == (12.0, 10.5) and got[(110, 2)] == (12.0, 10.5)
    assert got[(120, 0)] == (12.0, 9.0) and got[(120, 1)] == (12.0, 9.0)


def test_literal_extremes_credit_first_symbol(spark):
    values = [frame([trade(s="A", p=10.0, v=1, t=DAY + 1), trade(s="A", p=12.0, v=1, t=DAY + 2)]),
              frame([trade(s="B", p=5.0, v=1, t=DAY + 3), trade(s="A", p=20.0, v=1, t=DAY + 4)])]
    raw = raw_df(spark, values)
    flat = pipeline.flat_trades(raw)
    summary = envelopes.envelope_summary(flat)
    got = {(r.msg_id, r.pos): (r.high, r.low) for r in
           extremes.running_extremes_literal(flat, summary, arrival_blocks(raw)).collect()}
    assert got[(100, 0)] == (12.0, 12.0)
    assert got[(110, 0)] == (20.0, 20.0)
    assert got[(110, 1)] == (12.0, 12.0)


def quotes_df(spark, rows):
    schema = "quote_id long, requested_at timestamp, day date, symbol string, ord int, status int, body string"
    return spark.createDataFrame(rows, schema)


def test_previous_close_rules(spark):
    t = datetime(2026, 2, 3, 14, 20)
    d = date(2026, 2, 3)
    q = quotes_df(spark, [
        (1, t, d, "A", 0, 200, '{"c":1,"pc":100.0}'),
        (2, t.replace(minute=21), d, "B", 1, 429, '{"error":"API limit reached"}'),
        (3, t.replace(minute=22), d, "C", 2, 200, '{"pc":" 50.5 "}'),
        (4, t.replace(minute=23), d, "D", 3, 200, '{"pc":0}'),
        (5, t.replace(minute=24), d, "E", 4, 200, '{"pc":null}'),
        (6, t.replace(minute=25), d, "F", 5, 200, "<html>gateway timeout</html>"),
        (7, t.replace(minute=26), d, "G", 6, 200, '{"pc":"abc"}'),
        (8, t.replace(hour=18), d, "A", 0, 200, '{"pc":101.0}'),
    ])
    closes = {r.symbol: r.previous_close for r in quotes.previous_close(q).collect()}
    assert closes == {"A": 101.0, "C": 50.5}
    stopped = {r.symbol: r.previous_close for r in quotes.previous_close_stop_on_bad(q).collect()}
    assert stopped == {"A": 100.0}
    reasons = {r.quote_id: r.reason for r in quotes.quote_rejections(q).collect()}
    assert reasons == {2: "status", 4: "zero_pc", 5: "no_pc", 6: "bad_body", 7: "bad_pc"}


def writes_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, datetime(2026, 2, 3, 10, i), k, v) for i, (k, v) in enumerate(rows)],
        "write_seq long, written_at timestamp, key string, value string")


def test_stat_keys_and_snapshot(spark):
    w = writes_df(spark, [("20260203-BRK-B-pc", "12.5"), ("20260203-BRK-B-pc", " 1e2 "),
                          ("20260203-X-high", "None"), ("20260203-X-HIGH", "5"),
                          ("260203-X-low", "1"), ("20260230-X-low", "1"), ("20260203--pc", "1"),
                          ("20260203-X-low", "NaN"), ("20260203-X-vol", "3")])
    keys = {r.write_seq: (r.symbol, r.field, r.valid) for r in store.stat_keys(w).collect()}
    assert keys[1] == ("BRK-B", "pc", True)
    assert keys[4] == (None, None, False) and keys[5] == (None, None, False)
    assert keys[6] == (None, None, False) and keys[7] == (None, None, False)
    snap = {r.symbol: (r.high, r.low, r.previous_close) for r in store.store_snapshot(w).collect()}
    assert snap == {"BRK-B": (None, None, 100.0), "X": (None, None, None)}
    early = {r.symbol: r.previous_close
             for r in store.store_snapshot(w, datetime(2026, 2, 3, 10, 0)).collect()}
    assert early == {"BRK-B": 12.5}


def test_stats_upsert_and_kv_round_trip(spark):
    d = date(2026, 2, 3)
    stored = spark.createDataFrame([(d, "A", 10.0, 5.0, 7.0), (date(2026, 2, 2), "A", 1.0, 1.0, 1.0)],
                                   "day date, symbol string, high double, low double, previous_close double")
    ext = spark.createDataFrame([(d, "A", 12.0, 6.0), (d, "B", 3.0, 2.0)],
                                "day date, symbol string, high double, low double")
    closes = spark.createDataFrame([(d, "B", 2.5)], "day date, symbol string, previous_close double")
    merged = {(r.day, r.symbol): (r.high, r.low, r.previous_close)
              for r in store.stats_upsert(stored, ext, closes).collect()}
    assert merged == {(d, "A"): (12.0, 5.0, 7.0), (d, "B"): (3.0, 2.0, 2.5),
                      (date(2026, 2, 2), "A"): (1.0, 1.0, 1.0)}
    kv = store.stats_to_kv(store.stats_upsert(stored, ext, closes))
    back = store.stat_keys(kv.withColumn("write_seq", F.monotonically_increasing_id()))
    assert back.where(~F.col("valid")).count() == 0
    assert kv.where(F.col("key") == "20260203-B-pc").first().value == "2.5"


def test_enrichment_change_and_missing_close(spark):
    rows = spark.createDataFrame(
        [("A", 110.0, 1.0, 120.0, 100.0, 100.0, "trade", 1), ("B", 110.0, 1.0, None, None, None, None, 2)],
        "symbol string, price double, volume double, high double, low double, previous_close double, "
        "trade_type string, ts long").withColumn("msg_id", F.lit(1)).withColumn("pos", F.lit(0))
    got = {r.symbol: r for r in enrich.finish(rows).collect()}
    assert (got["A"].price_change, got["A"].change_percentage) == (10.0, 10.0)
    assert (got["B"].previous_close, got["B"].price_change, got["B"].change_percentage) == (0.0, 110.0, None)
    assert got["B"].trade_type == "UNKNOWN"
    kept = {r.symbol: r for r in enrich.finish(rows, missing=None).collect()}
    assert kept["B"].previous_close is None and kept["B"].price_change is None


def test_epoch_units(spark):
    df = spark.createDataFrame([(1770076799,), (1770076800,)], "t long")
    got = df.select(utc_day_of_epoch("t", "s").alias("d"),
                    epoch_to_timestamp("t", "s").alias("at")).collect()
    assert [r.d for r in got] == [date(2026, 2, 2), date(2026, 2, 3)]
    assert got[1].at == datetime(2026, 2, 3, 0, 0)
    as_ms = df.select(utc_day_of_epoch("t").alias("d")).collect()
    assert as_ms[0].d == date(1970, 1, 21)


def test_snapshot_time_is_utc_whatever_the_session_zone(spark):
    w = writes_df(spark, [("20260203-A-pc", "1"), ("20260203-A-pc", "2")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = store.store_snapshot(w, "2026-02-03T10:00:30").first().previous_close
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 1.0


def test_quote_bodies_must_be_one_json_object(spark):
    """Made-up bodies: text after the object, single quotes, other JSON."""
    bodies = ['{"pc":1} junk', "{'pc':2}", '{"pc":3}]', '[{"pc":4}]', '{"pc":5}{"pc":6}', "7", ' {"pc":"8"} ']
    day = datetime(2026, 2, 3, 14, 20)
    q = quotes_df(spark, [(i, day, day.date(), "A", 1, 200, b) for i, b in enumerate(bodies)])
    assert [r.reason for r in quotes.with_validation(q).orderBy("quote_id").collect()] == ["bad_body"] * 6 + [None]
