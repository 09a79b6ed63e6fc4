"""Jobs without a DuckDB statement: sketches, JSON outputs, text round trips, SQL access."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tickwright.functions.sql import register_user_function
from tickwright.operators import store
from tickwright.plans import queries
from tickwright.session import size_shuffles
from tickwright.sinks.writers import content_bytes


def test_approx_distinct_within_bounds(spark, sf001):
    got = queries.approx_distinct_trades(spark, sf001).toPandas().set_index("day")
    flat = queries.flatten(spark, sf001).where(
        "symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL")
    flat = flat.withColumn("day", F.to_date(F.timestamp_millis("ts"))).toPandas()
    exact = flat.groupby("day").apply(
        lambda g: len(g[["symbol", "price", "volume"]].drop_duplicates()), include_groups=False)
    trades = flat.groupby("day").size()
    assert set(got.index) == set(exact.index)
    for day, n in exact.items():
        est = got.loc[day, "distinct_trades"]
        assert got.loc[day, "trades"] == trades[day]
        if n < 1000:
            assert est == n
        else:
            assert abs(est - n) <= 0.02 * n


def test_approx_quantile_ranks(spark, sf001):
    history = queries.price_history(spark, sf001).toPandas()
    got = queries.approx_price_quantiles(spark, sf001).toPandas()
    for row in got.itertuples(index=False):
        prices = history[(history["day"] == row.day) & (history["symbol"] == row.symbol)]["price"]
        values = sorted(prices)
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            if n < 100:
                assert v == values[math.ceil(q * n) - 1]
            else:
                lo = values.index(v) + 1
                hi = n - values[::-1].index(v)
                target = q * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_decode_envelopes_round_trip(spark, sf0001):
    decoded = queries.decode_envelopes(spark, sf0001)
    exploded = (decoded.select("msg_id", "type", F.posexplode("data").alias("pos", "e"))
                .select("msg_id", F.col("pos").cast("int").alias("pos"),
                        F.col("e.s").alias("symbol"), F.col("e.p").alias("price"),
                        F.col("e.v").alias("volume"), F.col("type").alias("trade_type"),
                        F.col("e.t").alias("ts")))
    admitted = queries.admit_envelopes(spark, sf0001).where("admitted").select("msg_id")
    got = exploded.join(admitted, "msg_id", "left_semi").toPandas()
    assert_frames_equal(got, queries.flatten(spark, sf0001).toPandas())


def test_append_sink_messages_parse_back(spark, sf0001):
    messages = queries.append_sink(spark, sf0001).toPandas()
    flat = queries.flatten(spark, sf0001).toPandas()
    parsed = pd.DataFrame([dict(json.loads(v), msg_id=m, pos=p)
                           for m, p, v in messages[["msg_id", "pos", "value"]].itertuples(index=False)])
    assert all(set(json.loads(v)) == {"symbol", "price", "volume", "trade_type", "ts"}
               for v in messages["value"])
    parsed = parsed[flat.columns.tolist()]
    assert_frames_equal(parsed, flat)


def test_upsert_records_parse_back(spark, sf0001):
    records = queries.upsert_records(spark, sf0001).toPandas()
    log = queries.enriched_changelog(spark, sf0001).toPandas()
    keys = [json.loads(k) for k in records["record_key"]]
    assert all(list(k) == ["symbol"] for k in keys)
    values = pd.DataFrame([dict(json.loads(v), msg_id=m, pos=p)
                           for m, p, v in records[["msg_id", "pos", "record_value"]].itertuples(index=False)])
    assert_frames_equal(values[log.columns.tolist()], log)


def test_stats_to_kv_round_trip(spark, sf0001):
    kv = queries.stats_to_kv(spark, sf0001)
    parsed = store.stat_keys(kv.withColumn("write_seq", F.monotonically_increasing_id()))
    assert parsed.where(~F.col("valid")).count() == 0
    rebuilt = store.store_snapshot(kv.withColumn("write_seq", F.lit(1)).withColumn(
        "written_at", F.current_timestamp()))
    want = queries.stats_upsert(spark, sf0001).where(
        "high IS NOT NULL OR low IS NOT NULL OR previous_close IS NOT NULL")
    assert_frames_equal(rebuilt.toPandas(), want.toPandas())


def test_publish_raw_is_idempotent(spark, sf0001, tmp_path):
    target = str(tmp_path / "raw_topic")
    first = queries.publish_raw(spark, sf0001, target).toPandas()
    again = queries.publish_raw(spark, sf0001, target).toPandas()
    assert_frames_equal(first, again)
    assert first["msg_id"].is_unique


def test_sql_functions_and_views(spark, sf0001):
    out = queries.sql_functions(spark, sf0001).toPandas()
    assert (out["key_symbol"] == out["symbol"]).all()
    diff = out["price"] - out["previous_close"]
    assert ((out["price_change"] - diff).abs() < 1e-9).all()
    views = queries.sql_views(spark, sf0001).toPandas()
    assert views["flat_trades"].sum() > 0
    assert spark.sql("SELECT count(*) FROM enriched_trades").first()[0] > 0


def test_history_append_is_rerun_safe(spark, sf0001, tmp_path):
    path = str(tmp_path / "history")
    first = queries.write_price_history(spark, sf0001, path).toPandas()
    assert_frames_equal(first, queries.price_history(spark, sf0001).toPandas())
    again = queries.write_price_history(spark, sf0001, path).toPandas()
    assert len(again) == len(first)


def test_keyed_table_publish_is_whole_and_rerun_safe(spark, sf0001, tmp_path):
    base = str(tmp_path / "keyed")
    first = queries.publish_upsert(spark, sf0001, base).toPandas()
    assert_frames_equal(first, queries.upsert_sink(spark, sf0001).toPandas())
    again = queries.publish_upsert(spark, sf0001, base).toPandas()
    assert_frames_equal(again, first)


def test_user_sql_function(spark):
    register_user_function(spark, "spread_bps", lambda hi, lo: None if not lo else (hi - lo) / lo * 1e4,
                           "double")
    assert spark.sql("SELECT spread_bps(101.0D, 100.0D) AS v").first().v == 100.0


def test_shuffle_sizing_follows_input(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = size_shuffles(spark, content_bytes(spark, sf0001))
        assert small == spark.sparkContext.defaultParallelism
        assert size_shuffles(spark, 100 * 1024 ** 4) == 100_000
        assert 100 < size_shuffles(spark, 10 * 1024 ** 3) < 1_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_history_takes_only_new_arrivals_once_the_input_has_grown(spark, sf0001, tmp_path):
    """The feed landed in two steps gives the history of the whole feed."""
    feed, path = queries.Feed(spark, sf0001), str(tmp_path / "history")
    middle = feed.raw.approxQuantile("msg_id", [0.5], 0.01)[0]
    for name, rows in (("raw_messages", feed.raw.where(F.col("msg_id") <= middle)), ("quote_responses", feed.quotes)):
        rows.write.parquet(str(tmp_path / "half" / f"{name}.parquet"))
    half = queries.write_price_history(spark, str(tmp_path / "half"), path).count()
    whole = queries.write_price_history(spark, sf0001, path).toPandas()
    assert half < len(whole)
    assert_frames_equal(whole, queries.price_history(spark, sf0001).toPandas())
