"""Frame decoding and admission on hand-written frames (made up for the tests,
including the deliberately malformed texts)."""

from pyspark.sql import functions as F

from tests.frames import frame, raw_df, trade
from tickwright.operators import envelopes


def decode_rows(spark, values):
    dec = envelopes.with_admission(envelopes.decode(raw_df(spark, values)))
    return {r["msg_id"]: r for r in dec.collect()}


def test_admission_reasons(spark):
    values = [
        '{"type":"ping"}',
        "not json",
        '[{"type":"trade"}]',
        '{"data":5,"type":"trade"}',
        '{"data":[],"type":"trade"}',
        '{"data":[null],"type":"trade"}',
        "",
        None,
        '{"data":[{"s":"A","p":1.0,"t":1,"v":1}]}',
        '{"data":[{"s":"A","p":1.0,"t":1,"v":1}],"type":null}',
        '{"type":"PING"}',
        '{"msg":"too many symbols","type":"error"}',
    ]
    got = decode_rows(spark, values)
    reasons = [got[100 + 10 * i]["reason"] for i in range(len(values))]
    assert reasons == ["ping", "malformed", "malformed", None, None, None, "malformed",
                       "malformed", "no_type", None, None, None]
    assert got[100 + 10 * 3]["type"] == "trade" and got[100 + 10 * 3]["data"] is None
    assert got[100 + 10 * 1]["corrupt"] and not got[100 + 10 * 3]["corrupt"]


def test_trade_field_reading(spark):
    values = [frame([
        trade(s="A", p="1.5", t=1770056564053.9, v=" 12 "),
        trade(s=" a", p="x", t="1770056564053", v=100),
        None,
        trade(s="B-C.D", p=1e2, t="-1.7", v="NaN"),
        trade(p=2.5),
    ])]
    flat = envelopes.flatten(envelopes.decode(raw_df(spark, values))).orderBy("pos").collect()
    assert [(r.symbol, r.price, r.volume, r.ts) for r in flat] == [
        ("A", 1.5, 12.0, 1770056564053),
        (" a", None, 100.0, 1770056564053),
        (None, None, None, None),
        ("B-C.D", 100.0, None, -1),
        (None, 2.5, None, None),
    ]
    assert [r.pos for r in flat] == [0, 1, 2, 3, 4]


def test_flatten_skips_rejected_and_empty(spark):
    values = ['{"type":"ping","data":[{"s":"A","p":1,"t":1,"v":1}]}',
              frame([]), '{"data":null,"type":"trade"}',
              frame([trade(s="A", p=1, t=5, v=1)], type_=None)]
    flat = envelopes.flatten(envelopes.decode(raw_df(spark, values))).collect()
    assert len(flat) == 1 and flat[0].trade_type is None and flat[0].msg_id == 130


def test_strict_admission(spark):
    values = [frame([trade(s="A", p=1, t=1, v=1)]), frame([]), '{"type":"error"}',
              frame([trade(s="A", p="1.5", t=1, v=1)]), frame([None, trade(s="A", p=1, t=1, v=1)]),
              frame([trade(s="A", t=1, v=1)]), frame([trade(s="A", p=None, t=1, v=1)]), "{bad"]
    dec = envelopes.decode(raw_df(spark, values))
    got = [r.reason for r in dec.select("msg_id", envelopes.strict_reason(dec).alias("reason"))
           .orderBy("msg_id").collect()]
    assert got == [None, "no_data", "no_data", "bad_trade", "bad_trade", "bad_trade",
                   "bad_trade", "malformed"]


def test_envelope_summary_credits_first_symbol(spark):
    values = [frame([trade(s="META", p=633.88, t=10, v=1), trade(s="AMZN", p=247.7, t=11, v=1)]),
              frame([None, trade(s="A", p=5.0, t=1, v=1)]),
              frame([trade(s="B", p="bad", t=3, v=1)])]
    flat = envelopes.flatten(envelopes.decode(raw_df(spark, values)))
    got = {r.msg_id: r for r in envelopes.envelope_summary(flat).collect()}
    assert (got[100].first_symbol, got[100].max_price, got[100].trades, got[100].first_ts) == (
        "META", 633.88, 2, 10)
    assert (got[110].first_symbol, got[110].max_price, got[110].trades) == (None, 5.0, 2)
    assert (got[120].first_symbol, got[120].max_price) == ("B", None)


def test_strings_and_trailing_text_are_told_apart(spark):
    """Made-up frames: members that aren't strings, single quotes, and text after the object."""
    rows = ['{"type":5,"data":[{"s":"A","p":1,"v":1,"t":1}]}', '{"type":"trade","data":[{"s":123,"p":1},{"s":{"x":1},"p":2},{"s":"B","p":3}]}',
            "{'type':'trade'}", '{"type":"trade"} junk', '{"type":"trade"}{"type":"ping"}', ' {"type":"trade"}\n', '{"type":"trade","data":5}']
    raw = spark.createDataFrame(list(enumerate(rows)), "msg_id bigint, value string")
    found = {r.msg_id: r for r in envelopes.decode(raw).select("msg_id", "type", "corrupt", "has_type").collect()}
    assert [found[i].type for i in range(7)] == [None, "trade", None, None, None, "trade", "trade"]
    assert [found[i].corrupt for i in range(7)] == [False, False, True, True, True, False, False]
    assert found[0].has_type
    flat = envelopes.flat_trades(raw).orderBy("msg_id", "pos").collect()
    assert [(r.msg_id, r.symbol, r.price) for r in flat] == [(0, "A", 1.0), (1, None, 1.0), (1, None, 2.0), (1, "B", 3.0)]


def test_elements_are_read_one_by_one(spark):
    """Made-up frames: elements that are no objects lose only themselves."""
    values = ['{"data":[{"s":"A","p":"1.50","t":1770056564053.9,"v":2},3,"x",null],"type":"trade"}', '{"data":[[1],{"s":7,"p":1e2,"t":"5"}],"type":"trade"}']
    dec = envelopes.decode(raw_df(spark, values))
    flat = envelopes.flatten(dec).orderBy("msg_id", "pos").collect()
    assert [(r.pos, r.symbol, r.price, r.volume, r.ts) for r in flat] == [
        (0, "A", 1.5, 2.0, 1770056564053), (1, None, None, None, None), (2, None, None, None, None), (3, None, None, None, None),
        (0, None, None, None, None), (1, None, 100.0, None, 5)]
    assert [r.reason for r in dec.select(envelopes.strict_reason(dec).alias("reason")).collect()] == ["bad_trade", "bad_trade"]


FRAME = "struct<corrupt: boolean, type: string, data: array<struct<p: double, s: string, t: bigint, v: double>>, has_type: boolean>"


def test_plain_frames_are_read_once(spark, monkeypatch):
    """Made-up frames: those without surprises never need the lenient reading."""
    monkeypatch.setattr(envelopes, "_read_leniently", lambda value: F.raise_error(F.concat(F.lit("read again: "), value)).cast(FRAME))
    values = [frame([trade(s="A", p=1.5, t=7, v=2), None, trade(s="BRK-B", p=3)]), '{"type":"ping"}', frame([])]
    flat = envelopes.flatten(envelopes.decode(raw_df(spark, values))).orderBy("pos").collect()
    assert [(r.symbol, r.price, r.volume, r.ts) for r in flat] == [("A", 1.5, 2.0, 7), (None, None, None, None), ("BRK-B", 3.0, None, None)]


def test_frames_that_only_look_plain_are_read_leniently(spark):
    """Made-up frames, some deliberately corrupted: one reading must not take them for plain ones."""
    trades = ['{"s":%s,"p":%s,"t":%s,"v":1}' % x for x in [
        ("5", "1", "1"), ("-5", "1", "1"), ("true", "1", "1"), ("null", "1", "1"), ('{"x":1}', "1", "1"), ('["A"]', "1", "1"), ('"a"', "1", "1"),
        ('""', "1", "1"), ('"A"', '"NaN"', "1"), ('"A"', "NaN", "1"), ('"A"', "tru", "1"), ('"A"', "1e999", "1"), ('"A"', "1", "1.5"), ('"A"', "1", "99999999999999999999"),
        ('"A"', "-1e999", "1"), ('"A"', "1E-400", "1"), ('"A"', "0.30000000000000004", "-1"), ('"A"', "123456789012345678901234567890", "1")]]
    values = ['{"type":"trade","data":[{"s":"A","p":2},%s]}' % t for t in trades] + [
        '{"type":"trade"},"text":{"type":"trade"}', '{"type":"trade"}}', '{"type":"trade"}}}', '{"type":"trade","type":5}', '{"type":"trade","data":{}}', '{"type":tru,"data":[]}']
    raw = raw_df(spark, values)
    got = envelopes.decode(raw).select("msg_id", "corrupt", "type", "data", "has_type").orderBy("msg_id").collect()
    want = raw.select("msg_id", envelopes._read_leniently(F.col("value")).alias("f")).select("msg_id", "f.*").orderBy("msg_id").collect()
    assert got == want
    assert [r.data[1].s for r in got[:8]] == [None] * 6 + ["a", ""]
    assert [r.corrupt for r in got[-6:]] == [True, True, True, False, False, True]
