"""Decoding checked against a plain-Python reading of the same frames.

Frames are generated (made up for the test) over the variations the feed
sends: quoted and fractional numbers, times in seconds, nulls, missing
members, heartbeats, empty or non-array data, and malformed text.
"""

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.frames import raw_df
from tickwright.operators import envelopes

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

prices = st.one_of(
    st.none(), st.floats(min_value=0.0001, max_value=1e6, allow_nan=False).map(lambda x: round(x, 4)),
    st.integers(min_value=0, max_value=10**6),
    st.floats(min_value=0.01, max_value=1e5, allow_nan=False).map(lambda x: f" {round(x, 2)} "),
    st.sampled_from(["x", "", "NaN", "1e2"]))
times = st.one_of(
    st.none(), st.integers(min_value=1_769_000_000_000, max_value=1_773_000_000_000),
    st.integers(min_value=1_769_000_000_000, max_value=1_773_000_000_000).map(lambda x: x + 0.5),
    st.integers(min_value=1_769_000_000, max_value=1_773_000_000),
    st.integers(min_value=1_769_000_000_000, max_value=1_773_000_000_000).map(str))
symbols = st.one_of(st.none(), st.sampled_from(["ORVN", " ORVN", "orvn", "BRK-B", "X:ABCUSDT", "LN.B"]))
MISSING = object()


@st.composite
def trades(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from([None, 3, 1.5, True, "x", '{"p": 1}', [], [{"p": 1}], {}]))
    out = {}
    for name, values in (("s", symbols), ("p", prices), ("t", times), ("v", prices)):
        value = draw(st.one_of(st.just(MISSING), values))
        if value is not MISSING:
            out[name] = value
    if draw(st.booleans()):
        out["c"] = draw(st.sampled_from([["1", "8"], [], None]))
    keys = list(out)
    order = draw(st.permutations(keys))
    return {k: out[k] for k in order}


@st.composite
def frames(draw):
    kind = draw(st.integers(0, 19))
    if kind == 0:
        return draw(st.sampled_from([
            None, "", "not json", "[1,2]", '{"data":[{"p":1', '{"type":"ping"}', '{"type":"trade"}] junk', '{"type":"trade"}}', '{"type":"trade"},{}',
            '{"type":"trade"},1]', '{"type":"trade"} {"type":"trade"}', '"text"', "5"]))
    body = {}
    type_ = draw(st.sampled_from(["trade", "ping", "PING", None, MISSING, "error"]))
    if type_ is not MISSING:
        body["type"] = type_
    data = draw(st.one_of(st.just(MISSING), st.none(), st.just(5), st.lists(trades(), max_size=5)))
    if data is not MISSING:
        body["data"] = data
    return json.dumps(body)


def read_number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        text = value.strip(" \t\r\n")
        return float(text) if NUMBER.fullmatch(text) else None
    return None


def read_time(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return int(math.trunc(value))
    if isinstance(value, str):
        text = value.strip(" \t\r\n")
        return int(math.trunc(float(text))) if NUMBER.fullmatch(text) else None
    return None


def expected_flat(values):
    rows = []
    for i, text in enumerate(values):
        msg_id = 100 + 10 * i
        try:
            body = json.loads(text) if text else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or "type" not in body:
            continue
        type_ = body["type"] if isinstance(body["type"], str) else None
        if type_ == "ping":
            continue
        data = body.get("data")
        if not isinstance(data, list):
            continue
        for pos, e in enumerate(data):
            if not isinstance(e, dict):
                rows.append((msg_id, pos, None, None, None, type_, None))
                continue
            s = e.get("s") if isinstance(e.get("s"), str) else None
            rows.append((msg_id, pos, s, read_number(e.get("p")), read_number(e.get("v")),
                         type_, read_time(e.get("t"))))
    return sorted(rows, key=lambda r: (r[0], r[1]))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frames(), min_size=1, max_size=25))
def test_flatten_matches_python_reading(spark, values):
    flat = envelopes.flatten(envelopes.decode(raw_df(spark, values)))
    got = sorted((tuple(r) for r in flat.collect()), key=lambda r: (r[0], r[1]))
    assert got == expected_flat(values)
