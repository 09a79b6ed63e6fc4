"""Small hand-built feed frames for unit tests (all values made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tickwright import schemas

BASE = datetime(2026, 2, 3, 14, 0, 0)


def trade(s=None, p=None, t=None, v=None, **extra):
    out = {}
    if s is not None:
        out["s"] = s
    if p is not None:
        out["p"] = p
    if t is not None:
        out["t"] = t
    if v is not None:
        out["v"] = v
    out.update(extra)
    return out


def frame(trades, type_="trade"):
    body = {"data": trades}
    if type_ is not ...:
        body["type"] = type_
    return json.dumps(body)


def raw_df(spark, values, start_id=100):
    """A raw_messages table: msg_id rises by 10, received_at by one second."""
    rows = [(start_id + 10 * i, BASE + timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)
