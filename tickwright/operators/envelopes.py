"""Decoding, admission and flattening of feed frames.

A frame is a JSON envelope ``{"data": [trade, ...], "type": "trade"}``; a
trade carries ``p`` price, ``s`` symbol, ``t`` epoch milliseconds, ``v``
volume and condition codes ``c`` that the jobs ignore. Frames are decoded
leniently: bad input never fails a job, it only yields nulls or a rejection
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.columns import JSON_END, json_epoch_ms, json_number, one_json_value

MALFORMED = "malformed"
NO_TYPE = "no_type"
PING = "ping"
NO_DATA = "no_data"
BAD_TRADE = "bad_trade"


# JSON strings have double quotes.
STRICT = {"allowSingleQuotes": "false"}
# Whatever the reader can't take as it stands fills the column _bad.
NOTING_ERRORS = STRICT | {"allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}
# The types of nearly all frames. No other JSON value has such a text.
USUAL_TYPES = ["trade", PING]


def _string(v: Column) -> Column:
    """A JSON member's text if it is a string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def _typed_trade(e: Column) -> Column:
    """A trade element read as text, as a typed struct (null stays null)."""
    return F.when(e.isNotNull(), F.struct(
        json_number(e["p"]).alias("p"),
        _string(e["s"]).alias("s"),
        json_epoch_ms(e["t"]).alias("t"),
        json_number(e["v"]).alias("v"),
    ))


def _trades_one_by_one(value: Column) -> Column:
    """The trade array read element by element; what is not an object becomes null."""
    elements = F.from_json(value, schemas.ENVELOPE_ELEMENTS, STRICT)["data"]

    def member(e: Column, name: str, kind: str) -> Column:
        return F.try_variant_get(e, f"$.{name}", kind).alias(name)

    return F.transform(elements, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.struct(
        member(e, "p", "string"), member(e, "s", "variant"), member(e, "t", "string"), member(e, "v", "string"))))


def _read_leniently(value: Column) -> Column:
    """A frame of any text as a struct of corrupt, type, data and has_type.

    An element that is no object makes the whole array unreadable as trades, so
    the array is read again element by element where it came out null.
    """
    def frame(read: Column) -> Column:
        env, keys = read["env"], read["keys"]
        kind = _string(env["type"])
        corrupt = ~read["alone"] | kind.isNull() & keys.isNull()
        trades = F.when(env["data"].isNotNull(), env["data"]).otherwise(_trades_one_by_one(value))
        return F.struct(
            corrupt.alias("corrupt"),
            F.when(~corrupt, kind).alias("type"),
            F.when(~corrupt, F.transform(trades, _typed_trade)).alias("data"),
            (kind.isNotNull() | F.coalesce(F.array_contains(keys, "type"), F.lit(False))).alias("has_type"))

    # An array of one, so that each reading of the text is done once.
    read = F.struct(F.from_json(value, schemas.ENVELOPE_TEXT, STRICT).alias("env"),
                    F.map_keys(F.from_json(value, "map<string,string>", STRICT)).alias("keys"),
                    one_json_value(value).alias("alone"))
    return F.transform(F.array(read), frame)[0]


def decode(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded envelope to every raw row.

    Adds ``type`` (the type member when it is a string), ``data`` (the array of
    typed trades when data is an array, elements null when not objects), ``corrupt``
    (the text is null, empty, not one JSON object or followed by other text) and
    ``has_type`` (the object has a type member, even a null one).

    Nearly all frames are plain: of a usual type, with numbers for numbers. One
    reading of the text gives their typed trades and shows that nothing follows
    the object, which is a member in front of a last one. Only where it finds
    anything else is the text read again, leniently. A symbol that doesn't begin
    with a capital letter may have been another JSON value, so it counts as such.
    """
    value = F.col(value_col)
    member = F.concat(F.lit('{"members":{"text":'), value, F.lit(f',"{JSON_END}":{{}}}}}}'))
    read = raw.select("*", F.from_json(member, schemas.PLAIN_ENVELOPE, NOTING_ERRORS).alias("_read"))
    env = F.map_values("_read.members")[0]
    symbols = env["data"]["s"]
    # A number too large for a double is none.
    finite = [F.coalesce((F.array_min(env["data"][c]) > float("-inf")) & (F.array_max(env["data"][c]) < float("inf")), F.lit(True))
              for c in ("p", "v")]
    plain = (F.col("_read._bad").isNull()
             & (F.map_keys("_read.members") == F.array(F.lit("text"), F.lit(JSON_END)))
             & env["type"].isin(USUAL_TYPES)
             & F.coalesce((F.array_min(symbols) >= "A") & (F.array_max(symbols) < "["), F.lit(True))
             & finite[0] & finite[1])
    as_read = F.struct(F.lit(False).alias("corrupt"), env["type"].alias("type"), env["data"].alias("data"), F.lit(True).alias("has_type"))
    frames = read.select(*raw.columns, F.when(plain, as_read).otherwise(_read_leniently(value)).alias("_frame"))
    return frames.select(*raw.columns, "_frame.corrupt", "_frame.type", "_frame.data", "_frame.has_type")


def admission_reason(decoded: DataFrame) -> Column:
    """Why the feed producer rejects a frame, or null when it is admitted.

    The first that applies: malformed text, no type member, a heartbeat
    (type exactly "ping").
    """
    return (F.when(F.col("corrupt"), F.lit(MALFORMED))
            .when(~F.col("has_type"), F.lit(NO_TYPE))
            .when(F.col("type") == F.lit(PING), F.lit(PING)))


def with_admission(decoded: DataFrame) -> DataFrame:
    return (decoded.withColumn("reason", admission_reason(decoded))
            .withColumn("admitted", F.col("reason").isNull()))


def strict_reason(decoded: DataFrame, value_col: str = "value") -> Column:
    """The main producer's literal admission rule.

    After the lenient reasons, a frame is also rejected when data is absent,
    null, not an array or empty ('no_data'), or when any element is not an
    object or has a price that is not a JSON number ('bad_trade'; a quoted
    number counts as bad). An element that is no object leaves the typed array null.
    """
    typed = F.from_json(F.col(value_col), schemas.ENVELOPE_TYPED_PRICES)["data"]
    bad_trade = F.coalesce(F.exists(typed, lambda e: e.isNull() | e["p"].isNull()), F.lit(True))
    return (admission_reason(decoded)
            .when(F.coalesce(F.size("data"), F.lit(0)) <= 0, F.lit(NO_DATA))
            .when(bad_trade, F.lit(BAD_TRADE)))


def drop_heartbeats(decoded: DataFrame) -> DataFrame:
    """Remove frames whose type is exactly "ping"; null or missing types stay."""
    return decoded.where(~F.col("type").eqNullSafe(F.lit(PING)))


def flatten(decoded: DataFrame, admitted_only: bool = True,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per trade element of each admitted frame, with its position.

    Null or empty data gives no rows; a null element gives a row whose trade
    fields are null. ``trade_type`` is the frame's type. Admission is applied
    inside the unnest rather than as a filter, so the JSON text is parsed
    once per frame. ``keep`` names frame columns (such as received_at) to
    carry onto every trade.
    """
    data = F.col("data")
    if admitted_only:
        data = F.when(admission_reason(decoded).isNull(), data)
    exploded = decoded.select(
        "msg_id", *keep, F.col("type").alias("trade_type"), F.posexplode(data).alias("pos", "e"))
    e = F.col("e")
    return exploded.select(
        "msg_id",
        F.col("pos").cast("int").alias("pos"),
        e["s"].alias("symbol"),
        e["p"].alias("price"),
        e["v"].alias("volume"),
        "trade_type",
        e["t"].alias("ts"),
        *keep,
    )


def flat_trades(raw: DataFrame) -> DataFrame:
    """Raw frames to flat trades of admitted frames (landed copies not removed)."""
    return flatten(decode(raw))


def envelope_summary(flat: DataFrame) -> DataFrame:
    """Per admitted frame with trades: first trade's symbol and time, highest price.

    Built from the frame's flat trades: the highest price is taken over all
    elements whatever their symbol, as the feed producer credits it, and the
    element count is the last position plus one, so landed copies change
    nothing. Each frame's trades sit in one task, so the partial aggregate
    folds a frame to one row before the shuffle.
    """
    first = F.min_by(F.struct("symbol", "ts"), F.col("pos"))
    return (flat.groupBy("msg_id")
            .agg(first.alias("_first"), F.max("price").alias("max_price"),
                 (F.max("pos") + 1).cast("int").alias("trades"))
            .select("msg_id", F.col("_first.symbol").alias("first_symbol"), "max_price",
                    "trades", F.col("_first.ts").alias("first_ts")))
