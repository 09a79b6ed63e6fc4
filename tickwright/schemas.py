"""Schemas of the landed tables and of the engine's own tables.

Times are epoch milliseconds in BIGINT columns and measures are DOUBLE; the
feed's 32-bit float behaviour is an explicit option of the enrichment job.
"""

from pyspark.sql import types as T

RAW_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

# A plain frame as a member of an object, with typed trades; _bad is filled
# where any part of the text doesn't fit.
PLAIN_ENVELOPE = ("members map<string, struct<data: array<struct<p: double, s: string, t: bigint, v: double>>, "
                  "type: string>>, _bad string")

# The envelope of any frame as it is read from the JSON text. Trade fields are taken as
# text first so that a quoted number, a fractional time or a number written
# with an exponent can still be read; functions.columns turns them into typed
# values. Members that must be strings are taken as variants, which know.
ENVELOPE_TEXT = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("p", T.StringType()),
        T.StructField("s", T.VariantType()),
        T.StructField("t", T.StringType()),
        T.StructField("v", T.StringType()),
    ])), True),
    T.StructField("type", T.VariantType(), True),
])

# The same array with elements of any kind.
ENVELOPE_ELEMENTS = T.StructType([T.StructField("data", T.ArrayType(T.VariantType()), True)])

# Typed view of the same envelope: a price that is not a JSON number reads as
# null here, which is how strict admission spots quoted prices.
ENVELOPE_TYPED_PRICES = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("p", T.DoubleType()),
    ])), True),
])

TRADE = T.StructType([
    T.StructField("p", T.DoubleType()),
    T.StructField("s", T.StringType()),
    T.StructField("t", T.LongType()),
    T.StructField("v", T.DoubleType()),
])

FLAT_TRADES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

QUOTE_BODY_TEXT = T.StructType([T.StructField("pc", T.StringType())])

ENRICHED_COLUMNS = ["symbol", "price", "volume", "high", "low", "previous_close",
                    "price_change", "change_percentage", "trade_type", "ts"]

ENRICHED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("price_change", T.DoubleType()),
    T.StructField("change_percentage", T.DoubleType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

DAILY_STATS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
])

# Fields of the key-value statistics store: key suffix and typed column.
STAT_FIELDS = {"high": "high", "low": "low", "pc": "previous_close"}
