"""tickwright: a Spark engine for market trade feeds.

It turns landed feed frames (JSON envelopes of trades) into clean, deduplicated
trades enriched with each symbol's running daily high and low and its change
from the previous close, and keeps the serving tables built from them: the
latest row per symbol, the price history and the daily statistics store.

Every job is a DataFrame-to-DataFrame function, so the same operators run in
batch over landed tables and inside Structured Streaming micro-batches.
"""

__all__ = ["session", "schemas"]
