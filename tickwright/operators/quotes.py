"""Previous closes from landed quote responses.

A response is good when its status is 200, its body is a JSON object and its
``pc`` member is a non-zero number (or a string holding one). The daily load
reads one response per watched symbol; retries and late corrections mean a
(day, symbol) can have several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.columns import number_text, one_json_value
from tickwright.operators.envelopes import STRICT


def with_validation(quotes: DataFrame) -> DataFrame:
    """Add ``pc`` (the parsed close) and ``reason`` (null for a good response).

    Reasons, first that applies: 'status', 'bad_body' (not a JSON object),
    'no_pc' (missing or null), 'zero_pc', 'bad_pc' (text that is no number).
    """
    body = F.col("body")
    pc_text = F.from_json(body, schemas.QUOTE_BODY_TEXT, STRICT)["pc"]
    is_object = one_json_value(body) & F.from_json(body, "map<string,string>", STRICT).isNotNull()
    out = (quotes.withColumn("_pc_text", pc_text)
           .withColumn("pc", number_text("_pc_text")))
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_body"))
              .when(F.col("_pc_text").isNull(), F.lit("no_pc"))
              .when(F.col("pc") == 0, F.lit("zero_pc"))
              .when(F.col("pc").isNull(), F.lit("bad_pc")))
    return out.withColumn("reason", reason).drop("_pc_text")


def _latest(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_close(quotes: DataFrame) -> DataFrame:
    """Previous close per (day, symbol): the latest good response wins.

    Latest by requested_at, ties to the greater quote_id; bad responses are
    skipped, so a (day, symbol) without a good one has no row.
    """
    good = with_validation(quotes).where(F.col("reason").isNull())
    return (good.groupBy("day", "symbol")
            .agg(F.max_by("pc", _latest(["requested_at", "quote_id"])).alias("previous_close")))


def previous_close_stop_on_bad(quotes: DataFrame) -> DataFrame:
    """The loader's literal behaviour: a day's run ends at its first bad response.

    Within a day, responses are ordered by (requested_at, quote_id); a good
    response counts only when no bad response of that day precedes it.
    """
    checked = with_validation(quotes).withColumn("_bad", F.col("reason").isNotNull())
    first_bad = (checked.where("_bad").groupBy("day")
                 .agg(F.min(_latest(["requested_at", "quote_id"])).alias("_stop")))
    counted = (checked.where(~F.col("_bad"))
               .join(first_bad, on="day", how="left")
               .where(F.col("_stop").isNull()
                      | (_latest(["requested_at", "quote_id"]) < F.col("_stop"))))
    return (counted.groupBy("day", "symbol")
            .agg(F.max_by("pc", _latest(["requested_at", "quote_id"])).alias("previous_close")))


def closes_known(quotes: DataFrame) -> DataFrame:
    """Per (day, symbol), all good closes with their request times: a few, one a retry or correction."""
    good = with_validation(quotes).where(F.col("reason").isNull())
    return (good.groupBy("day", "symbol")
            .agg(F.collect_list(F.struct("requested_at", "quote_id", "pc")).alias("known")))


def quote_retry_report(quotes: DataFrame) -> DataFrame:
    """Per run day and status: responses rejected for rate limits or server errors, and their retries.

    A retry is a later response for the same day and symbol; a response is
    recovered by its first good retry, and waits until that one was requested.
    """
    later = (Window.partitionBy("day", "symbol").orderBy("requested_at", "quote_id")
             .rowsBetween(1, Window.unboundedFollowing))
    good_at = F.when(F.col("reason").isNull(), F.unix_micros("requested_at"))
    marked = with_validation(quotes).select(
        "day", "status", F.count("*").over(later).alias("retries"),
        ((F.min(good_at).over(later) - F.unix_micros("requested_at")) / 1e6).alias("wait"))
    rejected = marked.where((F.col("status") == 429) | F.col("status").between(500, 599))
    return rejected.groupBy("day", "status").agg(
        F.count("*").alias("rejected"), F.count_if(F.col("retries") > 0).alias("retried"),
        F.count("wait").alias("recovered"), F.avg("wait").alias("avg_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"))


def quote_rejections(quotes: DataFrame) -> DataFrame:
    """Responses that fail validation, with the reason."""
    return (with_validation(quotes).where(F.col("reason").isNotNull())
            .select("quote_id", "day", "symbol", "status", "reason"))


