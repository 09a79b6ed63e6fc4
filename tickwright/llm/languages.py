"""Names the language of texts by joining several kinds of evidence with Bayes' rule.

The text's likelihood comes from byte trigrams, fitted on labelled rows. A
first guess from the text alone is counted over the whole corpus, by declared
language and by host, so that each becomes evidence as good as it has proved:
a host's mixture is smoothed with that of all hosts with its address suffix,
and that with the mixture of the corpus. A text is accepted only if the known
languages explain it about as well as they do its language's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tickwright.llm import words as w
from tickwright.llm.stored import stored, stored_list
from tickwright.session import ship_package

#: Distinct texts of each language that a model is fitted on, about; a hash of the text chooses them.
FIT_TEXTS = 1_000
#: Hashed trigrams in a model.
GRAMS = 1 << 16
#: Rows that a smoothed mixture weighs as much as what it is smoothed with.
WEIGHT = 20.0
#: Trigrams overlap and repeat; each counts as this much independent evidence.
TEMPER = 0.2
#: Posterior that a text needs for its language to be accepted.
SURE = 0.5
#: Standard deviations that a text may fit its language worse than that language's own texts.
APART = 4.0
#: Log probability a letter that a text needs in any case, just over that of trigrams drawn at random.
CHANCE = 0.1 - float(np.log(GRAMS))


def _grams(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the three bytes at each place but separators, and each text's bounds; A-Z count as a-z."""
    data, bounds = w.text_bytes(batch.column(column))
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    x[(data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 128)] = 32
    padded = np.concatenate([[np.uint32(32)], x, [np.uint32(32)]])
    grams = ((padded[:-2] * np.uint32(0x9E3779B1) + x) * np.uint32(0x85EBCA6B) + padded[2:]) * np.uint32(0xC2B2AE35) >> np.uint32(16)
    return np.where(x == 32, GRAMS, grams).astype(np.int64), bounds


def _chosen(labelled: DataFrame, texts: int) -> DataFrame:
    """About ``texts`` distinct texts of each language, or all it has."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(texts) / F.col("count"))
    some = labelled.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang").where(F.pmod("hash", F.lit(1 << 40)) < F.col("share") * (1 << 40))
    return stored(some.groupBy("lang", "hash").agg(F.max("text").alias("text")).select("lang", "text"), "labelled-texts")


def fit(labelled: DataFrame, texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of labelled rows (text, lang), each trigram's log probability in them, and how well their own texts fit.

    All languages take part, each with about ``texts`` distinct texts. How a
    text fits is its mean log probability a letter under the others of its
    language: the last table has its mean and variance over the texts, and the
    variance inside them.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    chosen = _chosen(labelled, texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.blocks(batches):
            grams, bounds = _grams(batch, 1)
            langs, which = np.unique(np.array(batch.column(0).to_pylist()), return_inverse=True)
            of = np.repeat(which, np.diff(bounds))
            for k, lang in enumerate(langs):
                each = np.bincount(grams[of == k], minlength=GRAMS + 1)[:GRAMS]
                at = np.flatnonzero(each)
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(each[at], pa.int64())], ["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, lang = np.unique(np.array(counts.column(0).to_pylist(), dtype=object).astype(str), return_inverse=True)
    names = [str(x) for x in names]
    seen = np.full((len(names), GRAMS), 0.5)
    if names:
        seen[lang, counts.column(1).to_numpy()] += counts.column(2).to_numpy()
    shared = spark.sparkContext.broadcast((names, seen))

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen = shared.value
        totals = dict(zip(names, zip(seen, seen.sum(axis=1), strict=True), strict=True))
        for batch in w.blocks(batches):
            grams, bounds = _grams(batch, 1)
            rows = []
            for k, lang in enumerate(batch.column(0).to_pylist()):
                own, times = np.unique(grams[bounds[k]:bounds[k + 1]], return_counts=True)
                own, times = own[own < GRAMS], times[own < GRAMS]
                if len(own):
                    of, total = totals[lang]
                    logs = np.log((of[own] - times) / (total - times.sum()))
                    mean = np.average(logs, weights=times)
                    rows.append((lang, mean, np.average((logs - mean) ** 2, weights=times)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64()))], ["lang", "mean", "inside"])

    usual = chosen.mapInArrow(fits, "lang string, mean double, inside double").groupBy("lang").agg(F.avg("mean"), F.var_pop("mean"), F.avg("inside")).collect()
    table = np.zeros((len(names), GRAMS + 1), np.float32)
    table[:, :GRAMS] = np.log(seen / seen.sum(axis=1, keepdims=True))
    return names, table, np.array([r[1:] for r in sorted(usual)]).reshape(len(names), 3)


def _likelihoods(shared):
    """A mapping function: (evidence, text) to the text's log likelihood in each language, that with the best language for each trigram, and its letters."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in w.blocks(batches, 1 << 20):
            grams, bounds = _grams(batch, 1)
            scores, mixed = np.zeros((batch.num_rows, len(table))), np.zeros(batch.num_rows)
            sums = np.zeros(len(grams) + 1)
            for k, logs in enumerate([*table, table.max(axis=0, initial=-np.inf)] if len(table) else []):
                np.cumsum(logs[grams], dtype=np.float64, out=sums[1:])
                score = (sums[bounds[1:]] - sums[bounds[:-1]]) * TEMPER
                if k < len(table):
                    scores[:, k] = score
                else:
                    mixed = score
            letters = np.concatenate([[0], np.cumsum(grams != GRAMS)])
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(table), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(mixed), pa.array(letters[bounds[1:]] - letters[bounds[:-1]], pa.int64())], ["row", "scores", "mixed", "letters"])

    return rows


def _normal(scores: Column) -> Column:
    """Log scores as probabilities."""
    raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(raised, lambda p: p / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _counts(rows: DataFrame, by: str, size: int) -> DataFrame:
    """How the first guesses of each group divide among the languages."""
    sums = F.array(*(F.coalesce(F.sum(F.get("guess", F.lit(k))), F.lit(0.0)) for k in range(size)))
    return rows.where(F.col(by).isNotNull()).groupBy(by).agg(sums.alias(f"{by}_counts"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def _smoothed(counts: Column, prior: Column) -> Column:
    """Counts and a prior mixture as one mixture; the prior alone where there are no counts."""
    return F.when(counts.isNull(), prior).otherwise(F.zip_with(counts, prior, lambda n, p: (n + WEIGHT * p) / (_total(counts) + WEIGHT)))


def _fits(at: Column, usual: np.ndarray) -> Column:
    """Whether a text fits the language at a place as that language's own texts do.

    Passages in other known languages fit too, and a short text may vary more.
    """
    mean, between, inside = (F.get(F.array(*(F.lit(float(x)) for x in column)).cast("array<double>"), at) for column in usual.T)
    weight = F.col("letters") * TEMPER
    return (F.col("mixed") / weight >= mean - APART * F.sqrt(between + inside / weight)) & (F.get("scores", at) / weight >= CHANCE)


def identified(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], keys: list[str],
               host: Column | None = None, suffix: Column | None = None, declared: Column | None = None) -> DataFrame:
    """The language of each row of ``documents`` (with text): ``keys``, language, probability and accepted.

    ``host``, ``suffix`` (the end of its address) and ``declared`` (the
    language that the markup names) are further evidence; null says nothing.
    A row's own guess is left out of the host's mixture. A text without
    letters, or null, has no language and isn't accepted; nor is one whose
    language is less than ``SURE`` probable among those of the model, or that
    fits it too badly, as other languages and gibberish do. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    names, table, usual = model
    size = len(names)
    further = {"host": host, "suffix": suffix, "declared": declared}
    evidence = F.struct(F.struct(*keys).alias("keys"), *((F.lit(None) if c is None else c).cast("string").alias(name) for name, c in further.items()))
    rows = documents.select(evidence.alias("row"), "text")
    schema = StructType([rows.schema["row"], StructField("scores", ArrayType(DoubleType())), StructField("mixed", DoubleType()), StructField("letters", LongType())])
    rows = rows.mapInArrow(_likelihoods(spark.sparkContext.broadcast(table)), schema)
    rows = stored(rows.select("row.*", "scores", "mixed", "letters", _normal(F.col("scores")).alias("guess")), "language-scores")

    seen = rows.where("letters > 0")
    whole = seen.agg(*(F.sum(F.get("guess", F.lit(k))) for k in range(size))).first() if size else []
    whole = [(n or 0.0) + 1.0 for n in whole]
    mixture = F.array(*(F.lit(n / sum(whole)) for n in whole)).cast("array<double>")
    for name in further:
        rows = rows.join(_counts(seen, name, size), name, "left")
    others = F.zip_with("host_counts", "guess", lambda n, g: F.greatest(n - F.when(F.col("letters") > 0, g).otherwise(0.0), F.lit(0.0)))
    prior = _smoothed(others, _smoothed(F.col("suffix_counts"), mixture))
    everywhere = F.array(*map(F.lit, whole)).cast("array<double>")
    prior = F.when(F.col("declared_counts").isNull(), prior).otherwise(
        F.zip_with(prior, F.zip_with("declared_counts", everywhere, lambda n, all_: (n + 1) / (all_ + 1)), lambda p, d: p * d))
    rows = rows.withColumn("posterior", F.zip_with("scores", prior, lambda s, p: s + F.log(p)))
    rows = rows.withColumn("posterior", _normal(F.col("posterior")))
    best = F.array_max("posterior")
    at = (F.array_position("posterior", best) - 1).cast("int")
    known = (F.col("letters") > 0) & best.isNotNull()
    return rows.select("keys.*", F.when(known, F.get(F.array(*map(F.lit, names)).cast("array<string>"), at)).alias("language"),
                       F.when(known, best).alias("probability"), F.coalesce(known & (best >= SURE) & _fits(at, usual), F.lit(False)).alias("accepted"))


def document_languages(documents: DataFrame) -> DataFrame:
    """The language of every document (doc_id, text, lang, source), with its source as the host.

    The model is fitted on a sample of the rows whose lang is known.
    """
    return identified(documents, fit(documents), ["doc_id"], host=F.col("source"))


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every web page (page_id, url, html), with a model fitted on ``labelled`` (text, lang)."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"://(?:www\.)?([^/?#:]*)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))
    words = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;?", " ")
    pages = pages.select("page_id", host.alias("host"), declared.alias("declared"), words.alias("text"))
    return identified(pages, fit(labelled), ["page_id"], F.col("host"), F.substring_index("host", ".", -1), F.col("declared"))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language is accepted, with their own columns."""
    marked = document_languages(documents.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text"))))
    rejected = stored_list(marked.where("not accepted").select("doc_id.*").distinct(), "rejected")
    return documents.join(rejected.alias("r"),
                          documents["doc_id"].eqNullSafe(F.col("r.doc_id")) & (F.xxhash64(documents["text"]) == F.col("r.text")), "left_anti")
