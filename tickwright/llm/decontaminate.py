"""Finds passages of benchmark items in training texts, to cut the passages or drop the documents.

The items' word windows are a small table next to the training texts. They go
to every task as one hash set with the windows' words. A task hashes every
window of its texts, looks it up and compares the words of each hit. Items
with more windows than one set may hold are taken in several sets, one after
the other over the same rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import words as w
from tickwright.llm.stored import stored
from tickwright.session import ship_package

#: Windows in one broadcast set; with their words some 100 MB at most for words of usual length.
SET_WINDOWS = 500_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(_FOLD[data[s:e]].tobytes() for s, e in zip(starts, ends, strict=True))


def _item_windows(length: int):
    """A mapping function: items to their windows (hash, number of words, the words, item)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.blocks(batches):
            data, bounds = w.text_bytes(batch.column(1))
            starts, ends, first = w.word_places(data, bounds, w.ALPHANUMERIC)
            hashes, found = w.word_hashes(data, starts, ends), []
            for i, item in enumerate(batch.column(0).to_pylist()):
                a, b = int(first[i]), int(first[i + 1])
                n = min(length, b - a)
                found += [(int(h.astype(np.int64)), n, _window_text(data, starts[a + k:a + k + n], ends[a + k:a + k + n]), item)
                          for k, h in enumerate(w.windows(hashes[a:b], n) if n else [])]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                                             ["hash", "words", "window", "item"])

    return rows


class _WindowSet:
    """Windows by hash, with a table of flags that most other hashes fail at once."""

    def __init__(self, rows: list) -> None:
        self.known = defaultdict(lambda: defaultdict(set))
        by_length = defaultdict(set)
        for r in rows:
            self.known[r.hash][bytes(r.window)].add(r.item)
            by_length[r.words].add(r.hash)
        self.hashes = {n: np.sort(np.array(list(x), dtype=np.int64).view(np.uint64)) for n, x in by_length.items()}
        self.known = {h: dict(x) for h, x in self.known.items()}

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, set]]:
        """Each window's text, first word, number of words and items, for windows whose words are the same."""
        words = w.word_hashes(data, starts, ends)
        for n, hashes in self.hashes.items():
            own = w.windows(words, n)
            flags = np.zeros(1 << 22, dtype=bool)
            low = np.uint64(len(flags) - 1)
            flags[hashes & low] = True
            at = np.flatnonzero(flags[own & low])
            at = at[np.isin(own[at], hashes)]
            text = np.searchsorted(first, at, "right") - 1
            inside = at + n <= first[text + 1]
            for i, t in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
                items = self.known[int(own[i].astype(np.int64))].get(_window_text(data, starts[i:i + n], ends[i:i + n]))
                if items:
                    yield t, i, n, items


def _scan(shared, text: str):
    """A mapping function: adds a set's hits to the rows' words_hit (runs of words: first, last + 1, bytes from, to) and items_hit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in w.blocks(batches, text=text):
            names = batch.schema.names
            data, bounds = w.text_bytes(batch.column(names.index(text)))
            starts, ends, first = w.word_places(data, bounds, w.ALPHANUMERIC)
            runs, items = (batch.column(names.index(x)).to_pylist() for x in ("words_hit", "items_hit"))
            touched = defaultdict(list)
            for t, i, n, found in known.hits(data, starts, ends, first):
                touched[t].append((i - int(first[t]), i - int(first[t]) + n))
                items[t] = items[t] | found if isinstance(items[t], set) else set(items[t]) | found
            for t, new in touched.items():
                merged = []
                for a, b in sorted([(x["first"], x["last"]) for x in runs[t]] + new):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                at = int(first[t])
                runs[t] = [{"first": a, "last": b, "start": int(starts[at + a] - bounds[t]), "stop": int(ends[at + b - 1] - bounds[t])} for a, b in merged]
            columns = dict(zip(names, batch.columns, strict=True))
            columns["n_words"] = pa.array(np.diff(first), pa.int64())
            columns["words_hit"] = pa.array(runs, batch.schema.field("words_hit").type)
            columns["items_hit"] = pa.array([sorted(x, key=str) for x in items], batch.schema.field("items_hit").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` (with text) and where each text holds windows of ``benchmark`` items (item_id, text).

    A window is ``length`` consecutive words of an item; an item of fewer is
    one window, and one without words none. Words are runs of ASCII letters
    and digits and of characters outside ASCII, without regard to the case of
    A-Z. Adds n_words, words_hit (the runs of words inside any window that
    occurs: first and last + 1 word, start and stop byte) and items_hit (the
    ids, as text in that order, of the items with an occurring window; items
    without an id still count in words_hit). A null text has no words and
    stays null. Columns of those names are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    windows = items.mapInArrow(_item_windows(length), "hash bigint, words int, window binary, item string").distinct()
    sets = max(1, -(-windows.count() // SET_WINDOWS))
    out = documents.withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "words_hit": F.array().cast("array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>"),
        "items_hit": F.array().cast("array<string>")})
    for k in range(sets):
        if k:  # a task never holds two sets
            out = stored(out, "scanned")
        part = windows.where(F.pmod("hash", F.lit(sets)) == k).collect()
        out = out.mapInArrow(_scan(spark.sparkContext.broadcast(_WindowSet(part)), "text"), out.schema)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside windows), n_items, items_sha256 and contaminated.

    See :func:`benchmark_passages`. items_sha256 is the digest of the ids of
    the items found, in text order with commas between.
    """
    found = benchmark_passages(documents.select("doc_id", "text"), benchmark, length)
    named = F.filter("items_hit", lambda i: i != "")
    hit = F.aggregate("words_hit", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(named).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", named), 256).alias("items_sha256"), (F.size("words_hit") > 0).alias("contaminated"))


def _with_own_columns(documents: DataFrame, benchmark: DataFrame, length: int) -> tuple[DataFrame, dict[str, str]]:
    """:func:`benchmark_passages` with the documents' own columns of its names under other names, and those names."""
    clashing = {c: f"own {c}" for c in ("n_words", "words_hit", "items_hit") if c in documents.columns}
    return benchmark_passages(documents.withColumnsRenamed(clashing), benchmark, length), {v: k for k, v in clashing.items()}


def without_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    found, own = _with_own_columns(documents, benchmark, length)
    return found.where(F.size("words_hit") == 0).drop("n_words", "words_hit", "items_hit").withColumnsRenamed(own).select(documents.columns)


def without_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """All documents, with every run of words that lies in a benchmark window cut out of the text."""
    found, own = _with_own_columns(documents, benchmark, length)
    data = F.encode("text", "utf-8")
    cut = F.aggregate("words_hit", F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).cast("bigint").alias("at")), lambda s, r: F.struct(
        F.concat(s["kept"], F.substring(data, (s["at"] + 1).cast("int"), (r["start"] - s["at"]).cast("int"))).alias("kept"), r["stop"].alias("at")))
    rest = F.concat(cut["kept"], F.substring(data, (cut["at"] + 1).cast("int"), F.octet_length("text")))
    return found.withColumn("text", F.when(F.size("words_hit") > 0, F.decode(rest, "utf-8")).otherwise(F.col("text"))).drop("n_words", "words_hit", "items_hit").withColumnsRenamed(own).select(documents.columns)

