"""Finds the phrases of each language whose words come together far more often than apart.

1. Runs of one word more at a time are counted by hash. A run takes part only
   if both runs of one word less inside it are frequent (a bit table of
   bounded size says so), which no frequent run fails. Tasks that hold a
   frequent run spell it.
2. The counts choose each language's best phrases, which are the candidates.
   Their number does not grow with the texts.
3. Candidates and the parts they are cut into go to every task as double-array
   tries. A task starts at all words of its texts at once, takes all places one
   word further at a time and counts the states reached. The sums over all
   tasks are exact counts of the words themselves, from which the scores
   and ranks follow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm import words as w
from tickwright.llm.stored import stored
from tickwright.llm.word_trie import WordTrie
from tickwright.session import ship_package

#: Candidates in one trie.
TRIE_PHRASES = 500_000
#: Bits of a table of frequent runs: 16 for each of them, up to this power of two.
MOST_BITS = 28
#: Hashes counted together in a task.
COUNTED = 1_000_000
#: Bytes of text that a task looks at together.
BLOCK = 1 << 20
#: Parts that each language is ranked in before their best are ranked together.
PARTS = 64

_BREAKS = np.frombuffer(b".,;:!?\x0a\x0b\x0c\x0d", dtype=np.uint8)
#: Words end at blanks, tabs and breaks.
_WORDS = w.word_flags(b" \t" + _BREAKS.tobytes())
_BREAK = ~w.word_flags(_BREAKS.tobytes())
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a block of texts: hashes, places, each one's text, and whether the next one follows in the same piece."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, bounds = w.text_bytes(texts)
        self.starts, self.ends, first = w.word_places(self.data, bounds, _WORDS)
        self.hashes = w.word_hashes(self.data, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts)
        self.followed = np.zeros(len(self.starts), dtype=bool)
        self.followed[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def spelled(self, at: int, length: int) -> bytes:
        """So many words from one on, in lower case with one space between."""
        return b" ".join(self.data[a:b].tobytes().lower() for a, b in zip(self.starts[at:at + length], self.ends[at:at + length], strict=True))


class _Frequent:
    """A bit table that holds all frequent runs, and few others."""

    def __init__(self, frequent: DataFrame) -> None:
        bits = min(MOST_BITS, max(16, (16 * frequent.count()).bit_length()))
        at = F.shiftright("hash", 6).bitwiseAND(F.lit((1 << bits - 6) - 1))
        rows = frequent.groupBy(at.alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
        self.table = np.zeros(1 << bits - 6, dtype=np.uint64)
        self.table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(6)) & np.uint64(len(self.table) - 1)
        return (self.table[at] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _runs(words: _Words, salts: np.ndarray, frequent: list[_Frequent], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where runs start that may be frequent, and their hashes.

    The tables filter the runs of their length; longer ones only need frequent parts.
    """
    at, hashes = np.arange(len(words.hashes)), w.mixed(words.hashes ^ salts[words.text])
    live = np.zeros(len(at) + 1, dtype=bool)
    for length in range(1, longest + 1):
        if length <= len(frequent):
            known = frequent[length - 1].may_hold(hashes)
            at, hashes = at[known], hashes[known]
        yield length, at, hashes
        live[:] = False
        live[at] = True
        on = words.followed[at] & live[at + 1]
        at = at[on]
        hashes = w.mixed(hashes[on] * _STEP + words.hashes[at + length]) if len(at) else hashes[:0]


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    """Numbers that keep the runs of different languages apart."""
    return batch.column(batch.schema.get_field_index("salt")).to_numpy().view(np.uint64)


def _hash_counts(shared, length: int):
    """A mapping function: texts to hashes of their runs of so many words, with counts."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [np.zeros(0, dtype=np.uint64)], 0
        for batch in w.blocks(batches, BLOCK):
            *_, (_, _, hashes) = _runs(_Words(batch.column(0)), _salts(batch), shared.value, length)
            parts.append(hashes)
            size += len(hashes)
            if size >= COUNTED:
                yield counted(parts)
                parts, size = [np.zeros(0, dtype=np.uint64)], 0
        yield counted(parts)

    return rows


def _spelled(shared):
    """A mapping function: texts to runs that may be frequent (lang, words, phrase, hash), once a task, and to numbers of words (lang, 0, null, n)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        seen = [np.zeros(0, dtype=np.uint64) for _ in frequent]
        for batch in w.blocks(batches, BLOCK):
            words, langs = _Words(batch.column(0)), batch.column(1).to_pylist()
            totals = Counter()
            for lang, n in zip(langs, np.bincount(words.text, minlength=len(langs)).tolist(), strict=True):
                totals[lang] += n
            out = [(lang, 0, None, n) for lang, n in totals.items()]
            for length, at, hashes in _runs(words, _salts(batch), frequent, len(frequent)):
                hashes, first = np.unique(hashes, return_index=True)
                known = seen[length - 1]
                place = np.searchsorted(known, hashes)
                new = np.append(known, np.uint64(0))[place] != hashes if len(known) else np.ones(len(hashes), dtype=bool)
                new |= place == len(known)
                seen[length - 1] = np.insert(known, place[new], hashes[new])
                out += [(langs[words.text[i]], length, words.spelled(i, length), h)
                        for i, h in zip(at[first[new]].tolist(), hashes[new].view(np.int64).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.string(), pa.int32(), pa.string(), pa.int64()))],
                                             ["lang", "words", "phrase", "number"])

    return rows


class _Phrases:
    """A trie of phrases, each after its language, with the numbers of its words."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows.column("id").to_numpy()
        salts = rows.column("salt").to_numpy().view(np.uint64)
        data, bounds = w.text_bytes(rows.column("phrase").combine_chunks())
        hashes, first = w.hashed_words(data, bounds, _WORDS)
        self.langs, lang = np.unique(salts, return_inverse=True)
        self.known, word = np.unique(hashes, return_inverse=True)
        lengths = np.diff(first)
        sequences = np.full((len(rows), 1 + int(lengths.max(initial=0))), -1)
        sequences[:, 0] = lang
        inside = np.arange(sequences.shape[1] - 1) < lengths[:, None]
        sequences[:, 1:][inside] = word
        self.trie = WordTrie(sequences)

    def count(self, words: _Words, salts: np.ndarray) -> np.ndarray:
        """How often each state is reached from any word of the texts."""
        lang = np.minimum(np.searchsorted(self.langs, salts), len(self.langs) - 1)
        begun = np.where(self.langs[lang] == salts, self.trie.step(np.zeros(len(salts), dtype=np.int32), lang), -1)
        number = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        number[self.known[number] != words.hashes] = -1
        at = np.arange(len(number))
        states, reached = begun[words.text], []
        while len(at):
            on = (states >= 0) & (number[at] >= 0)
            at, states = at[on], states[on]
            states = self.trie.step(states, number[at])
            at, states = at[states >= 0], states[states >= 0]
            reached.append(states)
            on = words.followed[at]
            at, states = at[on] + 1, states[on]
        return np.bincount(np.concatenate(reached), minlength=len(self.trie.base)) if reached else np.zeros(len(self.trie.base), dtype=np.int64)


def _phrase_counts(shared):
    """A mapping function: texts to the phrases of a trie that they hold (id, n), summed over the task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        total = np.zeros(len(phrases.trie.base), dtype=np.int64)
        for batch in w.blocks(batches, BLOCK):
            total += phrases.count(_Words(batch.column(0)), _salts(batch))
        each = total[phrases.trie.ends]
        yield pa.RecordBatch.from_arrays([pa.array(phrases.ids[each > 0]), pa.array(each[each > 0])], ["id", "n"])

    return rows


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language, and its number of words.

    ``texts`` has text, lang and salt, none null. Returns (lang, words,
    phrase, f) and (lang, n). Counts are those of 64-bit hashes.
    """
    spark = texts.sparkSession
    frequent, counted = [], None
    for length in range(1, longest + 1):
        counts = texts.mapInArrow(_hash_counts(spark.sparkContext.broadcast(frequent), length), "hash bigint, n bigint")
        counts = stored(counts.groupBy("hash").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent-runs")
        frequent = [*frequent, _Frequent(counts)]
        counts = counts.withColumn("words", F.lit(length))
        counted = counts if counted is None else counted.unionByName(counts)
    spelled = stored(texts.mapInArrow(_spelled(spark.sparkContext.broadcast(frequent)), "lang string, words int, phrase string, number bigint"), "spelled-runs")
    runs = spelled.where("words > 0").withColumnRenamed("number", "hash").distinct()
    return (stored(runs.join(counted, ["words", "hash"]).select("lang", "words", "phrase", "f"), "phrases"),
            spelled.where("words = 0").groupBy("lang").agg(F.sum("number").alias("n")))


def exact_counts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of the phrases (lang, phrase; without repeats) occurs in ``texts``: lang, phrase and f.

    A set of tries of up to ``TRIE_PHRASES`` phrases each takes one pass over
    the texts a trie. A phrase that doesn't occur has no row.
    """
    spark = texts.sparkSession
    phrases = stored(phrases.select("lang", "phrase", F.monotonically_increasing_id().alias("id")), "candidates")
    tries, sums = max(1, -(-phrases.count() // TRIE_PHRASES)), spark.createDataFrame([], "id bigint, f bigint")
    for k in range(tries):
        part = phrases.where(F.pmod(F.xxhash64("id"), F.lit(tries)) == k).select("id", "phrase", F.xxhash64("lang").alias("salt")).toArrow()
        if part.num_rows:
            counts = texts.mapInArrow(_phrase_counts(spark.sparkContext.broadcast(_Phrases(part))), "id bigint, n bigint")
            sums = sums.unionByName(stored(counts.groupBy("id").agg(F.sum("n").alias("f")), "phrase-sums"))
    return phrases.join(sums, "id").select("lang", "phrase", "f")


def _score() -> Column:
    return F.expr("cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")


def _ranked(rows: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their parts (head, tail) at the lowest-scoring cut, and its score."""
    each = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(each, F.lit(1), k), " ").alias("head"), F.array_join(F.slice(each, k + 1, F.col("words") - k), " ").alias("tail")))
    rows = phrases.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(cuts).alias("c")).select("lang", "phrase", "a", "c.*")
    parts = phrases.select("lang", "phrase", "f")
    rows = (rows.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"]))
    best = F.min(F.struct(_score().alias("score"), "k", "head", "tail"))
    return rows.groupBy("lang", "phrase", "a").agg(best.alias("b")).select("lang", "phrase", "a", "b.head", "b.tail", "b.score")


def _inner(phrases: DataFrame) -> DataFrame:
    """All runs of several words inside longer phrases, with the count of the most frequent one that holds them."""
    each = F.split("phrase", " ")
    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice(each, i, n), " "))))
    return phrases.where("words > 2").select("lang", F.explode(runs).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words most belong together.

    ``documents`` needs text and lang; a null lang counts as ``und``, a null
    text as empty. A-Z count as a-z. Texts are cut into pieces at ``.,;:!?``
    and line breaks, and those into words at blanks and tabs. Candidates are
    phrases of 2 to ``longest`` words that occur at least ``least`` times
    within pieces. A cut of a phrase into two scores 2,000,000 times its count
    over the sum of the parts' counts, rounded down; the lowest-scoring cut
    counts, the first of equal ones. A candidate is left out where a longer
    one that holds its words occurs at least ``inside`` per cent as often.

    Returns lang, rank (from 1), phrase, a (its count), l and r (those of the
    parts), n (all words of the language) and score, by falling score and
    count, then by the phrase's bytes. Repeated rows count each time. Other
    columns are ignored.
    """
    ship_package(documents.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    phrases, totals = frequent_phrases(texts, longest, least)
    rows = (_scored(phrases).join(_inner(phrases), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < inside * F.col("a").cast("decimal(20,0)"))))
    rows = _ranked(rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))), ["lang", "part"], top)
    best = stored(_ranked(rows, ["lang"], top).select("lang", "phrase", "head", "tail"), "best-phrases")

    counts = exact_counts(texts, best.select("lang", F.explode(F.array("phrase", "head", "tail")).alias("phrase")).distinct())
    for name, count in (("phrase", "a"), ("head", "l"), ("tail", "r")):
        best = best.join(counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count)), ["lang", name])
    return (_ranked(best.withColumn("score", _score()), ["lang"], top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
