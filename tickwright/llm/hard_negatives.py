"""Mines hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Scores are exact inner products of whole numbers, at the speed of float32
matrix products. Each component is reduced modulo several small primes; the
products of 64 components modulo a prime stay below 2**24, which float32 holds
exactly. From its residues each score is put together in mixed radix.

Anchors are taken in chunks of bounded size that every task gets whole. A task
multiplies its rows with them block by block and keeps a few rows an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.stored import stored
from tickwright.session import ship_package

#: Moduli, each prime. Half of one, squared and times ``SPAN``, stays below 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Components whose products are summed before the next reduction.
SPAN = 64
#: Anchors that tasks get at once, and rows and anchors multiplied at once.
ANCHORS, ROWS, COLUMNS = 1 << 15, 1024, 2048

#: Stands for no score; lies below every score.
NONE = np.iinfo(np.int64).min


def moduli(limit: float) -> tuple[int, ...]:
    """The primes that tell apart all whole numbers up to ``limit``, of either sign."""
    if limit >= 2.0 ** 62:
        raise ValueError("the vectors' inner products may not fit 64 bits; use a smaller scale")
    product = 1
    for k, p in enumerate(PRIMES):
        product *= p
        if product > 2 * limit + 1:
            return PRIMES[:k + 1]
    raise AssertionError


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """x modulo p, between -p/2 and p/2."""
    x = np.remainder(x, p)
    return np.where(x > p // 2, x - p, x)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Whole numbers (rows, components) modulo each prime, as float32 (primes, rows, components)."""
    return np.stack([_centred(vectors, p).astype(np.float32) for p in primes])


def scores(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """The exact inner product of each row of a with each of b, given their residues."""
    total, radix = np.zeros((a.shape[1], b.shape[1]), dtype=np.int64), 1
    for k, p in enumerate(primes):
        rest = np.zeros(total.shape, dtype=np.int32)
        for at in range(0, a.shape[2], SPAN):
            rest = np.remainder(rest + (a[k, :, at:at + SPAN] @ b[k, :, at:at + SPAN].T).astype(np.int32), p)
        digit = _centred((rest - total % p) * pow(radix, -1, p), p)
        total += digit * np.int64(radix)
        radix *= p
    return total


def highest(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and values of each row's k highest scores, the first of equal ones first. Changes ``found``."""
    at, values, rows = [], [], np.arange(len(found))
    for _ in range(min(k, found.shape[1])):
        best = found.argmax(axis=1)
        at.append(best)
        values.append(found[rows, best])
        found[rows, best] = NONE
    return np.stack(at, axis=1), np.stack(values, axis=1)


class _Best:
    """For each of several keys, the k rows of highest score so far; the lowest ids of equal ones."""

    def __init__(self, keys: int, k: int) -> None:
        self.scores, self.ids, self.k = np.full((keys, k), NONE), np.zeros((keys, k), dtype=np.int64), k

    def add(self, at: slice, found: np.ndarray, ids: np.ndarray) -> None:
        """Takes scores (keys, rows) of rows in the order of their ids. Changes ``found``."""
        places, values = highest(found, self.k)
        values, names = np.concatenate([self.scores[at], values], axis=1), np.concatenate([self.ids[at], ids[places]], axis=1)
        order = np.lexsort((names, -np.maximum(values, NONE + 1)))[:, :self.k]
        self.scores[at], self.ids[at] = np.take_along_axis(values, order, 1), np.take_along_axis(names, order, 1)

    def rows(self, names: list[np.ndarray]) -> list[pa.Array]:
        """The keys' names, the ids and the scores of all rows kept."""
        key, place = np.nonzero(self.scores != NONE)
        return [pa.array(x) for x in (*(n[key] for n in names), self.ids[key, place], self.scores[key, place])]


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """A list column as whole numbers, with zeros after the end of shorter lists."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int, scale: float, primes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and residues of a few rows at a time, in the order of the ids."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            ids = part.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], part.column(1).to_numpy()[order], residues(_matrix(part.column(2), width, scale)[order], primes)


def _positives(shared, k: int):
    """A mapping function: rows (id, label, vector) to those of the anchors' labels that score highest (anchor, other, score)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, labels, known, *form = shared.value
        best = _Best(len(anchors), k)
        for ids, own, values in _blocks(batches, *form):
            for at in range(0, len(anchors), COLUMNS):
                some = slice(at, at + COLUMNS)
                found = scores(known[:, some], values, form[2])
                found[(labels[some, None] != own) | (anchors[some, None] == ids)] = NONE
                best.add(some, found, ids)
        yield pa.RecordBatch.from_arrays(best.rows([anchors]), ["anchor_id", "positive_id", "positive_score"])

    return rows


def _negatives(shared, pairs, k: int, low: int, high: int):
    """A mapping function: rows to those of other labels in each pair's window that score highest (pair, other, score)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, labels, known, *form = shared.value
        of, least, most = pairs.value
        best = _Best(len(of), k)
        for ids, own, values in _blocks(batches, *form):
            for at in range(0, len(anchors), COLUMNS):
                found = scores(known[:, at:at + COLUMNS], values, form[2])
                found[labels[at:at + COLUMNS, None] == own] = NONE
                for start in range(*np.searchsorted(of, [at, at + COLUMNS]), COLUMNS):
                    some = slice(start, min(start + COLUMNS, int(np.searchsorted(of, at + COLUMNS))))
                    each = found[of[some] - at]
                    each[(each < least[some, None]) | (each > most[some, None])] = NONE
                    best.add(some, each, ids)
        yield pa.RecordBatch.from_arrays(best.rows([np.arange(len(of))]), ["pair", "negative_id", "negative_score"])

    return rows


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k rows of each key with the highest scores, numbered from 1; the lowest ids of equal ones."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a window.

    ``vectors`` has vec_id (bigint), label (int) and embedding (an array of
    numbers); ``anchors`` is a condition on its rows. Components become
    floor(scale * x); a score is the inner product with the anchor. Higher
    scores come first, the lower vec_id of equal ones. The positives are the
    first ``positives`` other rows of the anchor's label. Negatives score from
    ``low`` to ``high`` per cent of the positive. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    A row takes no part if its vec_id, label or vector is null, or any
    component null or not finite. Shorter vectors count as if zeros followed.
    Rows with the anchor's vec_id are not its positives; of several anchors
    with one vec_id, that with the highest label and vector counts. Other
    repeated rows each count. Fewer rows are returned where there are no more.
    Scores that may not fit 64 bits raise an error. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    chosen = (rows.where(anchors).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), x.alias("embedding")).alias("row"))
              .groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))
    chosen = stored(chosen, "anchors")
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), x.alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, c: s + F.floor(c * scale).cast("double") ** 2)
    width, largest = rows.agg(F.max(F.size("embedding")), F.max(square)).first()
    form = (width or 0, scale, moduli((largest or 0.0) * 1.001 + 1))
    chunks, out = -(-chosen.count() // ANCHORS), None
    for chunk in range(max(1, chunks)):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, chunks))) == chunk).orderBy("vec_id").toArrow().combine_chunks()
        ids = part.column("vec_id").to_numpy()
        whole = part.column("embedding").combine_chunks() if part.num_rows else pa.array([], pa.list_(pa.float64()))
        known = spark.sparkContext.broadcast((ids, part.column("label").to_numpy(), residues(_matrix(whole, *form[:2]), form[2]), *form))
        found = rows.mapInArrow(_positives(known, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        pairs = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").orderBy("anchor_id", "positive_id").toArrow()
        anchor, score = pairs.column("anchor_id").to_numpy(), pairs.column("positive_score").to_numpy()
        least = np.array([-(-low * s // 100) for s in score.tolist()], dtype=np.int64)
        most = np.array([high * s // 100 for s in score.tolist()], dtype=np.int64)
        window = spark.sparkContext.broadcast((np.searchsorted(ids, anchor), least, most))
        found = rows.mapInArrow(_negatives(known, window, negatives, low, high), "pair bigint, negative_id bigint, negative_score bigint")
        names = spark.createDataFrame(pairs.append_column("pair", pa.array(np.arange(len(anchor)))))
        found = (_first(found, ["pair"], "negative_score", "negative_id", negatives).join(names, "pair")
                 .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
        found = stored(found, "negatives")
        out = found if out is None else out.unionByName(found)
    return out
