"""Hard negatives against a search of all rows in plain Python, over made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import hard_negatives as h

FIELDS = "vec_id bigint, embedding array<float>, label int, rank int, pair string"


def expected(rows, scale=256):
    rows = [(i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, x, label in rows:
        if anchor % 5 == 0:
            each = sorted((-sum(a * b for a, b in zip(x, y)), other, own) for other, y, own in rows if other != anchor)
            for score, positive, _ in [r for r in each if r[2] == label][:5]:
                fits = [(s, i) for s, i, own in each if own != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
                out |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize(("size", "anchors"), [(1.0, 1 << 15), (300_000.0, 9)])
def test_all_rows(spark, monkeypatch, size, anchors):
    monkeypatch.setattr(h, "ANCHORS", anchors)
    rnd = random.Random(7)
    rows = [(i, [round(rnd.gauss(0.3, 1), 1) * size for _ in range(rnd.choice([3, 3, 2]))], rnd.randint(0, 3)) for i in range(120)]
    rows += [(200 + i, [size, 0.5 * size, 0.0], i % 2) for i in range(12)]  # ties
    rows += [(300, None, 1), (305, [1.0, None], 1), (310, [float("nan")], 1), (315, [float("inf")], 0), (320, [1.0], None), (325, [], 1), (None, [1.0], 1)]
    table = spark.createDataFrame([(*r, 9, "x") for r in rows], FIELDS)
    found = h.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows)) > 100


def test_exact_products():
    rnd = np.random.default_rng(1)
    for top, width in ((90, 64), (10_000, 200), (2**27, 64)):
        a, b = (rnd.integers(-top, top, (9, width)) for _ in range(2))
        primes = h.moduli(float(top) ** 2 * width)
        assert (h.scores(h.residues(a.astype(float), primes), h.residues(b.astype(float), primes), primes) == a @ b.T).all()


def test_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, 1, "x")], FIELDS)
    assert h.hard_negatives(table, F.lit(False)).collect() == []
    assert h.hard_negatives(table.limit(0), F.lit(True)).collect() == []
