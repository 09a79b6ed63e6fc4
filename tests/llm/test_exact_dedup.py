from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tickwright.llm import exact_dedup, fuse_filter


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 500, 30_000])
def test_filter_holds_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n + 50_000).astype(np.uint64)
    made = fuse_filter.build(keys[:n])
    assert made.may_hold(keys[:n]).all()
    assert made.may_hold(keys[n:]).mean() < 0.006
    assert n < 10_000 or len(made.cells) < 1.3 * n


# Texts made up for this test: copies within the halves and across them, nulls, and repeated rows.
ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (9, "a"), (12, "c"), (13, "c"), (14, "B"), (15, "a "), (20, "b"), (20, "b"), (None, "c"), (None, "alone"), (None, "alone")]


def test_every_row_gets_its_group(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 2)
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], sha256((t or "").encode()).hexdigest()) for i, t in ROWS]
    found = exact_dedup.equal_texts(*exact_dedup.halves(documents(ROWS))).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_one_row_of_each_text_stays(documents):
    docs = documents(ROWS)
    left = exact_dedup.distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "alone"), (5, ""), (9, "a"), (13, "c"), (14, "B"), (15, "a "), (20, "b")]
    assert exact_dedup.distinct_documents(docs.limit(0)).collect() == []
