"""SimHash classes against all pairs of made-up texts, with the fingerprints built in plain Python."""

import random
import re

import pytest
import xxhash

from tickwright.llm import simhash


def fingerprint(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """The lowest id that each id's links reach, over all pairs."""
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("length", [3, 5])
def test_texts(documents, length):
    rnd = random.Random(length)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a a a a a a", "x\x00y  z\x0bw É", "É é ß"]
    for _ in range(12):
        base = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(rnd.choice([4, 80, 900]))]
        for _ in range(4):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = "other"
            texts.append(rnd.choice([" ", "\n", " \t "]).join(copy))
    prints = {i: fingerprint(t, length) for i, t in enumerate(texts)}
    found = simhash.similar_fingerprints(documents(list(enumerate(texts))), length).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == classes(prints)


@pytest.mark.parametrize("crowd", [2, 5, 32])
def test_links_connect_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rnd = random.Random(crowd)
    prints = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        seed = rnd.getrandbits(64)
        prints |= {seed ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for _ in range(20)}
        prints |= {seed ^ 1 << b for b in range(0, 64, 9)}
    prints = dict(enumerate(sorted(prints)))
    signed = {simhash._signed(p): i for i, p in prints.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "node bigint")).collect()
    group = {i: i for i in prints}
    for u, v in ((signed[r.u], signed[r.v]) for r in links):
        assert (prints[u] ^ prints[v]).bit_count() <= 3
        a, b = sorted((group[u], group[v]))
        group = {k: a if g == b else g for k, g in group.items()}
    assert group == classes(prints)


def test_odd_rows(documents):
    text = "the same text in several rows of the table"
    found = simhash.similar_fingerprints(documents([(None, text), (4, text), (4, text), (2, text), (3, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (2, 2), (3, 3), (4, 2), (4, 2)]
    assert simhash.similar_fingerprints(documents([])).collect() == []
