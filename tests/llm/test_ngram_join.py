"""The n-gram join against all pairs of made-up texts, with the sets built in plain Python."""

import random
import re

import pytest

from tickwright.llm import ngram_join


def grams(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
    return runs or ({tuple(words)} if words else set())


def expected(rows, length, percent):
    sets = {i: grams(t, length) for i, t in rows}
    group = {i: i for i in sets}
    linked = {i: set() for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if not shared or 100 * shared < percent * len(sets[i] | sets[j]):
                continue
            if sets[i] != sets[j]:
                linked[i].add(frozenset(sets[j]))
            if group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(s), group[i], len(linked[i])) for i, s in sets.items()}


def made_up(seed):
    """Texts of 0 to 700 words: copies with a few words changed, a passage that many share, and odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeé", k=rnd.randint(1, 6)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a a a a a a", "x\x00y z w"]
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([3, 12, 60, 115, 130, 140, 400, 700]))]
        for _ in range(rnd.randint(1, 5)):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 60)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
        texts.append(" ".join(passage + base[:rnd.choice([1, 4, 30])]))
    return list(enumerate(texts))


@pytest.mark.parametrize(("length", "percent", "crowd", "grams_each"), [(3, 90, 64, 400_000), (5, 80, 2, 900)])
def test_all_pairs(documents, monkeypatch, length, percent, crowd, grams_each):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", grams_each)
    rows = made_up(length)
    found = ngram_join.similar_documents(documents(rows), length, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected(rows, length, percent)


def test_odd_rows(documents):
    text = "the same text in several rows of the table"
    found = ngram_join.similar_documents(documents([(None, text), (4, text), (4, text), (4, "another text"), (2, text)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (2, 2), (4, 2), (4, 2), (4, 4)]
    assert ngram_join.similar_documents(documents([])).collect() == []
