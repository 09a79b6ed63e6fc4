"""Collocations against counts in plain Python, over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickwright.llm import collocations as c
from tickwright.llm.word_trie import WordTrie


def expected(rows, longest, least, inside, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            longer = [f for (other, x), f in counts.items() if other == lang and f >= least and len(x) > len(words)
                      and any(x[i:i + len(words)] == words for i in range(len(x)))]
            if not any(100 * f >= inside * a for f in longer):
                found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out = []
    for lang in totals:
        best = sorted(r for r in found if r[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (_, s, a, p, l, r) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize(("trie", "longest", "top"), [(500_000, 4, 2000), (40, 3, 7)])
def test_all_phrases(spark, monkeypatch, trie, longest, top):
    monkeypatch.setattr(c, "TRIE_PHRASES", trie)
    rnd = random.Random(top)
    vocabulary = ["of", "The", "the", "new", "york", "city", "É", "é", "a\x0b", "x\x00y", "ß-"]
    rows = [("en", None), (None, ""), ("en", " \t\n"), (None, "new york city " * 9), ("und", "New\tYork  city. " * 9)]
    for _ in range(60):
        text = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rnd.randint(1, 60)))
        rows += [(rnd.choice(["en", "en", "de", None]), text)] * rnd.choice([1, 1, 3])
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = c.collocations(table, longest=longest, least=5, top=top).collect()
    assert sorted(map(tuple, found)) == expected(rows, longest, 5, 80, top)
    assert len(found) > 20


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_holds_its_sequences_only():
    rnd = np.random.default_rng(3)
    size = 3_000_000
    popular = rnd.integers(0, size, 30)
    rows = {tuple(rnd.choice(popular) if rnd.random() < 0.6 else rnd.integers(0, size) for _ in range(rnd.integers(1, 5))) for _ in range(5000)}
    rows = sorted(tuple(map(int, r)) for r in rows)
    trie = WordTrie(np.array([r + (-1,) * (4 - len(r)) for r in rows]))
    assert len(set(trie.ends.tolist())) == len(rows)
    prefixes = {r[:k] for r in rows for k in range(1, 5)}
    for r, end in zip(rows, trie.ends.tolist(), strict=True):
        state = np.zeros(1, dtype=np.int32)
        for k, word in enumerate(r):
            other = int(rnd.choice(popular))
            assert (trie.step(state, np.array([other]))[0] >= 0) == (r[:k] + (other,) in prefixes)
            state = trie.step(state, np.array([word]))
        assert state[0] == end
