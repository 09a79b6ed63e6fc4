import re
from hashlib import sha256

from tickwright.llm import decontaminate

# Texts made up for these tests.
ITEMS = [(3, "The quick brown fox jumps over the lazy dog, and then it sleeps"), (20, "One-two THREE"), (None, "zebra crossing ahead"),
         (5, ""), (6, None), (7, "é è"), (3, "a second text of item three that has ten words in it all told")]
TEXTS = [(1, "see: the QUICK brown fox; jumps over the lazy dog and then. It sleeps well"), (2, None), (3, "\n"), (4, "one two. three one two three four"),
         (5, "the quick brown fox jumps over the lazy cat and then it sleeps"), (6, "a zebra crossing ahead é-è"), (6, "one two"), (7, "one two three " * 9000)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, length=10):
    own, hit, items = words(text), set(), set()
    for item, t in ITEMS:
        known = words(t)
        n = min(length, len(known))
        runs = {tuple(known[i:i + n]) for i in range(len(known) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in runs:
                hit |= set(range(i, i + n))
                items |= {str(item)} if item is not None else set()
    return len(own), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_windows_against_plain_python(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for in_a_set in (500_000, 3):
        monkeypatch.setattr(decontaminate, "SET_WINDOWS", in_a_set)
        found = decontaminate.contamination(documents(TEXTS), benchmark).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found) == sorted((i, *expected(t)) for i, t in TEXTS)


def test_own_columns_stay(spark):
    table = spark.createDataFrame([(1, "one two three four", 5, "x"), (2, "other", 6, None)], "doc_id bigint, text string, n_words int, items_hit string")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert [tuple(r) for r in decontaminate.without_contaminated(table, benchmark).collect()] == [(2, "other", 6, None)]
    assert [tuple(r) for r in decontaminate.without_passages(table, benchmark).collect()] == [(1, " four", 5, "x"), (2, "other", 6, None)]


def test_cutting_and_dropping(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(TEXTS)
    cut = decontaminate.without_passages(docs, benchmark)
    assert cut.columns == docs.columns
    texts = sorted((r.doc_id, r.text) for r in cut.collect() if r.text is not None)
    assert {(1, "see:  well"), (3, "\n"), (4, " four"), (6, "a "), (6, "one two")} < set(texts)
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]
    assert decontaminate.without_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
