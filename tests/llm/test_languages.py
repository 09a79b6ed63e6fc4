import random

from pyspark.sql import functions as F

from tickwright.llm import languages

# Letters made up for this test: each language draws its words from a few syllables.
SYLLABLES = {"aa": ["th", "er", "ing", "ou"], "bb": ["sch", "ei", "ung", "ö"], "cc": ["ci", "ón", "que", "os"]}


def text(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(3)
    draw = lambda n, words: [(i, text(rnd, lang := rnd.choice("abc") * 2, words), lang, f"s{lang[0]}") for i in range(n)]
    schema = "doc_id bigint, text string, lang string, source string"
    model = languages.fit(spark.createDataFrame(draw(200, 40), schema))
    held = draw(300, 6)
    odd = [(900, None, None, None), (901, "", "aa", "sa"), (902, "?! 12", "aa", "sa"), (903, "th " * 50_000, None, None), (None, "schei", "bb", "x")]
    found = languages.identified(spark.createDataFrame(held + odd, schema), model, ["doc_id"], host=F.col("source")).collect()
    assert len(found) == len(held) + len(odd)
    named = {r.doc_id: r for r in found}
    assert sum(named[i].language == lang for i, _, lang, _ in held) >= 0.98 * len(held)
    assert [named[i].language for i in (900, 901, 902, 903, None)] == [None, None, None, "aa", "bb"]
    assert [named[i].accepted for i in (900, 901, 902, 903)] == [False, False, False, True]


def test_host_and_markup_decide_short_texts(spark):
    rnd = random.Random(4)
    schema = "text string, lang string"
    labelled = spark.createDataFrame([(text(rnd, lang, 40), lang) for lang in SYLLABLES for _ in range(30)], schema)
    page = lambda i, lang, host, body: (i, f"http://{host}/{i}", f'<html lang="{lang}"><body>{body}</body></html>')
    rows = [page(i, "bb", "b.example.bb", text(rnd, "bb", 30)) for i in range(60)] + [page(i, "aa", "a.example.aa", text(rnd, "aa", 30)) for i in range(100, 160)]
    rows += [page(200, "bb", "b.example.bb", "x"), page(201, "aa", "a.example.aa", "x"), (202, None, None)]
    found = {r.page_id: r.language for r in languages.page_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), labelled).collect()}
    assert (found[200], found[201], found[202]) == ("bb", "aa", None)


def test_filter_keeps_rows_with_a_language(documents):
    docs = documents([(1, "some plain words here"), (2, None), (3, "..."), (3, "the other words"), (None, "more words")])
    kept = languages.in_known_language(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
    assert languages.in_known_language(docs.limit(0)).collect() == []


def test_other_languages_and_gibberish_are_not_accepted(spark):
    """All texts made up for this test."""
    rnd = random.Random(5)
    schema = "doc_id bigint, text string, lang string"
    model = languages.fit(spark.createDataFrame([(i, text(rnd, lang, 60), lang) for lang in SYLLABLES for i in range(60)] + [(0, "uvo iwu avo", "dd")], schema))
    drawn = lambda letters: " ".join("".join(rnd.choices(letters, k=6)) for _ in range(60))
    others = ["Это предложение написано на другом языке. " * 5, "这句话是用另一种语言写的。" * 9, drawn("bcdfghjklmnpqrstvwxz"), drawn("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
              " ".join("".join(rnd.choices(["ka", "lla", "ssi", "y"], k=3)) for _ in range(60))]
    own = [text(rnd, lang, 40) for lang in SYLLABLES for _ in range(20)]
    found = languages.identified(spark.createDataFrame([(i, x, None) for i, x in enumerate(others + own)], schema), model, ["doc_id"]).collect()
    assert [r.doc_id for r in found if not r.accepted] == list(range(len(others)))


def test_rare_languages_and_copies(spark):
    """One text of a language is enough to know it, and copies count once."""
    rnd = random.Random(6)
    rows = [(text(rnd, "aa", 20), "aa") for _ in range(300)] + [("copy of a text", "aa")] * 300 + [(text(rnd, "cc", 20), "cc")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert languages.fit(labelled, 20)[0] == ["aa", "cc"]
    chosen = languages._chosen(labelled, 20).collect()
    assert len({r.text for r in chosen}) == len(chosen) < 60
