import fnmatch
import random

from tickwright.llm.url_rules import GlobSet, judged_pages


def test_globs_against_fnmatch():
    rnd = random.Random(1)
    text = lambda n: "".join(rnd.choices("ab.", k=rnd.randint(0, n)))
    globs = ["**".join(text(5) for _ in range(rnd.randint(1, 4))) for _ in range(60)] + ["a" * 90 + "**"]
    texts = [text(12) for _ in range(400)] + ["a" * 91]
    found = GlobSet(globs).matches(texts)
    for k, glob in enumerate(globs):
        assert found[:, k].tolist() == [fnmatch.fnmatchcase(t, glob) for t in texts]


def test_verdicts(spark):
    # Addresses made up for this test.
    expected = {
        "https://A.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.net/a.example.org/es/": ("x.net", "/a.example.org/es/", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/DE/": ("shop.com", "/DE/", None, "allow"),
        "http://best-casino.net": ("best-casino.net", "", None, "block"),
        "http://shop.net/casino": ("shop.net", "/casino", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in expected], "url string, rule2 string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(pages).collect()} == expected
    assert judged_pages(pages.limit(0)).collect() == []
