import pytest

from tickwright.llm.page_text import extracted_pages, main_text, templates

# Pages made up for this test.
TEXT = "A &amp; B&nbsp;&lt;tag&gt;<br>next   line</p><p>second <b>bold</b>er"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>
<header class="top">Site</header><nav><ul><li><a href="/x">menu</a></li></ul></nav><!-- <p>no --><div class="ad">buy</div>
<article><h1>Title {0}</h1><p><b>Lead {0}<br><p>TEXT</p><form><p>mail</p></form><aside>see also</aside><section id="comments"><p>me too</p></section></article>
<div class="cookie-notice">We use cookies</div><footer>&copy; me</footer>""".replace("TEXT", TEXT)
PLAIN = "<html><body><div id='welcome'>Welcome to us</div><div id='story'><p>Story {0}</p><p>More</p></div><div class='sidebar'>side</div></body></html>"


@pytest.fixture
def found(spark):
    rows = [(i, f"http://a.com/{i}", ARTICLE.replace('{0}', str(i))) for i in range(4)] + [(10 + i, f"http://B.com/{i}", PLAIN.replace('{0}', str(i))) for i in range(4)]
    rows += [(20, "http://c.com", None), (21, None, ""), (22, None, "just text < 5"), (23, "http://d.com", "<p>one<p>two</div><!-- open"), (23, "http://d.com", "<p>one<p>two</div><!-- open")]
    return extracted_pages(spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")).collect()


def test_main_text(found):
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 13
    assert texts[2] == "Title 2\nLead 2\nA & B <tag> next line\nsecond bolder"
    assert texts[11] == "Story 1\nMore"
    assert [texts[i] for i in (20, 21, 22, 23)] == ["", "", "just text < 5", "one\ntwo"]
    assert all(r.n_chars == len(r.text) for r in found)


def test_tags_of_single_pages_are_no_part_of_the_template(spark):
    rows = [("a.com", i, f"<body><div id='top'>Hello</div><article id='post-{i}'>Story {i}</article></body>") for i in range(50)]
    found = templates(spark.createDataFrame(rows, "host string, page bigint, html string")).first()
    assert sorted(tag for tags in found.classes for tag in tags) == ["body", "div top"] and found.fixed == ["div top"]


def test_the_template_finds_the_story(spark):
    """The story stands beside an article element with a teaser; one page has a long teaser and a short story."""
    page = "<body><h1>News</h1><div id='story'><p>{0}</p></div><article class='teaser'><p>Read on: {1}</p></article></body>"
    rows = [(i, f"http://e.com/{i}", page.format(f"Story {i} " + "and so on " * (30 if i else 1), "more " * (2 if i else 20))) for i in range(5)]
    found = {r.page_id: r.text for r in extracted_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(found[i].split("\n")[-1] == f"Story {i} " + " ".join(["and so on"] * (30 if i else 1)) and "Read on" not in found[i] for i in range(5))


def test_one_word_of_a_name_is_not_enough():
    page = "<article><p>a</p><div class='share-price'>b</div><div class='share-buttons'>c</div><div id='related-work'>d</div><div class='x related'>e</div></article>"
    assert main_text(page, set(), True) == "a\nb\nd"
