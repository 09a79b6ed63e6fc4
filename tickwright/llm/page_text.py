"""Extracts the main text of web pages with a template deduced from all pages of a host.

The tags of a host's pages are grouped by their occurrence vectors: how often
each comes on every page. A vector is summed up as one number, its product
with a hash of each page, so equal sums mean equal vectors and no vector is
ever held in one place. Tags with one vector that come at most once a page
form a valid class; nested by page order, the classes are the template, and
what lies between their tags are its slots. Slots that hold the same text on
every page belong to the template too. Of the other slots those of menus,
notices and the like are left out by their tags' names. The rest are the
article elements' slots and those beside them; whichever hold more text over
all pages of the host are its content. So a teaser in an article element does
not stand for the story next to it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import words as w
from tickwright.llm.stored import stored
from tickwright.session import ship_package

#: Elements whose content is never text.
RAW = "script|style|noscript|template|textarea|title|svg|iframe"
#: Elements made for main text.
ARTICLES = ("article", "main")
#: Elements without main text, wherever they stand.
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Words in the class, id or role of an element without main text.
LEFT_OUT_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent",
                  "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor",
                  "sponsored", "subscribe", "widget"}
#: Words that say nothing of what such an element holds.
PLACES = {"area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "global", "group", "icons", "inner", "items", "left", "link", "links",
          "list", "main", "module", "outer", "page", "panel", "post", "posts", "right", "row", "section", "site", "slot", "text", "top", "unit", "wrap", "wrapper"}
#: Elements that only mark words inside a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold others.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Pages of a host from which on equal text in a slot counts as the template's.
SAME_ON = 3

_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """A page as (kind, name, text): open and close tags with their names, and texts."""
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "text", "", page[at:m.start()]
        at = m.end()
        if tag := m["tag"]:
            tag = tag.lower()
            named = " ".join(" ".join(filter(None, x)) for x in _NAMED.findall(m["rest"])) if m["rest"] and not m["end"] else ""
            yield "close" if m["end"] else "open", tag, named.lower()
    if at < len(page):
        yield "text", "", page[at:]


def blocks_of(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks of text in page order, each with the elements around it: tags with their class, id and role.

    An end tag closes the innermost element of its name with all inside it, or
    nothing. Paragraphs hold no other blocks.
    """
    around: list[tuple[str, str]] = []
    path: tuple[str, ...] = ()
    text: list[str] = []
    for kind, tag, value in _pieces(page):
        if kind == "text":
            text.append(value)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if block := " ".join(html.unescape("".join(text)).split()):
            yield path, block
        text = []
        if kind == "open" and tag not in EMPTY:
            if around and around[-1][0] == "p":
                around.pop()
            around.append((tag, f"{tag} {value}".strip()))
        elif kind == "close" and any(t == tag for t, _ in around):
            while around.pop()[0] != tag:
                pass
        path = tuple(name for _, name in around)
    if block := " ".join(html.unescape("".join(text)).split()):
        yield path, block


def _names_no_text(name: str) -> bool:
    """Whether a class, id or role says that its element has no main text: ``share-box``, but not ``share-price``."""
    words = {x for x in re.split(r"[^a-z]+", name) if x}
    return not LEFT_OUT_NAMES.isdisjoint(words) and words <= LEFT_OUT_NAMES | PLACES


@lru_cache(1 << 14)
def _left_out(path: tuple[str, ...]) -> bool:
    """Whether an element around a block has no main text; a header counts outside an article only."""
    inside = False
    for element in path:
        tag, *names = element.split(" ")
        inside |= tag in ARTICLES
        if tag in LEFT_OUT or tag not in ("html", "body", *ARTICLES) and any(map(_names_no_text, names)) or tag == "header" and not inside:
            return True
    return False


def _in_article(path: tuple[str, ...]) -> bool:
    return any(element.split(" ")[0] in ARTICLES for element in path)


def _tag_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and element name, how often it comes, the text directly in it, and its place.

    A further row without a name has the lengths of the text in article
    elements and of that beside them.
    """
    for batch in w.blocks(batches, text="html"):
        rows = []
        for host, page, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen: dict[str, list] = {}
            for at, (kind, tag, value) in enumerate(_pieces(text or "")):
                if kind == "open" and tag not in INLINE and tag not in EMPTY:
                    seen.setdefault(f"{tag} {value}".strip(), [0, "", at])[0] += 1
            inside = beside = 0
            for path, block in blocks_of(text or ""):
                for name in path[-1:]:
                    if name in seen and seen[name][0] == 1:
                        seen[name][1] += block + "\n"
                if not _left_out(path):
                    if _in_article(path):
                        inside += len(block)
                    else:
                        beside += len(block)
            rows.append((host, page, None, inside, "", beside))
            rows += [(host, page, name, n, own, at) for name, (n, own, at) in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                         ["host", "page", "tag", "times", "own", "at"])


def templates(pages: DataFrame) -> DataFrame:
    """Each host's template: its valid classes of tags in page order, the tags whose slots never change, and whether articles hold its content.

    ``pages`` has host, page (a hash) and html. Tags on fewer than ``SAME_ON``
    pages, such as those with an id of their own page, are no part of it.
    """
    rows = pages.mapInArrow(_tag_counts, "host string, page bigint, tag string, times bigint, own string, at bigint")
    product = (F.col("times") * F.pmod("page", F.lit((1 << 31) - 1))).cast("decimal(38,0)")
    own = F.xxhash64("own")
    tags = stored(rows.groupBy("host", "tag").agg(
        F.sum(product).alias("vector"), F.max("times").alias("most"), F.count("*").alias("pages"), F.avg("at").alias("at"),
        (F.sum("times") >= F.sum("at")).alias("in_articles"),
        ((F.min(own) == F.max(own)) & (F.max(F.length("own")) > 0)).alias("same")), "page-tags")
    classes = tags.where(F.col("tag").isNotNull() & (F.col("most") == 1) & (F.col("pages") >= SAME_ON)).groupBy("host", "vector").agg(
        F.min("at").alias("at"), F.transform(F.sort_array(F.collect_list(F.struct("at", "tag"))), lambda x: x["tag"]).alias("tags"),
        F.collect_set(F.when(F.col("same"), F.col("tag"))).alias("fixed"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "tags", "fixed")))
    classes = classes.groupBy("host").agg(ordered.alias("classes")).select(
        "host", F.transform("classes", lambda c: c["tags"]).alias("classes"), F.flatten(F.transform("classes", lambda c: c["fixed"])).alias("fixed"))
    return tags.where("tag is null").select("host", "in_articles").join(classes, "host", "left")


def main_text(page: str, fixed: set[str], in_articles: bool) -> str:
    """The blocks of a page that fill the template's content slots, one a line; all others where those are empty."""
    inside, beside = [], []
    for path, block in blocks_of(page):
        if _left_out(path):
            continue
        if _in_article(path):
            inside.append(block)
        elif fixed.isdisjoint(path):
            beside.append(block)
    return "\n".join((inside or beside) if in_articles else (beside or inside))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.blocks(batches, text="html"):
        ids, urls, pages, fixed, in_articles = (c.to_pylist() for c in batch.columns)
        texts = [main_text(p or "", set(f or []), a) for p, f, a in zip(pages, fixed, in_articles, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extracted_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text and n_chars.

    White space inside a block is one space, blocks are joined by line breaks,
    and character references are decoded. A null or empty page has an empty
    text. Pages without a host share one template. Repeated rows keep their
    own rows; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", host.alias("host"))
    known = stored(templates(pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html")), "templates")
    filled = pages.join(known, "host", "left").select("page_id", "url", "html", "fixed", "in_articles")
    return filled.mapInArrow(_extract, "page_id bigint, url string, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))
