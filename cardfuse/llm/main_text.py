"""Main text of web pages, without the templates of their sites.

A page is read into blocks of text and the elements around them, menus and adverts included. Elements
are hashed, Spark counts on how many different pages of a host each hash stands, and elements that
recur are removed:

* by their shape (tags and classes), since the words of menus, footers and adverts change from page to
  page. This holds outside the article, for elements named as a menu or the like, and for lists of links
  with a class of their own;
* by their text everywhere else. Headings, paragraphs and other lines of an article may recur in
  different articles ("Ingredients") and stay, unless they lie in a larger element that recurs or have a
  class of their own.

Copies of a page count once, and so does an article that several pages show, so a text that was published
many times is not mistaken for a template. What does not recur, as on sites of few pages, is then judged by
its marks: text outside a marked article goes, and so do elements that their tag, role or class names as
no main text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse.session import staged

# Different pages of one host on which an element must stand to count as template.
RECURRING = 5

# A tag that never ends takes the rest of the page, as in browsers, so no page is scanned more than once or twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
                  "thead tr ul".split())
# Elements that hold a line of text; inside an article they may recur.
LINES = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
# Elements that a new one of their kind closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DROPPED = frozenset("aside button dialog footer form head menu nav select".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NAMES = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
                  "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
WORDS = re.compile(r"[A-Za-z][a-z]*")
CLASS = re.compile(r"(?<![^\s\"'])class\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)


# Block hashes are combined as digits of a number to this base, modulo a prime.
BASE, PRIME = 0x1F3D5B79A2C4E687, (1 << 61) - 1


@dataclass(slots=True)
class Element:
    """An element and the blocks that it holds; ``article`` is the outermost article around it."""

    tag: str
    css: str
    parent: Element | None
    dropped: bool
    inside: bool
    article: Element | None
    start: int
    end: int = 0
    shapes: list[int] = field(default_factory=list)
    shape: int = 0
    holds_article: bool = False


class Block(NamedTuple):
    text: str
    element: Element | None
    linked: bool


def _is_dropped(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if not attrs or tag in ("html", "body", "main", "article"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attrs)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or values.get("role", "").lower() in ROLES:
        return True
    if "display:none" in values.get("style", "").replace(" ", "").lower():
        return True
    named = f"{values.get('class', '')} {values.get('id', '')}"
    # A line of an article is no advert for a name that only begins like one, such as "share-price".
    names = named.split() if in_article and tag in LINES else WORDS.findall(named)
    return any(w.lower() in NAMES for w in names)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little") % PRIME


def blocks(html: str | None) -> tuple[list[Block], list[Element]]:
    """The blocks of a page in order, and its block elements."""
    stack: list[Element] = []
    elements: list[Element] = []
    found: list[Block] = []
    parts: list[str] = []
    open_tags: Counter[str] = Counter()
    links, unlinked, past = 0, False, 0

    def end_block() -> None:
        nonlocal unlinked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, stack[-1] if stack else None, not unlinked))
            parts.clear()
        unlinked = False

    def close(first: int) -> None:
        """End the open elements from position ``first`` on."""
        nonlocal links
        if any(e.tag in BLOCK for e in stack[first:]):
            end_block()
        while len(stack) > first:
            e = stack.pop()
            e.end = len(found)
            links -= e.tag == "a"
            open_tags[e.tag] -= 1
            # Repeated children count once, so that menus of any length are alike.
            e.shape = _digest(f"{e.tag} {e.css} {e.shapes}")
            if stack:
                if not stack[-1].shapes or stack[-1].shapes[-1] != e.shape:
                    stack[-1].shapes.append(e.shape)
                stack[-1].holds_article |= e.holds_article or e.tag in ("article", "main")
            e.shapes = []

    html = html or ""

    def add(text: str) -> None:
        nonlocal unlinked
        parts.append(text)
        unlinked = unlinked or not links and not text.isspace()

    for m in TOKEN.finditer(html):
        if m.start() > past:
            add(html[past:m.start()])
        past = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if m["end"]:
            # A stray end tag, or one that would leave its article, closes nothing.
            for i in range(len(stack) - 1, -1, -1) if open_tags[tag] else ():
                if stack[i].tag == tag:
                    close(i)
                    break
                if stack[i].tag in ("article", "main", "body") and tag not in ("article", "main", "body", "html"):
                    break
        elif tag not in VOID and not m["attrs"].endswith("/"):
            closes = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCK else set())
            for i in range(len(stack) - 1, -1, -1) if any(open_tags[t] for t in closes) else ():
                if stack[i].tag in closes:
                    close(i)
                    break
                if stack[i].tag in BLOCK:
                    break
            around = stack[-1] if stack else None
            inside = bool(around and around.inside)
            css = CLASS.search(m["attrs"]) if m["attrs"] else None
            e = Element(tag, css[1] if css else "", around, bool(around and around.dropped) or _is_dropped(tag, m["attrs"], inside),
                        inside or tag in ("article", "main"), around and around.article, len(found))
            if tag == "article" and not e.article:
                e.article = e
            links += tag == "a"
            open_tags[tag] += 1
            stack.append(e)
            if tag in BLOCK:
                elements.append(e)
    if past < len(html):
        add(html[past:])
    end_block()
    close(0)
    return found, elements


def read_page(html: str | None) -> dict[str, object]:
    """What a page tells of its site, and the texts that may be its own.

    ``elements`` are hashes of all elements and blocks, each with the hash of the article or page that it stands
    in (``places``). ``texts`` has the page's blocks in order, NULL where marks tell that a block is no main text.
    ``removable`` are the hashes that remove the blocks from ``starts`` up to ``ends`` when they recur.
    """
    found, elements = blocks(html)
    dropped = [bool(b.element and b.element.dropped) for b in found]
    marked = any(b.element.inside for b, d in zip(found, dropped) if b.element and not d)
    kept = [not d and (not marked or b.element is not None and b.element.inside) for b, d in zip(found, dropped)]
    # Hash and number of the blocks up to each position; dropped ones leave both as they are. Likewise the unlinked ones.
    own = [_digest(b.text) for b in found]
    hashes, counts, unlinked, powers, page = [0], [0], [0], [1], 0
    for value, block, gone, keep in zip(own, found, dropped, kept):
        hashes.append(hashes[-1] if gone else (hashes[-1] * BASE + value) % PRIME)
        counts.append(counts[-1] + (not gone))
        unlinked.append(unlinked[-1] + (not block.linked))
        powers.append(powers[-1] * BASE % PRIME)
        page = (page * BASE + value) % PRIME if keep else page

    def whole(e: Element) -> int:
        return (hashes[e.end] - hashes[e.start] * powers[counts[e.end] - counts[e.start]]) % PRIME

    # A class that several lines share is the article's style and names none of them.
    shared = Counter((e.tag, e.css) for e in elements if e.article and e.tag in LINES)
    plain = {id(e) for e in elements if e.article and e.tag in LINES and (not e.css or shared[e.tag, e.css] > 1)}
    articles = {whole(e) for e in elements if e.article is e}
    seen: set[tuple[int, int]] = set()
    removable: set[tuple[int, int, int]] = set()
    for e in elements:
        if e.end == e.start:
            continue
        article = whole(e.article) if e.article else None
        if counts[e.end] > counts[e.start]:
            text = whole(e)
            # An element that holds nothing but the article stands for the article.
            seen.add((text, article if e.article else text if text in articles else page))
            if id(e) not in plain and text not in articles:
                removable.add((text, e.start, e.end))
        links = e.end - e.start > 1 and unlinked[e.end] == unlinked[e.start] and (e.css or not e.inside)
        if not e.holds_article and e.tag not in ("html", "body", "main", "article") and (e.dropped or links or marked and not e.inside):
            # Shapes are negative, texts are not.
            seen.add((-1 - e.shape, page))
            removable.add((-1 - e.shape, e.start, e.end))
    for i, (value, block, gone) in enumerate(zip(own, found, dropped)):
        if gone:
            continue
        e = block.element
        while e and e.tag not in BLOCK:
            e = e.parent
        article = e.article if e else None
        seen.add((value, whole(article) if article else page))
        if not (article and (id(e) in plain or e is article)) and value not in articles:
            removable.add((value, i, i + 1))
    columns = list(zip(*sorted(removable))) or [(), (), ()]
    return {"page": page, "texts": [b.text if keep else None for b, keep in zip(found, kept)],
            "removable": columns[0], "starts": columns[1], "ends": columns[2],
            "elements": [e for e, _ in seen], "places": [p for _, p in seen]}


def main_text(pages: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """``page_id, url, text, n_chars, n_template`` for every page.

    Blocks are in page order, one to a line, with single spaces; character references are decoded.
    A page without main text, or without HTML, has the empty text. An element is template when it
    stands on ``recurring`` different pages, or in as many articles, of its host; ``n_template`` counts the
    blocks that went for that reason. Pages without a URL share one host.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read_pages = pd.DataFrame([read_page(html) for html in batch["html"]], index=batch.index,
                                      columns=["page", "texts", "removable", "starts", "ends", "elements", "places"])
            yield pd.concat([batch[["page_id", "url"]], read_pages], axis=1)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    kept = pages.select("page_id", "url", "html")
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    parsed = staged(kept.mapInPandas(read, f"page_id {types['page_id']}, url string, page bigint, texts array<string>, removable array<bigint>, "
                                           "starts array<int>, ends array<int>, elements array<bigint>, places array<bigint>")
                    .withColumn("host", host), "pages")
    # Shapes come first in the sorted hashes of a page. The pages of a site share a few layouts.
    parsed = parsed.withColumn("layout", F.array_distinct(F.filter("removable", lambda e: e < 0)))
    template = staged(parsed.select("host", F.explode(F.arrays_zip("elements", "places")).alias("at"))
                      .select("host", F.col("at.elements").alias("element"), F.col("at.places").alias("place")).distinct()
                      .groupBy("host", "element").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= recurring).select("host", "element"),
                      "template")

    def that_recur(found: DataFrame, key: str, name: str) -> DataFrame:
        """One row per host and ``key`` with its elements that are template, none where there are none."""
        return staged(found.distinct().join(template, ["host", "element"]).groupBy("host", key).agg(F.collect_list("element").alias(name)), name)

    spans = F.arrays_zip("removable", "starts", "ends")

    def among(name: str, element: Column) -> Column:
        return F.coalesce(F.array_contains(name, element), F.lit(False))

    def cut(by: Column, start: Column, end: Column) -> Column:
        return F.exists(by, lambda s: (s["starts"] <= start) & (end <= s["ends"]))

    # Shapes are looked up per layout, and texts only where no shape removes them already. Both tables stay far
    # smaller than the pages, so that the texts of the pages need no shuffle.
    shapes = that_recur(parsed.select("host", "layout").distinct().select("host", "layout", F.explode("layout").alias("element")), "layout", "shapes")
    parsed = parsed.join(shapes, ["host", "layout"], "left")
    by_shape = F.filter(spans, lambda s: among("shapes", s["removable"]))
    # The one-element arrays keep the spans from being computed again for every element or text.
    others = F.transform(F.array(by_shape), lambda by: F.filter(spans, lambda s: (s["removable"] >= 0) & ~cut(by, s["starts"], s["ends"])))[0]
    lines = that_recur(parsed.select("host", "page", F.explode(others).alias("at")).select("host", "page", F.col("at.removable").alias("element")),
                       "page", "lines")

    def left(by: Column) -> Column:
        return F.filter("texts", lambda text, i: ~cut(by, i, i + 1))

    removed = F.filter(spans, lambda s: among("shapes", s["removable"]) | among("lines", s["removable"]))
    texts = F.transform(F.array(removed), left)[0]
    return (parsed.join(lines, ["host", "page"], "left")
            .select("page_id", "url", F.transform(F.array(texts), lambda t: F.struct(
                F.array_join(t, "\n").alias("text"), (F.size("texts") - F.size(t)).cast("bigint").alias("n_template")))[0].alias("found"))
            .select("page_id", "url", "found.text", F.length("found.text").cast("bigint").alias("n_chars"), "found.n_template"))
