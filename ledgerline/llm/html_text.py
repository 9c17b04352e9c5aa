"""Main text of web pages, by deducing each site's template from its pages.

Tags (told apart by their place in the page) and text blocks that occur equally often on each page
of a host share an occurrence vector and form an equivalence class. A class with tags that covers
most of the host's pages is part of the template the pages were filled into, and so are the texts
in it. The sections that most pages have once nest into one another; each is a slot for a page's own
text. The innermost one that takes more than half of the host's text, titles included, is the
article's slot. Menus, adverts, comments and the like within it are told by the tags around them. A
fixed text or a link that stands in one section with an article's own text belongs to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: Pages that a host needs for a template, at least.
LEAST_PAGES = 5

#: What is counted: elements, text blocks and sections that take text.
TAG, TEXT, SLOT = 0, 1, 2

#: Elements whose content is never shown as text.
UNSHOWN = "script|style|noscript|template|svg|iframe|title|textarea|select|object|canvas"
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same kind ends.
ENDED_BY_NEXT = set("p li dt dd tr td th option".split())
#: Elements that are parts of the section they stand in.
PARTS = INLINE | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote figure figcaption".split())
#: Parts that a menu or a list of comments is made of.
LISTS = set("ul ol dl table".split())
#: Elements, roles, and words in classes and ids, of what surrounds an article.
AROUND = set("nav header footer aside form menu button dialog head".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
MARKS = set("""
    ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice notices notification pager pagination popup promo promoted promotion recommended related replies reply
    respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget
""".split())

#: Words among these that are also given to what holds an article.
WRAPPERS = set("banner header masthead modal notice popup promo promoted promotion share sharing social toolbar topbar widget".split())


def token_pattern(attributes: str) -> re.Pattern:
    """A comment, an element that isn't shown, a tag or a text. It matches at every place, so that a
    page is read once from start to end; what is left open reaches to the end of the page."""
    return re.compile(
        rf"""<!--.*?(?:-->|\Z) | <(?P<unshown>{UNSHOWN})\b[^>]*+(?:>|\Z).*?(?:</(?P=unshown)\s*+>|\Z)
        | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{attributes})(?:>|(?P<open>\Z)) | <[!?][^>]*+(?:>|\Z) | (?P<text>[^<]++|<)""",
        re.DOTALL | re.IGNORECASE | re.VERBOSE)


TOKEN = token_pattern(r"""(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+""")
#: For the rest of a page from a tag whose quotes aren't closed.
UNQUOTED_TOKEN = token_pattern("[^>]*+")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)


class Element(NamedTuple):
    tag: str
    path: int  # hash of the tags and marks down to this element
    slot: int  # the same, with unmarked sections numbered among their siblings
    parent: int
    depth: int
    in_article: bool
    in_slot: bool
    around: bool
    surely_around: bool  # for another reason than a wrapper's name
    section: int


ROOT = Element("", 0, 0, 0, 0, False, False, False, False, 0)


class Block(NamedTuple):
    text: str
    place: Element
    element: int
    all_links: bool

    def key(self) -> int:
        """A hash of the text and its place."""
        return hashed(self.text, self.place.path)


def hashed(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), seed) >> 1


def tokens(page: str) -> Iterator[re.Match]:
    for m in TOKEN.finditer(page):
        if m["open"] is not None:
            yield from UNQUOTED_TOKEN.finditer(page, m.start())
            return
        yield m


class Page:
    """The elements and text blocks of a page, in order. Unclosed and stray tags are accepted.

    ``slot`` is the article's slot in the host's template: whatever holds it, it is no surrounding.
    """

    def __init__(self, page: str | None, slot: int | None = None):
        self.elements, self.blocks, self.slot = [ROOT], [], slot
        self.siblings, self.any_article = Counter(), False
        stack, sections, opened = [0], [0], Counter()  # sections: places in the stack of what is not inline
        text, links = [], []

        def close_block() -> None:
            joined = " ".join("".join(text).split())
            if joined:
                number = stack[sections[-1]]
                self.blocks.append(Block(joined, self.elements[number], number, "".join("".join(links).split()) == joined.replace(" ", "")))
            text.clear()
            links.clear()

        def close_from(place: int) -> None:
            for number in stack[place:]:
                opened[self.elements[number].tag] -= 1
            del stack[place:]
            while sections[-1] >= place:
                sections.pop()

        for m in tokens(page or ""):
            if m["text"]:
                part = html.unescape(m["text"])
                text.append(part)
                if any(self.elements[number].tag == "a" for number in stack[-4:]):
                    links.append(part)
            elif m["tag"] and m["open"] is None:
                tag = m["tag"].lower()
                if tag == "br":
                    text.append(" ")
                if tag not in INLINE:
                    close_block()
                if m["end"]:
                    if opened[tag]:
                        close_from(next(i for i in range(len(stack) - 1, 0, -1) if self.elements[stack[i]].tag == tag))
                elif tag not in VOID:
                    if tag in ENDED_BY_NEXT and self.elements[stack[sections[-1]]].tag == tag:
                        close_from(sections[-1])
                    self.elements.append(self.element(tag, m["attributes"], stack[-1]))
                    opened[tag] += 1
                    if tag not in INLINE:
                        sections.append(len(stack))
                    stack.append(len(self.elements) - 1)
        close_block()

    def element(self, tag: str, attributes: str, parent_number: int) -> Element:
        """The element that a start tag opens."""
        parent = self.elements[parent_number]
        found = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        marks = sorted(set(re.split(r"[^a-z]+", f"{found.get('class', '')} {found.get('id', '')}")) - {""})
        name, path, slot = ".".join([tag, *marks]), parent.path, parent.slot
        path = hashed(name, path)
        if tag not in PARTS:
            self.siblings[parent_number, name] += 1
            slot = hashed(name if marks else f"{name} {self.siblings[parent_number, name]}", slot)
        role = found.get("role", "")
        article = tag in ("article", "main") or role in ("main", "article")
        inside = parent.in_article or article
        told = MARKS.intersection(marks) if tag not in PARTS - LISTS and tag != "body" and not (article and not parent.in_article) else set()
        around = tag in AROUND or role in ROLES or "hidden" in found or bool(re.search(r"display\s*:\s*none", found.get("style", "")))
        if inside and role not in ROLES and (tag == "header" and not told - {"header"} or told == {"header"}):
            around, told = False, set()  # an article's own heading
        surely = parent.surely_around or around or bool(told - WRAPPERS)
        around = parent.around or around or bool(told)
        if article and not self.any_article:
            around, self.any_article = surely, True  # a page's first article may stand in a wrapper
        in_slot = parent.in_slot
        if tag not in PARTS and slot == self.slot:
            in_slot, around, surely = True, False, False
        return Element(tag, path, slot, parent_number, parent.depth + 1, inside, in_slot, around, surely,
                       parent.section if tag in PARTS else len(self.elements))

    def slots(self) -> Iterator[tuple[int, int, int, int]]:
        """Each section's slot and depth, and the characters and titles of its text that may be an
        article's."""
        chars, titles = [0] * len(self.elements), [0] * len(self.elements)
        for b in self.blocks:
            if not b.place.surely_around and not b.all_links:
                chars[b.element] += len(b.text)
                titles[b.element] += b.place.tag == "h1"
        for number in range(len(self.elements) - 1, -1, -1):
            e = self.elements[number]
            if number:
                chars[e.parent] += chars[number]
                titles[e.parent] += titles[number]
            if e.tag not in PARTS:
                yield e.slot, e.depth, chars[number], titles[number]


def main_text(page: str | None, template: set[int], slot: int | None = None) -> str:
    """The article's blocks, each on a line. ``template`` has the keys of the host's fixed texts and
    ``slot`` is where its template takes the article.

    Where the slot has an article or main element, or stands in one, its content is the article, fixed
    texts included. Elsewhere the article is in the slot's sections that hold text of the page's own,
    other than links; only fixed links in lists, as menus have them, are left out there. A page without
    any text of its own is a copy, which says nothing about the template, and is kept whole.
    """
    shown = [b for b in Page(page, slot).blocks if not b.place.around]
    article = [b for b in shown if b.place.in_article]
    filled = [b for b in shown if b.place.in_slot]
    if filled and not any(b.place.in_slot for b in article):
        shown, article = filled, []
    if not article:
        fixed = [b.key() in template for b in shown]
        own = [b for b, f in zip(shown, fixed) if not f]
        sections = {b.place.section for b in own if not b.all_links} or {b.place.section for b in own or shown}
        article = [b for b, f in zip(shown, fixed) if b.place.section in sections and not (own and f and b.all_links and b.place.tag == "li")]
    return "\n".join(b.text for b in article)


def templates(pages: DataFrame) -> DataFrame:
    """(host, template, slot): the keys of the texts that belong to each host's template, and the slot
    that it has for the article.

    Occurrence vectors are compared by a digest, so that a host's pages never meet in one task.
    A template text is on at least half of the host's pages, which bounds their number. Pages with
    the same content count once.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for host, page, text in batch.itertuples(index=False):
                parsed = Page(text)
                seen = Counter((e.path, TAG) for e in parsed.elements[1:])
                seen.update((b.key(), TEXT) for b in parsed.blocks)
                out += [(host, page, key, kind, n, 0, 0, 0) for (key, kind), n in seen.items()]
                slots = list(parsed.slots())
                times = Counter(slot for slot, *_ in slots)
                out += [(host, page, slot, SLOT, 1, *sums) for slot, *sums in slots if times[slot] == 1]
            yield pd.DataFrame(out, columns=["host", "page", "token", "kind", "n", "depth", "chars", "titles"])

    distinct = pages.select("host", F.xxhash64("html").alias("page"), "html").dropDuplicates(["host", "page"])
    seen = distinct.select("host", "page", "html").mapInPandas(
        counted, "host string, page long, token long, kind int, n long, depth long, chars long, titles long")
    sums = [F.count("*").alias("pages"), F.max("depth").alias("depth"), F.sum("chars").alias("chars"), F.sum("titles").alias("titles")]
    vectors = saved(seen.groupBy("host", "token", "kind").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), *sums)
                    .where(F.col("pages") >= LEAST_PAGES), "vectors")
    # the whole page is a slot too, so the greatest sums are those of all text
    hosts = vectors.groupBy("host").agg(*[F.max(c).alias(f"all_{c}") for c in ("pages", "chars", "titles")])
    common = vectors.join(hosts, "host").where("2 * pages >= all_pages")
    tags = common.where(F.col("kind") == TAG).select("host", "vector").distinct()
    texts = common.where(F.col("kind") == TEXT).join(tags, ["host", "vector"]).groupBy("host").agg(F.collect_set("token").alias("template"))
    # two slots with more than half of the text each are nested, so the deepest is the innermost
    slots = (common.where((F.col("kind") == SLOT) & F.expr("2 * chars > all_chars and 10 * titles >= 9 * all_titles"))
             .groupBy("host").agg(F.max_by("token", F.struct("depth", "token")).alias("slot")))
    return slots.join(texts, "host", "full")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a host in their url, and hosts with
    few pages, have no template; only the tags around a text tell there. Repeated rows stay.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    fixed = saved(templates(hosted.where("host <> '' and html is not null")), "templates")

    @F.pandas_udf("string")
    def text(html_: pd.Series, template: pd.Series, slot: pd.Series) -> pd.Series:
        known = [None if s is None else int(s) for s in slot]
        return pd.Series([main_text(h, set() if t is None else set(t.tolist()), s) for h, t, s in zip(html_, template, known)], dtype="object")

    return hosted.join(fixed, "host", "left").select("page_id", "url", text("html", "template", F.col("slot").cast("string")).alias("text"))
