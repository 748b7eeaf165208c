"""The main text of web pages by composite text density.

Each element's density is its characters per tag, lowered by the share that stands in links.  The sum
of its children's densities tells a body of text from a frame that only holds one.  The
element with the largest sum is chosen, among those at least as dense as the thinnest element
between the page's densest one and its body.  What belongs to it stands beside it: the rest of a marked article, or
of an element that mostly holds text as dense, and other such parts of the body.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+>|[^>]*>)|<[!?][^>]*>|</?[a-zA-Z][^>]*\Z""", re.DOTALL
)
# Elements without content, elements whose content is not markup, and elements inside a line of text.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strong sub sup time tt u var wbr".split()
)
# What is no part of an article, by element and by whole names in class, id or role.
ASIDE = frozenset("nav header footer aside form button select dialog menu head".split())
NAMES = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
NAMED = r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*\s)?)?%s(?![^\s"'/>])"""
ASIDE_NAMES = re.compile(NAMED % f"{NAMES}(?:[-_]+{NAMES})*", re.IGNORECASE)
COMMENTS = re.compile(NAMED % "comments?", re.IGNORECASE)
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3"])
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
INSIDE_PARAGRAPH = INLINE | EMPTY | {"button", "select", "option"}


class _Element:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "first", "last", "own", "articles", "start")

    def __init__(self, tag: str, parent: _Element | None, first: int, start: int | None = None):
        self.start = start  # where the page has it, if it may be an aside
        self.articles = int(tag in ARTICLE)
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.children: list[_Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.own = 0


def ends_before(tag: str, following: str) -> bool:
    """Whether an element without an end tag ends where ``following`` starts."""
    return tag in CLOSED_BY_BLOCK and following not in INSIDE_PARAGRAPH or tag == following and tag in CLOSED_BY_SAME


def may_hold_article(tag: str, attributes: str) -> bool:
    """Whether an aside may be a frame around the article.  Comments are not, though often longer than it."""
    return (tag == "form" or tag not in ASIDE) and tag not in INLINE | EMPTY and not COMMENTS.search(attributes)


def _parse(page: str, frames: set[int] | None) -> tuple[_Element, list[str]]:
    """The tree of block elements outside asides, and its lines of text in page order.  Asides that start at
    ``frames`` are part of the tree; with None, all that may hold an article are."""
    root = at = _Element("body", None, 0)
    blocks: list[str] = []
    line: list[str] = []
    aside: list[str] = []  # open elements from an aside inward
    links = position = 0
    open_tags: Counter[str] = Counter()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)
            at.own += len(text)

    def close(to: _Element) -> None:
        nonlocal at
        end_line()
        while at is not to:
            at.last = len(blocks)
            open_tags[at.tag] -= 1
            at = at.parent

    def add_text(text: str) -> None:
        if text and not aside:
            line.append(text)
            if links:
                at.link_chars += len(text.strip())

    while token := TOKEN.search(page, position):
        add_text(page[position : token.start()])
        position = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag in RAW and not closing:
            found = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = found.end() if found else len(page)
            continue
        if aside and closing and tag not in aside and tag not in INLINE and open_tags[tag]:
            aside.clear()  # the end of an element around an aside ends the aside
        elif aside and not closing and ends_before(aside[-1], tag):
            aside.pop()
        if aside:
            if closing and tag in aside:
                while aside.pop() != tag:
                    pass
            elif not closing and tag not in EMPTY:
                aside.append(tag)
            continue
        own_header = tag == "header" and any(open_tags[a] for a in ARTICLE)
        is_aside = not closing and tag not in ARTICLE and tag not in ("body", "html")
        is_aside = is_aside and (tag in ASIDE and not own_header or ASIDE_NAMES.search(token[3]))
        framing = is_aside and may_hold_article(tag, token[3]) and (frames is None or token.start() in frames)
        if is_aside and not framing:
            if tag not in INLINE:
                end_line()
            if tag not in EMPTY:
                aside.append(tag)
            continue
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            at.tags += not closing
            at.link_tags += tag == "a" and not closing
        elif closing:
            found = at
            while open_tags[tag] and found.tag != tag:
                found = found.parent
            if open_tags[tag]:
                close(found.parent)
            else:
                end_line()
            links = 0
        elif tag in EMPTY or tag in ("html", "body"):
            end_line()
        else:
            end_line()
            if at.tag in CLOSED_BY_BLOCK or at.tag == tag and tag in CLOSED_BY_SAME:
                close(at.parent)
            at = _Element(tag, at, len(blocks), token.start() if framing else None)
            at.parent.children.append(at)
            open_tags[tag] += 1
    add_text(page[position:])
    close(root)
    root.last = len(blocks)
    return root, blocks


def _elements(page: str, frames: set[int] | None) -> tuple[list[_Element], list[str]]:
    """All elements of the tree, the root first, with their counts, and the lines of text."""
    root, blocks = _parse(page, frames)
    elements = [root]
    for x in elements:
        elements += x.children
    for x in reversed(elements):
        x.chars += x.own
        x.tags += 1
        if x.parent:
            for name in ("chars", "tags", "link_chars", "link_tags", "articles"):
                setattr(x.parent, name, getattr(x.parent, name) + getattr(x, name))
    return elements, blocks


def _frames(elements: list[_Element]) -> set[int]:
    """Where those asides start that hold most of the page's text outside links, and an article if the page marks any."""
    root = elements[0]
    most = (root.chars - root.link_chars) / 2
    asides = (x for x in elements if x.start is not None and (x.articles or not root.articles))
    return {x.start for x in asides if x.chars - x.link_chars > most}


def extract_main_text(page: str) -> str:
    """The article's lines, joined by newlines; ``''`` if the page has no text."""
    elements, blocks = _elements(page, None)
    if any(x.start is not None for x in elements):
        elements, blocks = _elements(page, _frames(elements))
    root = elements[0]
    if not root.chars:
        return ""
    link_share = root.link_chars / root.chars

    def density(x: _Element) -> float:
        if not x.chars:
            return 0.0
        plain = max(1, x.chars - x.link_chars)
        base = log(x.chars / plain * x.link_chars + link_share * x.chars + e)
        odds = x.chars / max(1, x.link_chars) * x.tags / max(1, x.link_tags)
        return x.chars / x.tags * max(0.0, log(odds + 1) / log(base + 1))

    dense = {id(x): density(x) for x in elements}
    # An element's own text counts like a child with one tag.
    summed = {id(x): sum(dense[id(c)] for c in x.children) + (dense[id(x)] if x.own else 0) for x in elements}
    path = at = max(elements, key=lambda x: dense[id(x)])
    least = dense[id(path)]
    while at := at.parent:
        least = min(least, dense[id(at)])
    best = max((x for x in elements if dense[id(x)] >= least), key=lambda x: summed[id(x)])

    densest = dict(dense)  # of each element and all inside it
    for x in reversed(elements[1:]):
        densest[id(x.parent)] = max(densest[id(x.parent)], densest[id(x)])

    def belongs(x: _Element) -> bool:
        return densest[id(x)] >= least or x.tag in HEADINGS

    marked = best
    while marked and marked.tag not in ARTICLE:
        marked = marked.parent
    best = marked or best
    while best.parent not in (None, root) and not marked:
        if sum(x.chars for x in best.parent.children if belongs(x)) * 2 <= best.parent.chars:
            break
        best = best.parent
    parts = [x for x in root.children if belongs(x)] if best.parent is root and not marked else [best]
    return "\n".join(line for x in parts for line in blocks[x.first : x.last])


@F.arrow_udf(StringType())
def main_text(page: pa.Array) -> pa.Array:
    return pa.array([extract_main_text(p.as_py() or "") for p in page], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.
    Null and empty pages, and pages without an article, give an empty text."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
