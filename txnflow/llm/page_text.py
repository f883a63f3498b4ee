"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the further they are, and an element's points shrink with the
share of its text that lies in links.  The best element is kept together with
siblings that are not mostly links, or the whole ``article`` or ``main`` element
around it with siblings that score well.  Menus, page headers and footers, sidebars, notices, adverts, forms and
reader comments are left out wherever they stand, told by their tag, role,
class or id.

White space inside a block becomes one space and blocks are joined by one
space.  Character references are decoded.  A null, empty or tag-only page gives
an empty text; unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txnflow.llm.text_arrays import slices
from txnflow.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*+>", re.I | re.S)
# elements whose text runs on within the block around them
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset("nav header footer aside form button dialog menu head".split())
_SKIPPED_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b", re.I)
_NAMED = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adbox|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended"
    r"|comments?|commentlist|disqus|replies|respond|widget|toolbar|pagination|pager|skip)(?:$|[\s_-])", re.I)
# An id names furniture only as a whole: "sidebar-left" does, a heading's "related-work" or "side-effects" doesn't.
_SKIPPED_IDS = re.compile(
    r"(?:site|page|main|top|bottom|left|right)?[_-]?(?:ads?|advert\w*|adbox|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu\w*|breadcrumbs?|sidebar|footer|header|masthead"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended"
    r"|comments?|commentlist|disqus|replies|respond|widget|toolbar|pagination|pager)"
    r"(?:[_-]?(?:box|bar|wrap\w*|container|content|inner|links?|list|posts?|articles?|stories|section|area|banner|thread|form|top|bottom|left|right|\d+))*", re.I)
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_HIDDEN = re.compile(r"\shidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_WHOLE = frozenset(("article", "main"))
_PARAGRAPH_ENDERS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_CLOSES_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_LIST_SCOPE = frozenset("ul ol dl table".split())


class Element:
    """A block element with its direct text blocks and its share of the page's points."""

    __slots__ = ("children", "linked", "parent", "points", "skipped", "tag", "length")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.children: list[Element | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


def _unwanted(tag: str, attributes: str) -> bool:
    """Whether an element holds page furniture rather than the article."""
    if tag in _SKIPPED:
        return True
    if not attributes or tag in ("body", "html", "article", "main"):
        return False
    if _SKIPPED_ROLES.search(attributes) or _HIDDEN.search(attributes):
        return True
    names = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMED.findall(attributes)]
    return tag not in _HEADINGS and any(_SKIPPED_NAMES.search(x) if kind == "class" else _SKIPPED_IDS.fullmatch(x) for kind, x in names)


def _within(element: Element | None, block: Element) -> bool:
    while element is not None and element is not block:
        element = element.parent
    return element is not None


def parse(html: str) -> Element:
    """The page's block elements as a tree; inline markup only leaves its text."""
    root = at = Element("html", None, False)
    text: list[str] = []
    linked = links = 0
    # an unwanted inline element: its tag, the same tags open inside it, and the block that it began in
    hidden: tuple[str, int, Element] | None = None

    def flush() -> None:
        nonlocal linked
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                at.children.append(block)
                at.length += len(block)
                at.linked += min(linked, len(block))
        linked = 0

    def close(tags: tuple[str, ...], scope: frozenset[str]) -> None:
        """Close the nearest open element with one of ``tags``, looking no further than ``scope``."""
        nonlocal at
        x = at
        while x.parent is not None and x.tag not in tags:
            if x.tag in scope:
                return
            x = x.parent
        if x.parent is not None:
            at = x.parent

    position = 0
    for m in _MARKUP.finditer(html):
        if hidden and not _within(at, hidden[2]):
            hidden = None  # its block has ended without its end tag
        if m.start() > position and not hidden:
            piece = html[position:m.start()]
            text.append(piece)
            if links:
                linked += len(piece)
        position = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "br":
            text.append(" ")
        elif tag in _INLINE:
            if hidden and tag == hidden[0]:
                inside = hidden[1] + (-1 if m[2] else 1)
                hidden = (tag, inside, hidden[2]) if inside else None
            elif not hidden and not m[2] and tag not in _VOID and m[4] and _unwanted(tag, m[4]):
                hidden = tag, 1, at
        elif m[2]:
            flush()
            close((tag,), frozenset())
        else:
            flush()
            if tag in _PARAGRAPH_ENDERS:
                close(("p",), frozenset(("article", "body", "div", "section", "td", "li", "blockquote")))
            elif tag in _CLOSES_SAME:
                close(_CLOSES_SAME[tag], _LIST_SCOPE)
            if tag not in _VOID and tag not in ("html", "body"):
                child = Element(tag, at, at.skipped or hidden is not None or _unwanted(tag, m[4]))
                at.children.append(child)
                at = child
    if not hidden or not _within(at, hidden[2]):
        text.append(html[position:])
    flush()
    return root


def _score(element: Element) -> tuple[int, int]:
    """Pass points of every paragraph below ``element`` to its ancestors; text and link length."""
    length, linked = element.length, element.linked
    stack = [element]
    order = []
    while stack:
        x = stack.pop()
        order.append(x)
        stack.extend(c for c in x.children if isinstance(c, Element) and not c.skipped)
    for x in order:
        points = sum(1 + min(len(c) / 100, 3) + c.count(",") for c in x.children if isinstance(c, str))
        if points:
            receiver = x if x.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "td", "blockquote") else x.parent or x
            share = 1.0
            while receiver is not None and share > 0.05:
                receiver.points += points * share
                receiver, share = receiver.parent, share / 2
    for x in reversed(order):  # children before their parents
        if x.length:
            x.points *= 1 - x.linked / x.length
        if x.parent is not None and x is not element:
            x.parent.length += x.length
            x.parent.linked += x.linked
    return length, linked


def _candidates(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        x = stack.pop()
        yield x
        stack.extend(c for c in reversed(x.children) if isinstance(c, Element) and not c.skipped)


def _blocks(element: Element) -> Iterator[str]:
    """Text blocks below ``element`` in page order, without the skipped elements."""
    stack: list[Element | str] = [element]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            yield x
        elif not x.skipped:
            stack.extend(reversed(x.children))


def main_text(html: str | None) -> str:
    """The article of one page as plain text."""
    if not html:
        return ""
    root = parse(html)
    _score(root)
    best = max(_candidates(root), key=lambda x: x.points)  # the first of equals, so the outermost
    around, whole = best, None
    while around is not None:
        if around.tag in _WHOLE:
            whole = around
        around = around.parent
    if whole is not None:
        best = whole
    kept = [best]
    if best.parent is not None:
        enough = max(10.0, 0.2 * best.points)
        kept = [x for x in best.parent.children if x is best or isinstance(x, Element) and not x.skipped and (
            x.points >= enough or whole is None and x.linked * 2 < x.length)]
    return " ".join(block for x in kept for block in _blocks(x))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = pa.array([main_text(x) for x in part.column(html).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    source = pages.select("page_id", "url", html)
    return source.mapInArrow(run, source.drop(html).schema.add("text", T.StringType()))
