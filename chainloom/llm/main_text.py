"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around
them; an element's points count less the more of its text is links.  The
best element holds the article, and its siblings that look like text stay
with it.  Elements that by name or class are menus, notices, adverts, forms
or comments are left out, but not those that turn out to wrap the article.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An attribute's value: quotes count only right after the equals sign.
_VALUE = r"""=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?"""
#: A comment, a declaration, a tag with its attributes, or text.  Quoted attribute values may hold ">".
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|{_VALUE})*+)(?:>|\Z)|[^<]+|<", re.S
)
_ATTRIBUTE = re.compile(r"([\w-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
#: Their content is not markup, up to the end tag.
_RAW = frozenset("script style textarea title noscript template iframe xmp".split())
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Elements that stand inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
_LEFT_OUT = frozenset(
    "head button select option svg object canvas audio video map".split()
) | _RAW
_SURROUNDINGS = frozenset("nav footer aside dialog menu".split())
_PARAGRAPHS = frozenset("p pre blockquote td li dd dt figcaption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in classes, ids and roles of what surrounds an article.
_WORDS = (
    r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|"
    r"comments?|replies|respond|disqus|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|toolbar|"
    r"masthead|footer|contentinfo|complementary|related|recommend\w*|share|sharing|social|subscribe|newsletter|"
    r"signup|login|search|skip|widget)(?:$|[\s_-])"
)
_AROUND = re.compile(rf"(?:^|[\s_-]){_WORDS}", re.I)
#: A name that begins with such a word is that thing; others, as in "has-sidebar", may only tell of it.
_OUTRIGHT = re.compile(rf"(?:^|\s){_WORDS}", re.I)
#: Of these, words that name sections of articles as well, as in "related-work".
_AMBIGUOUS = re.compile(r"(?:^|[\s_-])(?:related|recommend\w*|share|sharing|social|search|side|navigation)(?=$|[\s_-])", re.I)
_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
_ARTICLE_HEADER = re.compile(r"(?:^|[\s_-])(?:entry|post|article|story)[_-]?header(?:$|[\s_-])", re.I)
#: Points of about one long paragraph.
_PARAGRAPH_POINTS = 5


@dataclass
class _Element:
    tag: str
    parent: _Element | None
    left_out: bool = False
    around: bool = False
    outright: bool = False
    ambiguous: bool = False
    inner: bool = False  # in an article or main element, or one itself
    prose: bool = False  # holds paragraphs or headings
    held: float = 0.0
    held_free: float = 0.0
    points: float = 0.0
    length: int = 0
    linked: int = 0
    children: list[_Element] = field(default_factory=list)


def _is_around(tag: str, attributes: str, parent: _Element) -> tuple[bool, bool, bool]:
    """Whether an element seems to belong to the page rather than to its article.

    Then, whether it is named so outright, and whether the name may also be
    that of a section of the article.
    """
    if tag in _SURROUNDINGS:
        return True, True, False
    if tag == "header":
        return not parent.inner, not parent.inner, False
    if not attributes or tag in ("body", "html"):
        return tag == "form", False, False
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    outright = bool(_OUTRIGHT.search(names))
    if tag in ("article", "main"):
        return False, outright, False
    if tag == "form" or "hidden" in found or found.get("aria-hidden") == "true" or _AROUND.search(names):
        return True, outright, parent.inner and tag != "form" and not _AROUND.search(_AMBIGUOUS.sub(" ", names))
    if _HEADER.search(names) and not _ARTICLE_HEADER.search(names):
        return not parent.inner, False, False
    return False, False, False


def _inside(element: _Element | None, tag: str) -> _Element | None:
    while element is not None and element.tag != tag:
        element = element.parent
    return element


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _sum_up(elements: list[_Element], *names: str) -> None:
    """Add what each element holds to those around it; parents come first in ``elements``."""
    for element in reversed(elements):
        for name in names:
            setattr(element.parent, name, getattr(element.parent, name) + getattr(element, name))


def _take_back(blocks: list[tuple[_Element, str, int]], articles: list[_Element], elements: list[_Element]) -> None:
    """Clear ``around`` where an element wraps the article: a main or article element, or most of the page's points.

    Links give no points here.  Neither do comments, notices and the like that
    are named so outright, however long, unless the page has next to nothing else.
    A section of the article whose name may mean either stays if it is text, not links.
    """
    total = free = 0.0
    for element, text, linked in blocks:
        points = _points(text) * (1 - linked / len(text))
        own = 0.0 if element.outright else points
        total, free = total + points, free + own
        element.held += points
        element.held_free += own
        element.length += len(text)
        element.linked += linked
    _sum_up(elements, "held", "held_free", "length", "linked")
    # Teasers of other articles hold little beside the page's own text.
    heaviest = max((e.held for e in articles), default=0.0)
    found = False
    for element in articles:
        if element.held and (element.tag == "main" or element.held == heaviest >= free / 4):
            found, above = True, element.parent
            while above is not None:
                above.around = False
                above = above.parent
    bare = not found and free < min(_PARAGRAPH_POINTS, total / 10)
    for element in elements:
        if element.ambiguous and element.linked <= 0.3 * element.length:
            element.around = False
        if element.around and (element.held > total / 2 if bare else element.held_free > free / 2):
            element.around = False


def _blocks(page: str) -> tuple[list[tuple[_Element, str]], list[_Element]]:
    """The page's text as (element, block) in page order, without what surrounds articles, and all elements."""
    at = _Element("", None)
    blocks: list[tuple[_Element, str, int]] = []
    elements: list[_Element] = []
    articles: list[_Element] = []
    held: list[str] = []
    linked = 0
    link: _Element | None = None  # the element in which an open link began; the link ends with it
    open_tags: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(held)).split())
        held.clear()
        if text and not at.left_out:
            blocks.append((at, text, min(linked, len(text))))
        linked = 0

    def leave() -> None:
        nonlocal at, link
        link = None if at is link else link
        open_tags[at.tag] -= 1
        at = at.parent

    position = 0
    while token := _TOKEN.match(page, position):
        position = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            if not token[0].startswith(("<!", "<?")):
                held.append(token[0])
                linked += len(token[0]) * (link is not None)
            continue
        tag = tag.lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag == "a":
            link = at if not closing and "href" in attributes.lower() else None
        if tag in _INLINE and not (attributes and not closing and _is_around(tag, attributes, at)[0]):
            continue
        close_block()
        if tag in _VOID:
            continue
        if closing:
            while open_tags[tag]:
                last = at.tag
                leave()
                if last == tag:
                    break
            continue
        # A paragraph ends where the next block begins, an item where the next item does.
        while at.tag == "p" or (tag == at.tag and tag in ("li", "dd", "dt", "td", "tr", "option")):
            leave()
        around, outright, ambiguous = _is_around(tag, attributes, at)
        own = _Element(tag, at, at.left_out or tag in _LEFT_OUT, around, at.outright or outright, ambiguous)
        own.inner = at.inner or tag in ("article", "main")
        open_tags[tag] += 1
        if tag in ("article", "main") and not outright:
            articles.append(own)
        at.children.append(own)
        elements.append(own)
        at = own
    close_block()
    if any(e.around for e in elements):
        _take_back(blocks, articles, elements)
    for element in elements:  # parents come first
        element.left_out = element.left_out or element.around or element.parent.left_out
    kept = [block for block in blocks if not block[0].left_out]
    for element in elements:
        element.length = element.linked = 0
    for element, text, linked in kept:
        element.length += len(text)
        element.linked += linked
        element.prose = element.prose or element.tag in _PARAGRAPHS | _HEADINGS
    _sum_up(elements, "length", "linked", "prose")
    return [(element, text) for element, text, _ in kept], elements


def _best(blocks: list[tuple[_Element, str]]) -> list[_Element]:
    """The element that holds the article, with the siblings that belong to it."""
    candidates: dict[int, _Element] = {}
    for element, text in blocks:
        points = _points(text)
        above = element.parent if element.tag in _PARAGRAPHS | _HEADINGS and element.parent else element
        for share in (1, 0.5, 0.25):
            if above is None:
                break
            above.points += points * share
            candidates[id(above)] = above
            above = above.parent

    def worth(element: _Element) -> float:
        return element.points * (1 - element.linked / max(1, element.length))

    best = max(candidates.values(), key=worth)
    marked = _inside(best, "article") or _inside(best, "main")
    if marked is not None:
        return [marked]
    if best.parent is None:
        return [best]
    return [
        e for e in best.parent.children
        if e is best
        or worth(e) >= 0.2 * worth(best)
        or (e.prose and e.linked <= 0.3 * e.length)
    ]


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in page order, joined by one space.

    Character references are decoded and white space inside a block becomes
    one space.  Null, empty and text-free pages give an empty text; broken
    markup is read as browsers do, as far as blocks go.
    """
    blocks, elements = _blocks(page) if page else ([], [])
    if not blocks:
        return ""
    kept = {id(e) for e in _best(blocks)}
    for element in elements:  # parents come first
        if id(element.parent) in kept:
            kept.add(id(element))
    return " ".join(text for element, text in blocks if id(element) in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html_col`` (a column ``text`` is replaced).

    Every row gives one row, repeated rows too; an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html_col)]
            keep = [k for k, name in enumerate(batch.schema.names) if name != html_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(texts, pa.string())],
                [*(batch.schema.names[k] for k in keep), "text"],
            )

    others = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(*others, F.col(html_col).alias(html_col))
    return source.mapInArrow(run, pages.select(*others).schema.add("text", "string"))
