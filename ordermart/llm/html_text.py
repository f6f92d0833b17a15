"""Extract the main text of web pages by comparing tag paths.

A page's text falls into blocks, and each block has a path of tags from the
root.  For every path, text length and punctuation per block are summed up,
smoothed over neighbouring paths in page order, and fused into one score.  The
sections with high scores give the content's root, the lowest element around all
of them, and every block below it is content, however short.  Paths through
menus, adverts and the like never count, whatever they hold.  Inside an article,
only names that leave no doubt mark such a part: ``header`` or ``share-price``
may well be the article's own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame

from ordermart.llm.columns import map_texts

# A comment, a declaration, a tag with its attributes, or a tag that the page's end cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAMING = {"class", "id", "role"}

VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = set("script style noscript template iframe svg textarea title".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var".split()
)
# A new one of these ends an open one of the same row.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol"
    " p pre section table ul".split()
)
SIDE_TAGS = set("nav footer aside form button select dialog menu head".split())
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar"
    r"|cookies?|notices?|consent|alerts?|popup|modal|subscribe|newsletter|comments?|replies|respond|social|share|sharing"
    r"|related|widgets?|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# What marks a side part inside an article: one of these words as a whole name, or at the start of a longer one.
SIDE_NAMES_WITHIN = re.compile(
    r"(?:^|\s)(?:(?:nav\w*|menu\w*|breadcrumbs?|footer|sidebar|banner|notices?|alerts?|popup|modal|consent|replies|respond"
    r"|share|sharing|related|widgets?|complementary|contentinfo|search)(?:$|\s)"
    r"|(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|subscribe|newsletter|comments?|social)(?:$|[\s_-])"
    r"|(?:share|sharing|related)[_-](?:bar|box|buttons?|links|tools|posts|articles|stories)(?:$|\s))",
    re.IGNORECASE,
)
MAIN_TAGS = {"article", "main"}
LIST_TAGS = ("ul", "ol", "dl", "table", "select")
PUNCTUATION = re.compile(r"[.,;:!?…]")
# Sections scoring below this share of the best have no say in where the content's root is.
LEAST_SHARE = 0.1


@dataclass
class Element:
    """An element with what it takes over from those around it."""

    tag: str
    number: int  # in page order, from 0 for the page itself
    parent: Element | None
    path: int  # number of the tag path, inline elements left out
    holder: Element | None  # the nearest element around its text that is not inline; None for itself
    main: Element | None  # the nearest article around its text
    side: bool


@dataclass
class Block:
    within: Element
    text: list[str] = field(default_factory=list)

    @property
    def section(self) -> Element:
        """The element whose score the block adds to."""
        holder = self.within.holder or self.within
        above = holder.parent and (holder.parent.holder or holder.parent)
        return self.within.main or above or holder


class OpenElements:
    """The elements around the current place; finding the last one of a tag takes no search."""

    def __init__(self):
        self.stack = [Element("", 0, None, 0, None, None, False)]
        self.places: dict[str, list[int]] = {}

    def last(self, *tags: str) -> int:
        """Depth of the innermost open element with one of the tags, 0 for none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.stack))
        self.stack.append(element)

    def close(self, depth: int) -> bool:
        """Close all from ``depth`` on; whether one of them was not inline."""
        tags = [e.tag for e in self.stack[depth:]]
        for tag in tags:
            self.places[tag].pop()
        del self.stack[depth:]
        return any(t not in INLINE_TAGS for t in tags)


def element_names(attributes: str) -> str:
    """The values of class, id and role."""
    found = ATTRIBUTE.findall(attributes)
    return " ".join(a or b or c for name, a, b, c in found if name.lower() in NAMING and (a or b or c))


def page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text in page order, and all elements by number; scripts and styles hold no text."""
    around, blocks, current = OpenElements(), [], None
    elements, paths = [around.stack[0]], {}

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            current = Block(around.stack[-1])
            blocks.append(current)
        current.text.append(text)

    at, end = 0, len(html)
    while at < end:
        m = MARKUP.search(html, at)
        add(html[at : m.start() if m else end])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag not in INLINE_TAGS:
            current = None
        if m[1]:
            if (depth := around.last(tag)) and around.close(depth):
                current = None
            continue
        if tag in VOID_TAGS:
            continue
        if tag in RAW_TAGS:
            close = re.compile(rf"</{tag}\s*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
            continue
        for row in SIBLINGS:
            if tag in row or row == {"p"} and tag in ENDS_PARAGRAPH:
                depth = around.last(*row)
                # A list or table inside an item has items of its own.
                if depth and around.last(*LIST_TAGS) <= depth:
                    around.close(depth)
        parent, names = around.stack[-1], element_names(m[3] or "")
        side = parent.side or tag in SIDE_TAGS or tag == "header" and not parent.main
        if not side and tag not in ("html", "body", *MAIN_TAGS):
            side = bool((SIDE_NAMES_WITHIN if parent.main else SIDE_NAMES).search(names))
        element = Element(tag, len(elements), parent, parent.path, parent.holder or parent, parent.main, side)
        if tag not in INLINE_TAGS:
            element.path, element.holder = paths.setdefault((parent.path, tag, names), len(paths) + 1), None
        if tag in MAIN_TAGS:
            element.main = element
        elements.append(element)
        around.push(element)
    return blocks, elements


def path_scores(blocks: list[tuple[Block, str]]) -> dict[int, float]:
    """For each path, text per block times the density of punctuation, both smoothed in page order."""
    paths: dict[int, list[int]] = {}
    for block, text in blocks:
        sums = paths.setdefault(block.within.path, [0, 0, 0])
        sums[0] += 1
        sums[1] += len(text)
        sums[2] += len(PUNCTUATION.findall(text))
    lengths = [chars / n for n, chars, _ in paths.values()]
    marks = [(1 + found) / n for n, _, found in paths.values()]

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]

    return {p: a * b for p, a, b in zip(paths, smooth(lengths), smooth(marks))} if paths else {}


def around_both(a: Element, b: Element) -> Element:
    """The lowest element that holds both, or is one of them."""
    while a is not b:
        if a.number > b.number:
            a = a.parent
        else:
            b = b.parent
    return a


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line, with character references decoded."""
    blocks, elements = page_blocks(html or "")
    found = [(b, " ".join(unescape("".join(b.text)).split())) for b in blocks if not b.within.side]
    found = [(b, text) for b, text in found if text]
    if not found:
        return ""
    scores, sections = path_scores(found), {}
    for block, text in found:
        number = block.section.number
        sections[number] = sections.get(number, 0.0) + scores[block.within.path]
    least = LEAST_SHARE * max(sections.values())
    strong = [number for number, score in sections.items() if score >= least]
    # Numbers follow the page, so what holds the first and the last section holds all.
    root = around_both(elements[min(strong)], elements[max(strong)])
    below = [False] * len(elements)
    for e in elements[root.number :]:
        below[e.number] = e is root or e.parent is not None and below[e.parent.number]
    return "\n".join(text for block, text in found if below[block.within.number])


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``text`` and its length ``n_chars`` for every page; a null or empty page has the empty text.

    Pages are read whole and one by one, repeated rows alike.  ``key`` may be a
    struct, which carries further columns along.
    """

    def start():
        def extract(batch: list) -> list[list]:
            texts = [main_text(h) for h in batch]
            return [texts, [len(t) for t in texts]]

        return extract

    return map_texts(pages, start, "text string, n_chars long", key, html)
