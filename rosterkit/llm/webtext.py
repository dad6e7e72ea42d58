"""Extracts the main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered where much of the text
or many of the tags are links (Sun, Song and Liao, 2011). An element whose
children's densities add up highest holds the article. The lowest density on its
path to the body is the threshold: the choice widens to a parent as long as
nearly all of the parent's text is its own or stands in children at least that dense.

Elements that never hold article text (menus, scripts, ...) are left out before
densities are taken, and so are forms, page headers and elements named like notices,
adverts or reader comments, unless they hold most of the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.workers import ship

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside button select option textarea iframe object svg canvas "
    "dialog menu audio video map".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul header footer nav aside form".split())
# Names in a class, id or role that mark surroundings of an article: these words, alone or joined with each other and with PARTS.
_WORDS = (
    r"(?:ad|ads|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|comments?|commentlist|respond|replies|disqus|discussion|sidebar|side-bar|"
    r"menu|navbar|navigation|nav|breadcrumbs?|pagination|pager|share|sharing|social|related|recommended|widget|masthead|toolbar|"
    r"contentinfo|complementary|search)")
_PARTS = r"(?:area|articles|bar|block|box|buttons?|container|form|icons?|inner|items?|left|links?|list|main|posts|right|section|slot|stories|top|bottom|wrap|wrapper|\d+)"
SURROUNDINGS = re.compile(rf"(?:^|\s)(?:{_PARTS}[_-]+)*{_WORDS}(?:[_-]+(?:{_WORDS}|{_PARTS}))*(?:$|\s)", re.I)
# Elements that mark surroundings by their tag alone. Some servers put a whole page into one form.
WRAPPERS = frozenset(("form", "header"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends open elements of these kinds up to the nearest listed container.
ENDS = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
        "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}
DENSE_SHARE = 0.8
# One link halves the density of a short section, so siblings may lie somewhat below the threshold.
SLACK = 0.4


class _Node:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "plain")

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag, self.parent, self.children = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = self.plain = 0
        self.density = 0.0


class _Open:
    """Tags of the open elements, outermost first, each found without a search."""

    def __init__(self):
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def push(self, tag: str) -> None:
        for name in (tag, "a block") if tag in BLOCKS else (tag,):
            self.places[name].append(len(self.tags))
        self.tags.append(tag)

    def last(self, *names: str) -> int:
        """Where the innermost element of these tags stands; -1 if none is open."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def cut(self, place: int) -> int:
        """Closes the element at a place and all within it; returns how many."""
        closed = self.tags[place:]
        for tag in closed:
            for name in (tag, "a block") if tag in BLOCKS else (tag,):
                self.places[name].pop()
        del self.tags[place:]
        return len(closed)


class _Page(HTMLParser):
    """The page's elements as a tree; texts are children of their element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None)
        self.open = _Open()
        self.skipped = _Open()  # open elements from the first one left out
        self.marked: set[_Node] = set()  # elements that look like surroundings

    def handle_starttag(self, tag, attrs):
        if self.skipped.tags:
            if tag not in VOID:
                self.skipped.push(tag)
            return
        if tag in VOID:
            self.at.children.append(" ")
            self.at.tags += 1
            return
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close("p", "table", "td", "div", "section", "article", "blockquote", "li")
        if tag in ENDS:
            for t in ENDS[tag][0].split():
                self._close(t, *ENDS[tag][1])
        if tag in LEFT_OUT or any(k == "hidden" for k, _ in attrs):
            self.at.children.append("\n" if tag in BLOCKS else " ")
            self.skipped.push(tag)
            return
        node = _Node(tag, self.at)
        self.at.children.append(node)
        # The header of an article or of the main part holds its headline.
        wrapper = tag in WRAPPERS and not (tag == "header" and self.open.last("article", "main") >= 0)
        if wrapper or any(k in ("class", "id", "role") and v and SURROUNDINGS.search(v) and not (k == "id" and self._is_anchor(tag)) for k, v in attrs):
            self.marked.add(node)
        self.at = node
        self.open.push(tag)

    def _is_anchor(self, tag: str) -> bool:
        """Whether an element's id names its topic, for links to it."""
        return tag in HEADINGS or tag == "section" and self.open.last("article") >= 0

    def _close(self, tag: str, *limits: str) -> None:
        """Closes the innermost element of a tag, unless it lies outside of an open limit."""
        place = self.open.last(tag)
        if place >= 0 and place >= self.open.last(*limits):
            for _ in range(self.open.cut(place)):
                self.at = self.at.parent

    def handle_endtag(self, tag):
        if self.skipped.tags:
            if (place := self.skipped.last(tag)) >= 0:
                self.skipped.cut(place)
            elif tag in ("article", "main", "div", "section", "table") and self.open.last(tag) >= 0:
                self.skipped = _Open()  # the element left out was never closed
                self._close(tag)
            return
        if tag in ("html", "body") or tag in VOID:
            return
        # An inline element's end does not reach past the block that it stands in.
        self._close(tag, *(() if tag in BLOCKS else ("a block",)))

    def handle_data(self, data):
        if not self.skipped.tags:
            self.at.children.append(data)


def _in_order(root: _Node) -> list[_Node]:
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(c for c in reversed(node.children) if not isinstance(c, str))
    return nodes


def _leave_out(root: _Node, marked: set[_Node]) -> None:
    """Takes out elements that look like surroundings.

    One that holds most of the page's text outside links stays, whatever its name,
    unless the page has an article elsewhere: readers may write more than the author.
    """
    for node in reversed(_in_order(root)):
        if node.tag != "a":
            node.plain = sum(sum(map(len, c.split())) if isinstance(c, str) else c.plain for c in node.children)
    # From the page inwards: what stands in an element that stays is looked at next.
    stays, articles, out = (root, 0), 0, set()
    while stays:
        edge, stack, stays = [], [stays], None
        while stack:
            node, around = stack.pop()
            if node.tag in ("article", "main") and node.plain:
                articles += 1
                around += 1
            for c in node.children:
                if not isinstance(c, str):
                    (edge if c in marked else stack).append((c, around))
        for node, around in edge:
            if 2 * node.plain > root.plain and articles == around:
                stays = node, around
            else:
                out.add(node)
    for parent in {node.parent for node in out}:
        parent.children = [c if isinstance(c, str) or c not in out else "\n" if c.tag in BLOCKS else " " for c in parent.children]


def _measure(root: _Node) -> list[_Node]:
    """Fills in every element's counts and density; elements in page order."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        link = node.tag == "a"
        for c in node.children:
            if isinstance(c, str):
                node.chars += sum(map(len, c.split()))
            else:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags + (c.tag == "a")
        if link:
            node.link_chars = node.chars
    page_links = root.link_chars / max(1, root.chars)
    for node in nodes:
        c, t = node.chars, max(1, node.tags)
        lc, lt = max(1, node.link_chars), max(1, node.link_tags)
        base = log(c / max(1, c - node.link_chars) * node.link_chars + page_links * c + e)
        node.density = c / t * log(max(1.0, c / lc * t / lt) + 1) / log(base + 1) if c else 0.0
    return nodes


def _dense_chars(child: "_Node | str", dense: bool) -> int:
    """Characters of a child that count as dense; text outside of blocks does unless it is a link."""
    if isinstance(child, str):
        return sum(map(len, child.split()))
    return child.chars if dense else 0 if child.tag in BLOCKS else child.chars - child.link_chars


def _main(root: _Node) -> _Node:
    nodes = _measure(root)

    def total(node: _Node) -> float:
        # Inline elements belong to the text of their block; a block without blocks stands for itself.
        inner = [c.density for c in node.children if not isinstance(c, str) and c.tag in BLOCKS]
        return sum(inner) if inner else node.density

    best = max((n for n in nodes if n.tag in BLOCKS or n is root), key=total)
    threshold, node = best.density, best
    while node.parent is not None:
        node = node.parent
        threshold = min(threshold, node.density)
    while best.parent is not None:
        beside = best.parent
        dense = sum(_dense_chars(c, c is best or not isinstance(c, str) and c.density >= SLACK * threshold) for c in beside.children)
        if dense < DENSE_SHARE * beside.chars:
            break
        best = beside
    return best


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, one per line.

    White space inside a block is one space; character references are decoded.
    A page that is null, empty or without text outside its surroundings gives ''.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    if page.marked:
        _leave_out(page.root, page.marked)
    lines, line = [], []

    def end() -> None:
        if words := " ".join("".join(line).split()):
            lines.append(words)
        line.clear()

    stack: list = [_main(page.root)]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            if item == "\n":
                end()
            else:
                line.append(item)
        else:
            if item.tag in BLOCKS:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return "\n".join(lines)


def main_text_of(html: Column | str) -> Column:
    """``main_text`` as a column: never null, '' where a page has no article."""

    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    extract.__annotations__ = {"pages": Iterator[pa.Array], "return": Iterator[pa.Array]}
    ship(SparkSession.active())
    return F.arrow_udf(extract, "string")(html)
