"""Extracting the main text of web pages by a minimum cut.

A page is cut into blocks of text.  Each block gets a cost for being called
content and one for being called boilerplate, from the elements around it, the
words of their ``class``, ``id`` and ``role``, its share of link text and its length.
These costs are capacities to the two terminals of a graph.  Neighbouring blocks, and
blocks of one parent element, are joined by edges that cost something to cut.  The
minimum cut is then the cheapest labelling, and short paragraphs follow the text
around them.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements whose tags do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style template noscript svg iframe object select textarea title".split())
#: Elements that hold boilerplate, and those that hold content.
BOILERPLATE = frozenset("nav footer aside form menu button dialog header head".split())
CONTENT = frozenset("article main".split())
#: Words in class, id or role that tell boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies search share sharing sidebar "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make a name tell what an element holds or lacks, not what it is: ``with-sidebar``.
HOLDS = frozenset("with has have no without".split())
_MAIN = re.compile(r"<main\b", re.I)
#: Costs: what surrounds the block; half or more link text; its words, times the logarithm of their number; cutting between neighbours; between blocks of a parent.
SURROUNDED, LINKS, WORDS, NEIGHBOUR, SIBLING = 6.0, 3.0, 0.55, 0.4, 0.3


@dataclass
class Block:
    text: str
    parent: int
    content: float
    boilerplate: float


@dataclass
class _Open:
    tag: str
    number: int
    cost: float  # above 0: boilerplate, below 0: content
    by_name: bool = False  # boilerplate only by a word in class, id or role, outside content
    children: int = field(default=0)


def _named_boilerplate(attributes: str) -> bool:
    for names in _NAMES.findall(attributes):
        for name in "".join(names).split():
            words = {x.lower() for x in _PARTS.findall(name)}
            if not BOILERPLATE_WORDS.isdisjoint(words) and HOLDS.isdisjoint(words):
                return True
    return False


def _element_cost(tag: str, attributes: str, outer: _Open, core: str) -> tuple[float, bool]:
    """The cost within an element, and whether only a name tells that it is boilerplate.

    Boilerplate inside content stays boilerplate, and so does content inside boilerplate elements.  A name is
    weaker: wrappers of whole pages have names such as ``sidebar-layout``, so the page's ``core`` element
    inside them is content.  A header inside content is the article's own.
    """
    cost = outer.cost
    if cost > 0:
        if not (outer.by_name and tag == core):
            return cost, outer.by_name and tag not in BOILERPLATE
        cost = 0.0
    if attributes and tag not in ("html", "body", "main") and _named_boilerplate(attributes):
        return SURROUNDED, cost == 0
    if tag in BOILERPLATE and not (tag == "header" and cost < 0):
        return SURROUNDED, False
    return (-SURROUNDED if tag in CONTENT else cost), False


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """All markup in one pass: start, end, name of the tag, whether it closes, attributes; no name for what has no tag.

    Quotes may hold ``>``.  Once one is left open, they no longer count; a tag without an end is text.
    """
    at, quotes = 0, True
    while (start := page.find("<", at)) >= 0:
        tag = _TAG.match(page, start)
        if tag:
            name, end = tag[2].lower(), quotes and _ATTRIBUTES.match(page, tag.end())
            quotes = bool(end)
            at = end.end() if end else page.find(">", tag.end()) + 1
            if not at:
                return
            if name in UNSEEN and not tag[1]:
                closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
                yield start, at, "", False, ""
            else:
                yield start, at, name, bool(tag[1]), page[tag.end(): at - 1]
        elif page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3
            at = at if at > 2 else len(page)
            yield start, at, "", False, ""
        elif page[start + 1: start + 2] in ("!", "?", "/"):
            at = page.find(">", start) + 1
            if not at:
                return
            yield start, at, "", False, ""
        else:
            at = start + 1


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in page order, white space folded and character references decoded."""
    found: list[Block] = []
    core = "main" if _MAIN.search(page) else "article"
    open_, number, parts, linked, in_link = [_Open("", 0, 0.0)], 0, [], 0, 0
    n_open: Counter = Counter()  # by tag

    def close_block() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(entities.unescape("".join(parts)).split())
            if text:
                cost = open_[-1].cost
                words = WORDS * math.log(text.count(" ") + 2)
                found.append(Block(text, open_[-1].number, max(0.0, cost) + (LINKS if 2 * linked >= len(text) else 0.0), max(0.0, -cost) + words))
        parts, linked = [], 0

    at = 0
    for start, end, tag, closes, attributes in _markup(page):
        if start > at:
            parts.append(page[at: start])
            linked += in_link and start - at
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closes
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag in VOID:
            continue
        if not closes:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and open_[-1].tag == tag:
                n_open[open_.pop().tag] -= 1  # these end where the next one begins
            number += 1
            open_.append(_Open(tag, number, *_element_cost(tag, attributes, open_[-1], core)))
            n_open[tag] += 1
        elif n_open[tag]:
            ended = ""
            while ended != tag:
                ended = open_.pop().tag
                n_open[ended] -= 1
    if at < len(page):
        parts.append(page[at:])
    close_block()
    return found


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the content side of a minimum cut.

    ``content`` is the cost of calling a node content, ``boilerplate`` of calling it
    boilerplate; an edge costs its weight if it is cut.  In each round, flow is pushed from
    nodes with capacity left to the content terminal to those with capacity left to the other, along paths
    that lead one level further away with each step, until none is left.
    """
    n = len(content)
    excess = [b - c for c, b in zip(content, boilerplate, strict=True)]  # the direct path through each node is full
    out: list[list[int]] = [[] for _ in range(n)]
    ends, left = [], []  # edge e ends at ends[e]; e ^ 1 is its way back
    for a, b, w in edges:
        for x, y in ((a, b), (b, a)):
            out[x].append(len(ends))
            ends.append(y)
            left.append(w)
    while True:
        level = [0 if x > 1e-9 else -1 for x in excess]
        queue = [i for i in range(n) if not level[i]]
        sources = list(queue)
        for a in queue:
            for e in out[a]:
                if left[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if all(excess[a] > -1e-9 for a in queue):
            return [x >= 0 for x in level]
        tried = [0] * n  # edges of each node that lead nowhere in this round
        for source in sources:
            a, path = source, []
            while excess[source] > 1e-9:
                if excess[a] < -1e-9:
                    flow = min(excess[source], -excess[a], *(left[e] for e in path))
                    excess[source] -= flow
                    excess[a] += flow
                    for e in path:
                        left[e] -= flow
                        left[e ^ 1] += flow
                    a, path = source, []
                elif tried[a] == len(out[a]):
                    if not path:
                        break
                    a = ends[path.pop() ^ 1]
                    tried[a] += 1
                else:
                    e = out[a][tried[a]]
                    if left[e] > 1e-9 and level[ends[e]] == level[a] + 1:
                        path.append(e)
                        a = ends[e]
                    else:
                        tried[a] += 1


def main_text(page: str | None) -> str:
    """The blocks on the content side, joined by line feeds; empty for a page without any."""
    found = blocks_of(page or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    keep = minimum_cut([b.content for b in found], [b.boilerplate for b in found], edges)
    return "\n".join(b.text for b, k in zip(found, keep, strict=True) if k)


def extract_main_text(pages: DataFrame, markup: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the column ``markup`` replaced by ``name``, the main text; never null."""
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name not in (markup, name)]
    rest = [f.name for f in pages.schema if f.name not in (markup, name)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch["_markup"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), texts], [*rest, name])

    return pages.select(*rest, pages[markup].alias("_markup")).mapInArrow(extract, ", ".join([*schema, f"`{name}` string"]))
