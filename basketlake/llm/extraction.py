"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at its block-level tags. Each block gets two
costs from its surroundings and its wording: what it costs to call it content and
what it costs to call it boilerplate. Blocks that follow each other, or that
follow each other inside one element, are joined by an edge that costs its weight
if their labels differ; the closer they are in the document tree, the more. The
cheapest labelling of all blocks is the minimum cut of that graph, found by
maximum flow, so a short line between paragraphs goes with them and a sentence
inside a menu goes with the menu.

A name in class, id or role marks clutter only as a whole: ``related-posts`` does,
``related-work`` does not. Names often describe the layout (``page with-comments``), so
they are not held against the elements around the page's article. That is the element
marked as content which holds the most text. Lists of links and notices about cookies
or newsletters are clutter inside an article, too.

Defined results: null and empty pages give an empty text; scripts, styles,
comments and the like are never text; unclosed and stray tags are tolerated; a
page without markup is one block of content. A page whose blocks all look like
clutter keeps those that nothing marks as such. Time grows in line with the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page, each with its closing tag.
SILENT = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "script style noscript template svg annotation iframe object textarea select button title audio video canvas".split()
}
#: Those that hold code, which is never text: without a closing tag they reach to the end of the page.
CODE_TAGS = frozenset("script style".split())
MARKUP = re.compile(r"<(?:!--|[!?]|(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*))")
TAG_STOP = re.compile(r"[>\"']")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Elements that hold blocks, and further tags that end a block.
CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form menu dialog ul ol dl table figure details fieldset blockquote".split()
)
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr address figcaption summary legend option".split())
INLINE_VOID = frozenset("br wbr img input".split())
#: Elements around the whole page; what their class names say is no mark of clutter.
PAGE_TAGS = frozenset("html body".split())
#: What tags, roles and words in class or id say about everything inside an element.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "comment comments disqus reply replies respond nav navbar navigation menu breadcrumb breadcrumbs sidebar aside rail widget footer "
    "complementary contentinfo search login signup subscribe newsletter popup modal overlay share sharing social related recommended "
    "pagination pager toolbar skip copyright".split()
)
CONTENT_WORDS = frozenset("article main content post entry story text".split())
HEADER_WORDS = frozenset("header masthead topbar".split())
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion".split())
#: Words that add nothing to the meaning of a name, as in ``site-footer`` or ``related-posts``.
PLACE_WORDS = frozenset(
    "site page global top bottom left right inner outer wrap wrapper container box block area section list bar panel slot unit item items "
    "link links button buttons icon icons text content main primary secondary body post posts article articles stories form".split()
)
#: Sentences of notices, in the languages that most pages are in.
NOTICES = re.compile(
    r"\b(?:(?:we|site|website|page) uses? cookies|accept (?:all )?cookies|cookie (?:policy|settings)|(?:verwende[nt]|nutz(?:en|t)) (?:wir )?cookies|"
    r"utilis(?:e|ons) des cookies|(?:utiliza(?:mos)?|usamos) cookies|(?:subscribe to|sign up for) (?:our|the) newsletter)\b",
    re.IGNORECASE,
)
#: Words of the longest notice.
NOTICE_WORDS = 60
HIDING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An open container: its name, number, parent and what is known about everything inside.

    ``article`` is the nearest element that is marked as content, unless clutter
    lies between. ``named`` marks clutter too, but not around the page's article.
    """

    tag: str
    number: int
    parent: Element | None
    content: bool = False
    clutter: bool = False
    named: bool = False
    article: Element | None = None
    boilerplate: bool = False


@dataclass
class Block:
    text: str
    link_share: float
    heading: bool
    element: Element
    clutter: bool = False


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(text)} if text else {}


def _named(attributes: dict[str, str], words: frozenset[str]) -> bool:
    """Whether a name in class, id or role consists of ``words``, beside words for its place."""
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").split():
            parts = {part.lower() for part in WORD_PARTS.findall(name)}
            if parts & words and parts <= words | PLACE_WORDS:
                return True
    return False


def _open(tag: str, attributes: dict[str, str], number: int, parent: Element | None) -> Element:
    hidden = (
        attributes.get("hidden", "no") in ("", "hidden", "true") or attributes.get("aria-hidden", "").lower() == "true"
        or bool(HIDING_STYLE.search(attributes.get("style", "")))
    )
    inside = bool(parent and parent.content)
    clutter = (
        bool(parent and parent.clutter) or tag in BOILERPLATE_TAGS - {"form"} or (tag == "header" and not inside)
        or hidden
    )
    labelled = tag not in PAGE_TAGS and (_named(attributes, BOILERPLATE_WORDS) or (not inside and _named(attributes, HEADER_WORDS)))
    marked = tag in CONTENT_TAGS or _named(attributes, CONTENT_WORDS)
    # Pages may lie in one form as a whole, so a form is judged like a name.
    element = Element(tag, number, parent, inside or marked, clutter, labelled or tag == "form")
    if not clutter:
        starts = tag in CONTENT_TAGS or (marked and not element.named and tag not in PAGE_TAGS)
        element.article = element if starts else parent and parent.article
    return element


def _judge(elements: list[Element], blocks: list[Block]) -> None:
    """Set ``boilerplate`` of all elements, which are in the order in which they open."""
    held: Counter[int] = Counter()
    for block in blocks:
        if block.element.article:
            held[block.element.article.number] += len(block.text)
    around = elements[max(held, key=held.__getitem__)] if held else None
    while around:
        around.named = False
        around = around.parent
    _mark_link_lists(blocks)
    for element in elements:
        element.boilerplate = element.clutter or element.named or bool(element.parent and element.parent.boilerplate)


def _mark_link_lists(blocks: list[Block]) -> None:
    """Lists of several entries that are nearly all links are menus, wherever they stand."""
    entries: dict[int, list[Block]] = {}
    for block in blocks:
        if block.element.tag in ("ul", "ol"):
            entries.setdefault(block.element.number, []).append(block)
    for found in entries.values():
        size = sum(len(block.text) for block in found)
        if len(found) > 1 and sum(block.link_share * len(block.text) for block in found) > 0.8 * size:
            found[0].element.clutter = True


def _tag_end(page: str, at: int, unclosed: set[str]) -> int:
    """Where the tag ends whose name ends at ``at``, or -1. A quote that is not closed is like any other character."""
    while stop := TAG_STOP.search(page, at):
        at = stop.end()
        if stop[0] == ">":
            return at
        if stop[0] not in unclosed:
            closing = page.find(stop[0], at)
            if closing < 0:
                unclosed.add(stop[0])
            else:
                at = closing + 1
    return -1


def _silent_end(page: str, tag: str, attributes: str, at: int, unclosed: set[str]) -> int:
    """Where the text goes on after the opening tag of a silent element, which ends at ``at``.

    ``unclosed`` collects the tags that are not closed any more in the rest of the page.
    """
    if attributes.endswith("/") and tag not in CODE_TAGS:
        return at
    end = None if tag in unclosed else SILENT[tag].search(page, at)
    if end:
        return end.end()
    unclosed.add(tag)
    if tag in CODE_TAGS:
        return len(page)
    return max(at, page.find("<", at)) if tag == "title" else at


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, with white space collapsed and character references decoded."""
    blocks: list[Block] = []
    here = Element("", 0, None)
    elements = [here]
    parts: list[str] = []
    linked = in_link = 0
    heading, clutter, at = False, False, 0
    unclosed: set[str] = set()
    advert: str | None = None  # an inline element whose text is left out

    def end_block() -> None:
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(1.0, linked / len(text)), heading, here, clutter))
        parts.clear()
        linked = in_link = 0

    while found := MARKUP.search(page, at):
        if found.start() > at and not advert:
            parts.append(page[at : found.start()])
            linked += in_link * (found.start() - at)
        tag = (found["tag"] or "").lower()
        if not tag:
            end = page.find("-->" if found[0] == "<!--" else ">", found.end())
            at = len(page) if end < 0 else end + (3 if found[0] == "<!--" else 1)
            continue
        at = _tag_end(page, found.end(), unclosed)
        if at < 0:  # no tag ends any more
            at = found.start()
            break
        inner = page[found.end() : at - 1]
        if tag in SILENT:
            if not found["close"]:
                at = _silent_end(page, tag, inner, at, unclosed)
        elif tag in INLINE_VOID:
            parts.append(" ")
        elif tag == "a":
            in_link = int(not found["close"])
        elif tag in BREAKS:
            end_block()
            advert = None
            attributes = {} if found["close"] else _attributes(inner)
            heading = tag[0] == "h" and tag[1:].isdigit() and not found["close"]
            clutter = tag not in CONTAINERS and _named(attributes, BOILERPLATE_WORDS)
            if tag in CONTAINERS:
                if not found["close"]:
                    here = _open(tag, attributes, len(elements), here)
                    elements.append(here)
                else:
                    match = here
                    while match.parent and match.tag != tag:
                        match = match.parent
                    here = match.parent or here  # a stray closing tag changes nothing
        elif found["close"]:
            advert = None if advert == tag else advert
        elif not advert and inner and _named(_attributes(inner), ADVERT_WORDS):
            advert = tag
    parts.append(page[at:])
    end_block()
    _judge(elements, blocks)
    return blocks


def label_costs(block: Block) -> tuple[float, float]:
    """``(cost of calling it boilerplate, cost of calling it content)``."""
    words = block.text.count(" ") + 1
    prose = min(2.0, words / 15) + 0.5 * (block.text[-1] in ".!?:;\"'»”…")
    content = prose + (5.0 if block.element.content else 0.0) + (0.5 if block.heading else 0.0)
    clutter = 3.0 * block.link_share + (0.0 if block.element.content else 0.5)
    return content, clutter + (12.0 if is_marked(block) else 0.0)


def is_marked(block: Block) -> bool:
    """Whether a name, a tag or the wording says that the block is clutter."""
    notice = block.text.count(" ") < NOTICE_WORDS and NOTICES.search(block.text)
    return block.clutter or block.element.boilerplate or bool(notice)


def _edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Neighbours in the page, and neighbours inside one element if something stands between them."""
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        before = latest.get(block.element.number)
        if i:
            other = blocks[i - 1].element
            near = other.parent is block.element or block.element.parent is other
            yield i - 1, i, 0.8 if other is block.element else 0.4 if near else 0.1
        if before is not None and before != i - 1:
            yield before, i, 0.4
        latest[block.element.number] = i


def minimum_cut(costs: list[tuple[float, float]], edges: Iterator[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source side of a minimum cut.

    ``costs`` are the capacities from the source and to the sink. What can flow
    straight through a node is taken off at once; the rest follows shortest
    augmenting paths.
    """
    supply, demand = [max(0.0, a - b) for a, b in costs], [max(0.0, b - a) for a, b in costs]
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        came = {i: i for i, s in enumerate(supply) if s > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    if demand[j] > 1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [i in came for i in range(len(costs))]
        path, flow = [end], demand[end]
        while came[path[-1]] != path[-1]:
            flow = min(flow, room[came[path[-1]]][path[-1]])
            path.append(came[path[-1]])
        flow = min(flow, supply[path[-1]])
        supply[path[-1]] -= flow
        demand[end] -= flow
        for j, i in zip(path, path[1:]):
            room[i][j] -= flow
            room[j][i] += flow


def main_text(page: str | None) -> str:
    """The page's content blocks, one per line."""
    blocks = text_blocks(page or "")
    if len(blocks) == 1 and "<" not in (page or ""):
        return blocks[0].text
    content = minimum_cut([label_costs(b) for b in blocks], _edges(blocks))
    if not any(content):  # a very short page, or one text among many links
        content = [b.link_share < 0.5 and not is_marked(b) for b in blocks]
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``."""
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(rest).columns, texts], names=[*rest, text_col])

    schema = pages.select(*rest, F.lit("").alias(text_col)).schema
    return pages.select(*rest, html_col).mapInArrow(extract, schema)
