"""The main text of web pages, by minimum cut.

A page's text blocks are the nodes of a small graph.  A classifier's cost of
calling a block content or boilerplate becomes its capacity to either
terminal; neighbours on the page and blocks close in the document tree are
tied by smoothness edges.  The minimum cut separates content from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|[^<]+|<", re.S)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

#: Elements whose content is no text of the page.
UNSHOWN = frozenset("script style template noscript textarea title iframe svg annotation annotation-xml object select option button".split())
#: Of these, the ones that hold no tags and run to the page's end if they aren't closed.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var br img wbr input "
                   "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle".split())
#: A start tag of the first closes an open element of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

#: What an enclosing element says about its text, in units of cost; positive speaks for content.
BY_TAG = {"article": 4.0, "main": 3.0, "nav": -6.0, "footer": -6.0, "aside": -6.0, "form": -5.0, "menu": -5.0, "dialog": -5.0,
          "header": -5.0}
BOILERPLATE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|"
                         r"subscri\w*|comments?|replies|disqus|side-?bar|menu|nav\w*|breadcrumbs?|footer|header|masthead|"
                         r"pagination|pager|login|widget|copyright|"
                         # These also name subjects, as in legal-news, so only the end of a name or a word for page furniture may follow.
                         r"(?:related|recommended|share|sharing|social|search|legal)(?=$|\s|[_-]+(?:links?|buttons?|icons?|bar|box|form|"
                         r"posts?|articles?|stories|list|items?|media|notice|text|area|wrapper|container|\d+)(?:$|[\s_-])))(?=$|[\s_-])", re.I)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?=$|[\s_-])", re.I)
BY_NAME = -7.0
#: Strength of the edges between neighbouring blocks and between blocks of one parent.
ADJACENT, SIBLING = 0.4, 0.6


@dataclass
class Block:
    """A run of text: its parent element, what encloses it, and how much of it is link text."""

    parent: int
    depth: int
    enclosed: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    #: Elements around it whose names speak of boilerplate.
    charged: tuple[int, ...] = ()


def _matching_ends(source: str, name: str) -> dict[int, int]:
    """Where each element of this name that has an end tag ends, by where it starts."""
    ends, opened = {}, []
    for m in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>?", re.I).finditer(source):
        if not m[1]:
            if name in ("option", "button"):
                # The next one's start ends it.
                opened.clear()
            if not m[0].endswith("/>"):
                opened.append(m.start())
        elif opened:
            ends[opened.pop()] = m.end()
    return ends


def _end_of_unshown(source: str, start: int, at: int, name: str, parent: str, known: dict[str, dict[int, int]]) -> int:
    """Where an element with a start tag from ``start`` to ``at`` ends: behind its end tag, or before the next tag if it has none.

    An end tag behind the parent's is another element's.  ``known`` keeps the
    ends by name, so that many open elements don't each search the page.
    """
    if name in RAW:
        end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(source, at)
        return end.end() if end else len(source)
    if name not in known:
        known[name] = _matching_ends(source, name)
    end, others = known[name].get(start), 0
    if end and parent:
        for m in re.compile(rf"<(/?){re.escape(parent)}(?=[\s/>])[^>]*>?", re.I).finditer(source, at, end):
            others += -1 if m[1] else 0 if m[0].endswith("/>") else 1
            if others < 0:
                end = None
                break
    following = source.find("<", at)
    return end or (following if following >= 0 else len(source))


def text_blocks(source: str, spared: frozenset[int] | None = None) -> list[Block]:
    """The page's text blocks in order, references decoded and white space made single.

    A wrapper that holds an article and half of the page's text is no
    boilerplate, whatever its class says; such wrappers are known after a first
    reading and ``spared`` in a second.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, 0.0, ())]
    holders: set[int] = set()
    ends: dict[str, dict[int, int]] = {}
    made, links, at, current = 0, 0, 0, None
    while at < len(source):
        m = TOKEN.match(source, at)
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                if current is None:
                    current = Block(stack[-1][1], len(stack), stack[-1][2], charged=stack[-1][3])
                    blocks.append(current)
                current.parts.append(m[0])
                current.linked += len(m[0]) if links else 0
            continue
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if name == "a":
            links = len(stack) if not closing and LINK.search(attributes) else 0
        if name == "br" and current is not None:
            current.parts.append(" ")
        if name in INLINE and name not in UNSHOWN:
            if name != "span" or closing or not BOILERPLATE.search(attributes):
                continue
        if name in UNSHOWN:
            # The text around it is one block.
            if not closing and (name in RAW or not attributes.endswith("/")):
                at = _end_of_unshown(source, m.start(), at, name, stack[-1][0], ends)
            continue
        current = None
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            # A link without an end tag ends with the element around it.
            links = links if links <= len(stack) else 0
            continue
        if name in VOID:
            continue
        shut = CLOSES.get(name, ())
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == "p" or stack[k][0] in shut:
                del stack[k:]
            elif stack[k][0] in ("ul", "ol", "table", "dl") or not shut:
                break
        named = " ".join(v for _, *vs in ATTRIBUTE.findall(attributes) for v in vs if v)
        inside, charged = stack[-1][2:]
        made += 1
        boilerplate = name not in ("html", "body") and made not in (spared or ()) and BOILERPLATE.search(named)
        says = BY_TAG.get(name, 0.0)
        if name == "header" and inside > 0:
            says = 0.0
        if boilerplate or re.search(r"(?:^|\s)hidden(?:\s|$)|display:\s*none", attributes):
            says = min(says, BY_NAME - max(0.0, inside))
        elif CONTENT.search(named):
            says = max(says, 1.5)
        elif says < 0:
            says -= max(0.0, inside)
        if boilerplate:
            charged += (made,)
        elif name in ("article", "main"):
            holders.update(charged)
        stack.append((name, made, inside + says, charged))
    out = []
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            out.append(block)
    if holders and spared is None:
        half = sum(len(b.text) for b in out) / 2
        spared = frozenset(h for h in holders if sum(len(b.text) for b in out if h in b.charged) >= half)
        return text_blocks(source, spared) if spared else out
    return out


def content_gain(block: Block) -> float:
    """Cost of calling the block boilerplate less that of calling it content."""
    letters = len(block.text)
    links = min(1.0, block.linked / max(1, letters))
    prose = min(letters, 200) / 100 + (0.5 if block.text[-1] in ".!?…:\"'”»)" else 0.0)
    return block.enclosed + prose - 0.8 - 3.0 * links


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive gains are capacities from it, negative ones to the sink."""
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    left, kept = list(gains), [False] * len(gains)
    for start in range(len(gains)):
        while left[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                # No way to the sink is left from here, nor will later flow open one.
                for a in came:
                    kept[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return kept


def main_text(source: str | None) -> str:
    """The page's content blocks, one a line."""
    blocks = text_blocks(source or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT / (1 + abs(block.depth - blocks[i - 1].depth))))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    kept = minimum_cut([content_gain(b) for b in blocks], edges)
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A null or empty page, or one without content, gives an empty text.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars bigint"))
