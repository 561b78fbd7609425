"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A linear classifier gives each block the cost of calling it
content and that of calling it boilerplate; these are its capacities to the two terminals.
Neighbouring blocks are tied by edges, stronger the closer they stand in the document tree. The
minimum cut is the labelling of least total cost: a doubtful block goes with its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that don't part the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style template noscript svg object iframe canvas audio video select textarea button title".split())
#: A start tag of one of these ends an open paragraph.
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                    "main menu nav ol p pre section table ul".split())
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS_ITEMS = frozenset("ul ol menu dl table".split())
#: Elements that can't stand in a formula and end an open one.
_ENDS_MATH = _ENDS_P | _ITEMS.keys() | {"body", "html"}
#: Elements that can stand in a head. Any other one, or text, ends an open head, whose end tag may be left out.
_IN_HEAD = frozenset("head title base basefont bgsound link meta style script noscript noframes template".split())

#: Evidence for content (positive) or boilerplate (negative), as weights of the classifier.
TAG_WEIGHTS = {"article": 6.0, "main": 5.0, "nav": -14.0, "footer": -14.0, "aside": -14.0, "form": -14.0, "menu": -14.0,
               "dialog": -14.0, "header": -9.0}
ROLE_WEIGHTS = {"main": 5.0, "article": 6.0, "navigation": -14.0, "banner": -14.0, "contentinfo": -14.0, "complementary": -14.0,
                "search": -14.0, "dialog": -14.0, "alert": -14.0, "alertdialog": -14.0}
NAME_WEIGHTS = {**dict.fromkeys("article content post entry story body main text".split(), 3.0),
                **dict.fromkeys("ad ads advert adverts advertisement adbox banner sponsor sponsored promo promotion sidebar rail widget menu "
                                "nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies consent notice "
                                "alert popup modal overlay comment comments reply replies disqus discussion share sharing social related "
                                "recommended newsletter subscribe signup login search pagination pager copyright legal disclaimer".split(), -14.0),
                "header": -9.0}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINKS, _LENGTH, _PROSE, _CONSTANT = -4.0, 0.5, 1.0, -1.0
#: Edge between neighbouring blocks of one parent; it halves with every step apart in the tree.
TIE = 1.5
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: After one of these, the rest of a class says what the element's page or article has or is about, not what the element is.
_ABOUT = frozenset("has have no not with without hide show category cat tag topic type format term status author".split())


def _names(value: str) -> Iterator[str]:
    """What the classes or ids of an attribute call their element: each as a whole, and its words."""
    for name in value.split():
        words = [w.lower() for w in _WORD.findall(name)]
        yield name.lower()
        for word in words:
            if word in _ABOUT:
                break
            yield word


@dataclass
class Block:
    """A block of text: how much of it is links, the depth of its element in the tree, how many of the elements
    around it also hold the block before, and the number of the element around its own."""

    text: str
    linked: int
    depth: int
    shared: int
    parent: int
    evidence: float


@dataclass
class _Open:
    tag: str
    number: int
    evidence: float
    hidden: bool
    math: bool = False


@dataclass
class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    found: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = [_Open("", 0, 0.0, False)]
        self.text: list[str] = []
        self.linked = self.links = self.count = 0
        self.lowest = 0  # least number of open elements since the last block
        self.tags: Counter[str] = Counter()
        #: First block and end of elements that may be boilerplate, by number. The share of links decides on sections of an
        #: article, what else the page holds on other elements.
        self.lists: dict[int, list[int]] = {}
        self.wrappers: dict[int, list[int]] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            parent = self.open[-2].number if len(self.open) > 1 else 0
            self.found.append(Block(text, self.linked, len(self.open), self.lowest, parent, self.open[-1].evidence))
            self.lowest = len(self.open)
        self.text, self.linked = [], 0

    def end_elements(self, first: int) -> None:
        """End the open elements from the given place on."""
        for element in self.open[first:]:
            self.tags[element.tag] -= 1
            for doubtful in (self.lists, self.wrappers):
                if element.number in doubtful:
                    doubtful[element.number][1] = len(self.found)
        del self.open[first:]
        self.lowest = min(self.lowest, first)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        last = self.open[-1].tag
        if tag == "body" or last == "head" and tag not in _IN_HEAD or last == "title" and tag not in _IN_HEAD | INLINE:
            self._end_head()
        if tag in ("br", "mtd") or tag == "mn" and self.text and self.text[-1][-1:].isdigit():
            self.text.append(" ")  # so that the numbers of a fraction, power or matrix don't run together
        if tag == "a":
            self.links += 1
        if tag in INLINE and not self._named(attrs):
            return
        inline = self._inline(tag)
        if not inline:
            self.end_block()
            if self.open[-1].math:
                self._close({"math"}, frozenset())
        if tag in VOID:
            return
        if inline:
            pass
        elif tag in _ENDS_P:
            self._close({"p"}, _HOLDS_ITEMS | {"div", "td", "th", "li", "section", "article"})
        elif tag in _ITEMS:
            self._close(_ITEMS[tag], _HOLDS_ITEMS)
        above = self.open[-1]
        self.count += 1
        hidden = above.hidden or tag in HIDDEN or _is_hidden(attrs) or above.math and tag in ("annotation", "annotation-xml")
        self.open.append(_Open(tag, self.count, self._evidence(tag, attrs, above.evidence), hidden, above.math or tag == "math"))
        self.tags[tag] += 1

    def _inline(self, tag: str) -> bool:
        """Whether a tag leaves the block of text open; all tags of a formula do, also those of its hidden annotations."""
        last = self.open[-1]
        return tag in INLINE or tag == "math" or last.math and (last.hidden or tag not in _ENDS_MATH)

    def _named(self, attrs: list[tuple[str, str | None]]) -> bool:
        return any(k in ("class", "id", "role", "hidden", "style") for k, _ in attrs)

    def _end_head(self) -> None:
        for k, element in enumerate(self.open):
            if element.tag in ("head", "title"):
                self.end_elements(k)
                return

    def _close(self, tags: set[str], until: frozenset[str] | set[str]) -> None:
        """End open elements up to the nearest one of ``tags``, if none of ``until`` stands before it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.end_elements(k)
                return
            if self.open[k].tag in until:
                return

    def _evidence(self, tag: str, attrs: list[tuple[str, str | None]], above: float) -> float:
        """What the elements around a block say; signs of boilerplate outweigh those of content around them."""
        weight = TAG_WEIGHTS.get(tag, 0.0)
        if tag == "header" and above > 0:
            weight = 0.0  # the heading of an article
        if tag == "form":
            self.wrappers[self.count] = [len(self.found)] * 2
            weight = 0.0  # some pages stand in one form as a whole
        for key, value in attrs:
            if key == "role" and value:
                weight += ROLE_WEIGHTS.get(value.strip().lower(), 0.0)
            elif key in ("class", "id") and value and tag != "body":
                known = [NAME_WEIGHTS[n] for n in _names(value) if n in NAME_WEIGHTS and not (n == "header" and above > 0)]
                if key == "id" and min(known, default=0.0) < 0:
                    # Ids of headings and sections are often made from the heading's words.
                    if tag in _HEADINGS:
                        continue
                    if _is_section(tag, attrs):
                        (self.lists if above > 0 else self.wrappers)[self.count] = [len(self.found)] * 2
                        continue
                weight += min(known, default=0.0) if min(known, default=0.0) < 0 else max(known, default=0.0)
        return max(-14.0, min(8.0, above + weight))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if not self._inline(tag):
            self.end_block()
        for k in range(len(self.open) - 1 if self.tags[tag] else 0, 0, -1):
            if self.open[k].tag == tag:
                self.end_elements(k)
                break
            if tag in INLINE and self.open[k].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._end_head()
        if not self.open[-1].hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "").lower() for k, v in attrs)


def _is_section(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag == "section" or any(k == "class" and v and "section" in v.split() for k, v in attrs)


def blocks_of(html: str) -> list[Block]:
    """The blocks of text of a page in order, white space turned into single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.end_elements(1)
    _judge_lists(parser.found, parser.lists.values())
    _judge_wrappers(parser.found, parser.wrappers.values())
    return parser.found


def _mark(blocks: Sequence[Block], spans: Iterable[Sequence[int]]) -> None:
    """Count the blocks of all spans as boilerplate; spans come in order of their starts."""
    done = 0
    for start, end in spans:
        for block in blocks[max(start, done):end]:
            block.evidence = max(-14.0, block.evidence - 14.0)
        done = max(done, end)


def _judge_lists(blocks: Sequence[Block], sections: Iterable[Sequence[int]]) -> None:
    """Count sections as boilerplate that are links for the most part."""
    more = [0, *accumulate(2 * min(b.linked, len(b.text)) - len(b.text) for b in blocks)]
    _mark(blocks, [(start, end) for start, end in sections if more[end] > more[start]])


def _judge_wrappers(blocks: Sequence[Block], elements: Iterable[Sequence[int]]) -> None:
    """Count elements as boilerplate unless they hold all content of the page; of nested ones the outermost is judged first."""
    content = [0, *accumulate(content_score(b) > 0 for b in blocks)]
    left, done, marked = content[-1], 0, []
    for start, end in elements:
        inside = content[end] - content[start]
        if start >= done and left > inside:
            marked.append((start, end))
            left, done = left - inside, end
    _mark(blocks, marked)


def content_score(block: Block) -> float:
    """How much more it costs to call a block boilerplate than to call it content."""
    size = len(block.text)
    prose = block.text[-1] in ".!?…:;\"'»”" and size > 40
    return _CONSTANT + block.evidence + _LINKS * min(1.0, block.linked / size) + _LENGTH * min(6.0, size / 50) + _PROSE * prose


def ties(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks next to each other on the page, and between blocks next to each other in a parent."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, TIE * 0.5 ** max(0, blocks[k - 1].depth + block.depth - 2 * block.shared - 2)))
        if block.parent in last and last[block.parent] < k - 1:
            edges.append((last[block.parent], k, TIE / 2))
        last[block.parent] = k
    return edges


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """The nodes on the source's side of a minimum cut.

    A node's score is its capacity from the source if positive, to the sink if negative. Flow is
    sent along shortest paths until none is left.
    """
    left = list(scores)
    near: list[list[int]] = [[] for _ in left]
    ends, room = [], []
    for a, b, capacity in edges:
        # Straight flow over one edge; most pages need no more.
        near[a].append(len(ends)), near[b].append(len(ends) + 1)
        ends += [b, a]
        flow = max(0.0, min(left[a], -left[b], capacity)) - max(0.0, min(left[b], -left[a], capacity))
        left[a] -= flow
        left[b] += flow
        room += [capacity - flow, capacity + flow]
    while True:
        came: dict[int, int] = {k: -1 for k, x in enumerate(left) if x > 1e-9}
        queue, end = deque(came), -1
        while queue and end < 0:
            node = queue.popleft()
            for edge in near[node]:
                other = ends[edge]
                if room[edge] > 1e-9 and other not in came:
                    came[other] = edge
                    if left[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end < 0:
            return [k in came for k in range(len(left))]
        path, node = [], end
        while came[node] >= 0:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        flow = min(left[node], -left[end], *[room[e] for e in path])
        left[node] -= flow
        left[end] += flow
        for edge in path:
            room[edge] -= flow
            room[edge ^ 1] += flow


def extract(html: str) -> str:
    """The main text of a page, a line for each block."""
    blocks = blocks_of(html)
    scores = [content_score(b) for b in blocks]
    kept = minimum_cut(scores, ties(blocks))
    if not any(kept):  # the surroundings don't outvote all that looks like content by itself
        kept = [score > 0 for score in scores]
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the html column replaced by ``text``, its main text; empty if there is none.

    The whole page is read. A null page counts as empty. Other columns stay as they are, but for one
    named ``text``, whose place is taken.
    """
    pages = pages if html_col == "text" else pages.drop("text")
    names = [f"c{k}" for k in range(len(pages.columns))]
    html = names[pages.columns.index(html_col)]
    others = [n for n in names if n != html]
    rows = pages.toDF(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                texts = [extract(x.as_py() or "") for x in part.column(html)]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in others], pa.array(texts, pa.string())], [*others, "text"])

    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes if n != html] + ["text string"])
    return rows.mapInArrow(run, schema).toDF(*[c for c in pages.columns if c != html_col], "text")
