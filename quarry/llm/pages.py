"""Extract the main text of web pages by a minimum cut.

A page is a sequence of text blocks.  Each block gets a cost for calling it
content and a cost for calling it boilerplate, from the elements around it, their
class names, its length and its share of link text.  A form or a named element
that frames the page's own text says nothing about it.  Neighbours on the page and
in the element tree should have the same label, so an edge between them costs
something where labels differ.  The labelling with the least total cost is a
minimum cut: content blocks stay connected to the source, boilerplate to the sink.

Every page is a small graph of its own, solved in the task that reads the page.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.llm.arrow_rows import slices, with_columns
from quarry.sources.tables import read_table

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
#: Elements whose text is never shown as part of a page's prose.
HIDDEN_TAGS = frozenset(
    "head script style template noscript iframe object svg canvas audio video select textarea button".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and roles that hold boilerplate whatever stands inside them.  Forms
#: and elements with reader names do so too, unless they frame the page's own text.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Parts of class names and ids that tell of boilerplate or of content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies copyright footer form gdpr"
    " header login masthead menu modal nav navbar navigation newsletter notice popup promo share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
READER_NAMES = frozenset("comment comments disqus discussion replies respond related recommended".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Evidence for content in the terms of a log-odds score.
IN_BOILERPLATE, IN_ARTICLE, NAMED_BOILERPLATE, NAMED_CONTENT = -12.0, 5.0, -5.0, 2.0
BASE, PER_WORD, MOST_WORDS, SENTENCE, LINK_TEXT = -1.0, 0.08, 40, 0.5, -4.0
#: Titles, list items and cells are short by nature, so their neighbours decide.
SHORT_TAGS, BASE_OF_SHORT = frozenset("h1 h2 h3 h4 h5 h6 li dt dd th td caption figcaption".split()), -0.3
#: Cost of different labels for blocks that follow each other, and for siblings.
#: A title is tied to the block that follows it.
NEXT_BLOCK, SAME_PARENT, TITLE = 0.2, 0.3, 1.0
TITLE_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Element:
    """An element: its score for content and whether it settles the label.

    ``frame`` says that the page's own text stands inside.
    """

    tag: str
    number: int
    above: Element | None = None
    role: str = ""
    names: frozenset[str] = frozenset()
    score: float = 0.0
    sticky: bool = False
    hidden: bool = False
    link: bool = False
    frame: bool = False

    def upwards(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        one: Element | None = self
        while one:
            yield one
            one = one.above

    @property
    def fixed(self) -> bool:
        """Whether this is boilerplate by its tag or role."""
        return self.tag in BOILERPLATE_TAGS or self.role in BOILERPLATE_ROLES

    @property
    def wrapper(self) -> bool:
        """Whether this is boilerplate unless it frames the page's own text."""
        return self.tag == "form" or not self.names.isdisjoint(READER_NAMES)

    @property
    def named(self) -> bool:
        """Whether its names tell of boilerplate, as those of a page's frame may do too."""
        return not self.names.isdisjoint(BOILERPLATE_NAMES)

    @property
    def article(self) -> bool:
        return self.tag in ("article", "main") or self.role in ("article", "main")


@dataclass
class Block:
    """A run of text without a block boundary inside."""

    inside: Element
    parent: int
    text: list[str] = field(default_factory=list)
    link_chars: int = 0
    tag: str = ""


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", 0)]
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.elements: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self.current:
            self.current.text.append(" ")
        if tag in BLOCK_TAGS:
            self.current = None
            # A new block ends an open paragraph, and a list item the one before it.
            for closed in {"p", tag} & {"p", "li", "dt", "dd", "tr", "td", "th"}:
                self.close_open(closed, BLOCK_TAGS - {"p"})
        if tag in VOID_TAGS:
            return
        above, values = self.open[-1], {name: value or "" for name, value in attrs}
        named = f"{values.get('class', '')} {values.get('id', '')}"
        names = frozenset(n.lower() for n in _NAME.findall(named)) if named != " " else frozenset()
        one = Element(tag, len(self.elements) + 1, above, values.get("role", ""), names)
        one.hidden = above.hidden or tag in HIDDEN_TAGS or "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        # An anchor without a target is no link, and it is often never closed.
        one.link = above.link or tag == "a" and "href" in values
        self.elements.append(one)
        self.open.append(one)

    def rate_all(self) -> None:
        """Set the scores of all elements, once the whole page is known."""
        if any(one.wrapper or one.named for one in self.elements):
            self.find_frames()
        for one in self.elements:
            one.score, one.sticky = one.above.score, one.above.sticky
            if not one.sticky and one.tag not in ("html", "body"):
                self.rate(one)

    def find_frames(self) -> None:
        """Mark the forms and named elements that frame the page's own text.

        These are the elements around a main element, a form or named element with
        more text than the rest of the page, and the elements around the longest article if it
        outweighs the text that stands in no form, named element or boilerplate.
        The last rule tells a page's article from one that is a reader's comment.
        """
        for one in self.elements:
            if "main" in (one.tag, one.role) and not one.hidden:
                around = list(one.upwards())
                if not any(e.fixed for e in around):
                    for outer in around:
                        outer.frame = True
        # Only elements that matter below are listed, so deep nesting costs little.
        outside: dict[int, tuple[Element, ...]] = {0: ()}
        for one in self.elements:
            above = outside[one.above.number]
            matters = one.fixed or one.wrapper or one.named or one.article or one.tag == "header"
            outside[one.number] = (one, *above) if matters else above
        texts = [(len(" ".join("".join(block.text).split())), outside[block.inside.number]) for block in self.blocks]
        inside, total = Counter(), sum(length for length, _ in texts)
        for length, around in texts:
            for one in around:
                if one.tag == "form" or one.named:
                    inside[one.number] += length
        for one in self.elements:
            one.frame |= 2 * inside[one.number] > total
        free, in_article = 0, Counter()
        for length, around in texts:
            if any(e.fixed or e.tag == "header" for e in around):
                continue
            if not any(e.wrapper and not e.frame for e in around):
                free += length
            for outermost in [e for e in around if e.article][-1:]:
                in_article[outermost.number] += length
        for number, length in in_article.most_common(1):
            if length > free:
                for outer in self.elements[number - 1].upwards():
                    outer.frame = True

    def rate(self, one: Element) -> None:
        """Set an element's score from its tag, role, class and id."""
        if one.fixed or (one.wrapper and not one.frame):
            one.score, one.sticky = IN_BOILERPLATE, True
        elif one.tag == "header":
            one.score, one.sticky = (one.score, False) if one.score >= IN_ARTICLE else (IN_BOILERPLATE, True)
        elif one.named and not one.wrapper and not one.frame:
            one.score = NAMED_BOILERPLATE
        elif one.article:
            one.score = IN_ARTICLE
        elif one.names & CONTENT_NAMES:
            one.score = max(one.score, NAMED_CONTENT)

    def close_open(self, tag: str, barrier: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` with all that is open inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in barrier:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
        self.close_open(tag)

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if inside.hidden:
            return
        if self.current is None:
            if not data.strip():
                return
            at = len(self.open) - 1
            while at and self.open[at].tag not in BLOCK_TAGS:
                at -= 1
            self.current = Block(inside, self.open[max(0, at - 1)].number, tag=self.open[at].tag)
            self.blocks.append(self.current)
        self.current.text.append(data)
        if inside.link:
            self.current.link_chars += len(data.strip())


def content_score(block: Block, text: str) -> float:
    """Log-odds that a block is content."""
    words = min(MOST_WORDS, text.count(" ") + 1)
    base = BASE_OF_SHORT if block.tag in SHORT_TAGS else BASE
    sentence = SENTENCE if text[-1] in ".!?…。" else 0.0
    return block.inside.score + base + PER_WORD * words + sentence + LINK_TEXT * min(1.0, block.link_chars / len(text))


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node with score s > 0 is tied to the source by capacity s, one with s < 0
    to the sink by -s.  ``edges`` holds the capacities between nodes, the same in
    both directions.  Flow is pushed along shortest paths, level by level.
    """
    supply, demand = [max(0.0, s) for s in scores], [max(0.0, -s) for s in scores]
    room: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        room[a][b] = room[b][a] = capacity
    least = 1e-9

    def levels() -> list[int]:
        level = [0 if s > least else -1 for s in supply]
        queue = deque(i for i, s in enumerate(supply) if s > least)
        while queue:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > least and level[other] < 0:
                    level[other] = level[node] + 1
                    queue.append(other)
        return level

    level = levels()
    while any(need > least and reached >= 0 for need, reached in zip(demand, level, strict=True)):
        ways = [iter(list(room[i])) for i in range(len(scores))]
        for start in [i for i, s in enumerate(supply) if s > least]:
            path = [start]
            while path and supply[start] > least:
                node = path[-1]
                if demand[node] > least:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min([supply[start], demand[node], *(room[a][b] for a, b in steps)])
                    supply[start] -= flow
                    demand[node] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                    ways[start] = iter(list(room[start]))
                    continue
                step = next((o for o in ways[node] if level[o] == level[node] + 1 and room[node][o] > least), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)
        level = levels()
    return [reached >= 0 for reached in level]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.rate_all()
    blocks = [(block, text) for block in page.blocks if (text := " ".join("".join(block.text).split()))]
    edges: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_BLOCK + (TITLE if blocks[i - 1][0].tag in TITLE_TAGS else 0.0)
        if block.parent in last_child:
            pair = (last_child[block.parent], i)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last_child[block.parent] = i
    content = minimum_cut([content_score(block, text) for block, text in blocks], edges)
    return "\n".join(text for (_, text), keep in zip(blocks, content, strict=True) if keep)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the main text of ``column`` in ``text`` instead of the markup.

    White space inside a block becomes one space, and blocks are joined by line
    feeds.  A NULL or empty page, or one without content, has empty text.  All
    rows and other columns are kept; an older ``text`` column is replaced.
    """
    kept = [f for f in pages.schema if f.name not in ("text", column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                texts = pa.array([main_text(html) for html in part.column(column).to_pylist()], pa.string())
                yield with_columns(part, text=texts).select([*[f.name for f in kept], "text"])

    used = pages.select(*[f.name for f in kept], column)
    return used.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
