"""Main text of web pages, by belief propagation on the tree of their elements.

Every element is either part of the article or not. Its tag, the words of its class, id and role, and the share
of its text that is links speak for one or the other; a potential on each edge ties a child to its parent. Both
are counted from labelled pages. One pass of messages up the tree and one down give every element's exact
probability, which decides on the text that stands directly in it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import read_table
from airsift.llm.labelled_pages import PAGES

# Elements without an end tag, and elements whose text is never shown as part of a page's text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title iframe object svg canvas select textarea button option form".split())
# Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag closes an open element of these, unless one of the listed limits stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
IN_PARAGRAPH = {"table", "td", "th", "button", "object"}
# Elements that introduce or close whatever holds them: an article's own speak otherwise than those of the page.
FRAMING = {"header", "footer"}
BLOCK = "#block"


class Element:
    __slots__ = ("tag", "parent", "words", "label", "linked", "shown", "within")

    def __init__(self, tag: str, parent: int, attributes: dict[str, str | None]):
        self.tag, self.parent = tag, parent
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower()
        self.words = {x.rstrip("s") for x in re.split(r"[^a-z]+", names) if x}
        self.label = attributes.get("data-main")
        self.linked = self.shown = 0
        self.within = False


class PageTree(HTMLParser):
    """The elements of a page, parents before children, and its text as (element, text or None at a block's edge)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", -1, {})]
        self.open, self.text = [0], []
        # Places in ``open`` by tag, and those of all blocks, so that no tag has to search the open elements.
        self.places = defaultdict(list)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.text.append((0, None))
            self._end_implied({"p"}, IN_PARAGRAPH)
        elif tag == "br":
            self.text.append((self.open[-1], " "))
        if tag in CLOSES:
            self._end_implied(*CLOSES[tag])
        if tag not in VOID:
            above = self.open[-1]
            self.elements.append(Element(tag, above, dict(attrs)))
            self.elements[-1].within = self.elements[above].within or self.elements[above].tag in ("article", "main")
            for key in self._keys(tag):
                self.places[key].append(len(self.open))
            self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    @staticmethod
    def _keys(tag: str) -> tuple[str, ...]:
        return (tag,) if tag in INLINE else (tag, BLOCK)

    def _nearest(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of ``tags``; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _end(self, place: int) -> None:
        while len(self.open) > place:
            for key in self._keys(self.elements[self.open.pop()].tag):
                self.places[key].pop()

    def _end_implied(self, tags: set[str], limits: set[str]) -> None:
        place = self._nearest(tags)
        if place > self._nearest(limits - tags):
            self._end(place)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.text.append((0, None))
        place = self._nearest((tag,))
        # The end of an element within a line doesn't reach beyond its block.
        if place and (tag not in INLINE or place > self._nearest((BLOCK,))):
            self._end(place)

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))


def measure_links(tree: PageTree) -> None:
    """Count each element's shown characters and those within links."""
    elements = tree.elements
    inside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.parent] or e.tag == "a"
    for i, text in tree.text:
        n = len(text.strip()) if text else 0
        elements[i].shown += n
        elements[i].linked += n * inside[i]
    for e in reversed(elements[1:]):
        elements[e.parent].shown += e.shown
        elements[e.parent].linked += e.linked


def evidence(e: Element) -> Iterator[str]:
    # A tag without names stands for itself; with names, mostly they speak.
    yield f"tag {e.tag}{' named' if e.words else ''}{' within' if e.within and e.tag in FRAMING else ''}"
    for word in e.words:
        yield f"word {word}"
    if e.shown and e.tag not in INLINE:
        yield f"links {min(3, 4 * e.linked // e.shown)}"


class PageModel:
    """Log potentials of elements and of parent-child edges, counted from labelled pages."""

    def __init__(self, pages: tuple[str, ...] = PAGES):
        seen, totals, edges = Counter(), Counter(), Counter()
        for html in pages:
            tree = PageTree(html)
            measure_links(tree)
            labels = [1]
            for e in tree.elements[1:]:
                label = int(e.label) if e.label else labels[e.parent]
                labels.append(label)
                edges[labels[e.parent], label] += 1
                # Only where a label begins does an element itself speak for it; below, the edge carries it on.
                weight = 1.0 if e.label or label else 0.25
                totals[label] += weight
                for x in evidence(e):
                    seen[x, label] += weight
        names = {x for x, _ in seen}
        self.words = {x.removeprefix("word ") for x in names if x.startswith("word ")}
        share = totals[1] / totals[0]
        self.evidence = {x: math.log((seen[x, 1] + 0.1 * share) / (seen[x, 0] + 0.1) / share) for x in names}
        # What stands outside the article never leads back into it, but for the smoothing.
        self.edge = [[math.log((edges[a, b] + 0.01) / (edges[a, 0] + edges[a, 1] + 0.02)) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, tree: PageTree) -> list[float]:
        """The probability of every element to be part of the article."""
        measure_links(tree)
        elements, edge = tree.elements, self.edge
        for e in elements:
            # Names that no labelled page has, such as generated ones, say nothing.
            e.words &= self.words
        own = [[0.0, sum(self.evidence.get(x, 0.0) for x in evidence(e))] for e in elements]
        own[0] = [-20.0, 0.0]
        up = [[0.0, 0.0] for _ in elements]
        for i in range(len(elements) - 1, 0, -1):
            up[i] = [_log_sum(edge[a][0] + own[i][0], edge[a][1] + own[i][1]) for a in (0, 1)]
            above = own[elements[i].parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        # ``own`` now holds what an element and all below it say; ``down`` adds what the rest of the page says.
        belief = [own[0]]
        for i in range(1, len(elements)):
            above = belief[elements[i].parent]
            rest = [above[a] - up[i][a] for a in (0, 1)]
            top = max(rest)
            down = [_log_sum(rest[0] - top + edge[0][b], rest[1] - top + edge[1][b]) for b in (0, 1)]
            belief.append([own[i][b] + down[b] for b in (0, 1)])
        return [1 / (1 + math.exp(min(700.0, b[0] - b[1]))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def main_text(html: str | None, model: PageModel) -> str:
    """The article's blocks, one per line, with white space inside a block as single spaces."""
    if not html:
        return ""
    tree = PageTree(html)
    chances = model.marginals(tree)
    kept, shown = [True], [True]
    for i, e in enumerate(tree.elements[1:], 1):
        shown.append(shown[e.parent] and e.tag not in HIDDEN)
        # Text in a line follows the block that holds it.
        kept.append(shown[i] and (kept[e.parent] if e.tag in INLINE and not e.words else chances[i] >= 0.5))
    blocks, line = [], []
    for i, text in [*tree.text, (0, None)]:
        if text is None:
            if block := " ".join("".join(line).split()):
                blocks.append(block)
            line = []
        elif kept[i]:
            line.append(text)
    return "\n".join(blocks)


def article_text(html: str = "html", pages: tuple[str, ...] = PAGES) -> Column:
    """Column with the main text of a page; an empty text for null or empty pages and those without an article."""
    model = PageModel(pages)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, model) for x in htmls], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", article_text().alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
