"""Main text of web pages by a graphical model over the page's tree.

Every block element is a node that either belongs to the article or doesn't.
Its tag, its class names and the look of its text speak for one or the other,
and its parent and children pull it towards their own side. Messages passed up
and down the tree add all this up exactly, giving each node the probability
that it is content; blocks of likely nodes make the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterspark.llm.labelled_pages import PAGES
from rosterspark.llm.tables import map_batches, read

#: Elements whose text flows on within the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a page never shows as prose.
HIDDEN = frozenset(
    "script style head title template noscript textarea select option button iframe object svg math canvas audio video".split())
#: An open element of the first kind ends where one of the second begins.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                   "p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "head": frozenset(["body"]),
}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block element: its names, its mark in a labelled page, and characters of its own text."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    main: str | None = None
    chars: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """Reads a page into nodes, parents before children, and numbered blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1)]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]  # tag and node; inline elements share their block's node
        self.hidden = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._add("\n")
            return
        for i in range(len(self.open) - 1, 0, -1):
            if tag in _ENDED_BY.get(self.open[i][0], ()):
                self._close(i)
                break
            if self.open[i][0] not in INLINE and self.open[i][0] != "p":
                break
        node = self.open[-1][1]
        if tag not in INLINE:
            own = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-main")}
            words = _WORD.findall(" ".join(own.get(k, "") for k in ("class", "id", "role")).lower())
            self.nodes.append(Node(tag, node, words, own.get("data-main", self.nodes[node].main)))
            node, self.fresh = len(self.nodes) - 1, True
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def _close(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self._add(data)

    def _add(self, data: str) -> None:
        node = self.open[-1][1]
        if self.fresh:
            self.blocks.append((node, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        n = len(data.strip())
        self.nodes[node].chars += n
        self.nodes[node].linked += n if self.links else 0

    def features(self) -> list[list[str]]:
        """What speaks for each node's side: tag, names, and length and links of all text in it."""
        chars, linked = [n.chars for n in self.nodes], [n.linked for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            chars[self.nodes[i].parent] += chars[i]
            linked[self.nodes[i].parent] += linked[i]
        return [
            [f"tag {n.tag}", *(f"name {w}" for w in set(n.names)),
             f"chars {min(3, int(math.log10(c + 1)))}", f"links {round(2 * a / c) if c else 0}"]
            for n, c, a in zip(self.nodes, chars, linked, strict=True)]


@dataclass(frozen=True)
class PageModel:
    """Log odds of features, and potentials between the sides of parent and child."""

    odds: dict[str, float]
    follow: tuple[tuple[float, float], tuple[float, float]]  # [parent][child], 1 is content

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of every node to be content, by the sum-product algorithm."""
        nodes, follow = tree.nodes, self.follow
        up: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        below = []
        for names in tree.features():
            odds = max(-30.0, min(30.0, sum([self.odds.get(name, 0.0) for name in names])))
            p = 1 / (1 + math.exp(-odds))
            below.append([1 - p, p])
        for i in range(len(nodes) - 1, 0, -1):
            other, main = below[i]
            message = (follow[0][0] * other + follow[0][1] * main, follow[1][0] * other + follow[1][1] * main)
            total = message[0] + message[1]
            up[i] = (message[0] / total, message[1] / total)
            parent = below[nodes[i].parent]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            scale = parent[0] + parent[1]
            parent[0], parent[1] = max(parent[0] / scale, 1e-100), max(parent[1] / scale, 1e-100)
        belief = [tuple(below[0])]
        for i in range(1, len(nodes)):
            around = belief[nodes[i].parent]
            other, main = around[0] / up[i][0], around[1] / up[i][1]
            here = (
                below[i][0] * (other * follow[0][0] + main * follow[1][0]),
                below[i][1] * (other * follow[0][1] + main * follow[1][1]))
            total = here[0] + here[1]
            belief.append((max(here[0] / total, 1e-100), max(here[1] / total, 1e-100)))
        return [main for _, main in belief]

    def text(self, html: str) -> str:
        """Text of the blocks that are likely content, in page order."""
        tree = PageTree(html)
        main = self.marginals(tree)
        blocks = (" ".join("".join(pieces).split()) for node, pieces in tree.blocks if main[node] > 0.5)
        return " ".join(block for block in blocks if block)


def fit_pages(pages: list[str], rare: float = 0.05, looks: float = 10.0) -> PageModel:
    """Learn from pages whose elements are marked with ``data-main``; see ``labelled_pages``.

    ``rare`` and ``looks`` are counts added to those seen: a tag or class name
    is telling even if rare, while length and links only lean to one side.
    """
    seen, totals, follow = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]]
    for page in pages:
        tree = PageTree(page)
        sides = [int(n.main == "1") for n in tree.nodes]
        for node, side, names in zip(tree.nodes, sides, tree.features(), strict=True):
            seen[side].update(names)
            totals[side] += 1
            if node.parent >= 0:
                follow[sides[node.parent]][side] += 1
    odds = {}
    for name in seen[0] | seen[1]:
        more = looks if name.startswith(("chars", "links")) else rare
        odds[name] = math.log((seen[1][name] + more) / (totals[1] + more) * (totals[0] + more) / (seen[0][name] + more))
    (a, b), (c, d) = follow
    return PageModel(odds, ((a / (a + b), b / (a + b)), (c / (c + d), d / (c + d))))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_pages(PAGES)


def extract_text(df: DataFrame, keep: list[str], html: str = "html", model: PageModel | None = None) -> DataFrame:
    """``keep`` columns of each page with its main ``text`` and ``n_chars``, its code points.

    A null page is empty and, like a page without an article, has an empty
    text. Repeated rows agree, other columns play no part and an empty table
    gives an empty result.
    """
    model = model or default_model()

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [model.text(page.as_py() or "") for page in batch.column(html)]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return map_batches(df.select(*dict.fromkeys([*keep, html])), keep, "text string, n_chars long", run)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages"), ["page_id", "url"])
