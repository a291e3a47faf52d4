"""Main text of web pages, by a graphical model over the tree of their elements.

Every element and every run of text is content or not. Its own features speak for
one of the two, and so does the state of its parent. Messages passed up from the
leaves and back down from the root sum over all states of all other nodes, which
gives each node's exact chance of being content.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm.page_examples import PAGES

# Elements that start a block of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split())
# Elements whose text is never shown as part of an article.
HIDDEN = frozenset("""button canvas datalist head iframe math noscript object option script select style svg template
    textarea title""".split())
# All that a head can hold; anything else ends it, since its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends an open one of these, up to the nearest of the elements behind it.
ENDS = {**{tag: ("p", ()) for tag in BLOCKS}, "li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)),
        "dd": ("dt dd", ("dl",)), "tr": ("tr", ("table",)), "td": ("td th", ("tr", "table")),
        "th": ("td th", ("tr", "table"))}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMED_BY = ("class", "id", "role")
# Words that names of page parts rarely hold, but names made from headings do.
SMALL_WORDS = frozenset("a about and by for from how in is of on or the what why with".split())


def name_words(value: str) -> list[str]:
    """The words of an element's names; a name made from a heading, like comments-on-policy, says nothing."""
    found = [[w.lower() for w in _NAME.findall(name)] for name in value.split()]
    return [w for words in found for w in (["heading"] if len(words) > 2 and not SMALL_WORDS.isdisjoint(words) else words)]


@dataclass
class Node:
    parent: int
    features: list[str]
    text: list[str] = field(default_factory=list)
    linked: int = 0
    label: int = 0


class PageTree(HTMLParser):
    """Blocks and runs of text of a page, parents before children and in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["page"])]
        self.open: list[tuple[str, int, int]] = []  # tag, node, label
        self.count: Counter = Counter()  # open elements by tag
        self.run: Node | None = None
        self.hidden = self.links = 0
        self.feed(html)
        self.close()

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or (self.in_head() and tag not in HEAD_PARTS):
            self.end(["head"], ())
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            ended, within = ENDS[tag]
            self.end(ended.split(), within)
            if tag in ("li", "dt", "dd", "tr", "td", "th"):
                self.end(["p"], (tag,))
        if tag in VOID:
            self.run = None if tag in BLOCKS else self.run
            return
        _, node, label = self.open[-1] if self.open else ("", 0, 0)
        values = dict(attrs)
        label = 0 if "data-other" in values else 1 if "data-main" in values else label
        if tag in BLOCKS:
            words = {w for name in NAMED_BY for w in name_words(values.get(name) or "")}
            self.nodes.append(Node(node, [f"tag {tag}", *(f"name {w}" for w in sorted(words))], label=label))
            node = len(self.nodes) - 1
            self.run = None
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.open.append((tag, node, label))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.end([tag], ())

    def end(self, tags: list[str], within: tuple) -> None:
        """Close the innermost of ``tags`` and all inside it, but nothing around ``within``."""
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in tags:
                for gone, _, _ in self.open[depth:]:
                    self.count[gone] -= 1
                    self.hidden -= gone in HIDDEN
                    self.links -= gone == "a"
                    self.run = None if gone in BLOCKS else self.run
                del self.open[depth:]
                return
            if name in within or (tags == ["p"] and name in BLOCKS):
                return

    def handle_data(self, data: str) -> None:
        if self.in_head() and not data.isspace():
            self.end(["head"], ())
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            _, node, label = self.open[-1] if self.open else ("", 0, 0)
            self.run = Node(node, [], label=label)
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.linked += len(data) if self.links else 0


def page_nodes(html: str) -> list[Node]:
    """The nodes of a page with the features of its text runs."""
    nodes = PageTree(html).nodes
    for node in nodes:
        if node.text:
            length = sum(map(len, node.text))
            place = "bare" if nodes[node.parent].features[0] in ("page", "tag html", "tag body") else "text"
            node.features = [place, f"links {round(2 * node.linked / length)}", f"size {min(3, length // 50)}"]
    return nodes


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _chance(x: float) -> float:
    return 0.5 * (1 + math.tanh(x / 2))


@dataclass
class PageModel:
    """Log potentials: of each feature for content, and of (parent, child) states."""

    features: dict[str, float]
    pairs: list[list[float]]

    def beliefs(self, nodes: list[Node]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of content for each node: from below, its parent without it, and from everywhere."""
        (a, b), (c, d) = self.pairs
        below = [sum(self.features.get(f, 0.0) for f in node.features) for node in nodes]
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            x = below[i]
            sent[i] = c + _softplus(d - c + x) - a - _softplus(b - a + x)
            below[nodes[i].parent] += sent[i]
        rest, total = [0.0] * len(nodes), list(below)
        for i in range(1, len(nodes)):
            x = rest[i] = total[nodes[i].parent] - sent[i]
            total[i] += b + _softplus(d - b + x) - a - _softplus(c - a + x)
        return below, rest, total


def train(pages: list[str] = PAGES, rounds: int = 400, rate: float = 0.3, decay: float = 0.002) -> PageModel:
    """Raise the likelihood of the labels by gradient steps; the model's marginals give the gradient."""
    trees = [page_nodes(page) for page in pages]
    model = PageModel(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    for _ in range(rounds):
        slope: dict[str, float] = defaultdict(float)
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for nodes in trees:
            below, rest, total = model.beliefs(nodes)
            for i, node in enumerate(nodes):
                for f in node.features:
                    slope[f] += node.label - _chance(total[i])
                if i:
                    pairs[nodes[node.parent].label][node.label] += 1
                    logs = [model.pairs[p][s] + p * rest[i] + s * below[i] for p in (0, 1) for s in (0, 1)]
                    top = max(logs)
                    shares = [math.exp(x - top) for x in logs]
                    for at, share in enumerate(shares):
                        pairs[at // 2][at % 2] -= share / sum(shares)
        for f, g in slope.items():
            model.features[f] += rate * (g / len(trees) - decay * model.features[f])
        for p in (0, 1):
            for s in (0, 1):
                model.pairs[p][s] += rate * (pairs[p][s] / len(trees) - decay * model.pairs[p][s]) / 4
    return PageModel(dict(model.features), model.pairs)


def extract(html: str | None, model: PageModel) -> str:
    """Text blocks that are more likely content than not, joined by an empty line."""
    nodes = page_nodes(html) if html else []
    total = model.beliefs(nodes)[2] if nodes else []
    blocks = (" ".join("".join(n.text).split()) for n, odds in zip(nodes, total) if n.text and odds > 0)
    return "\n\n".join(filter(None, blocks))


def main_text(html: Column, model: PageModel) -> Column:
    """Main text of a column of pages; empty for null pages and pages without any."""

    @F.arrow_udf("string")
    def compute(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py(), model) for p in pages], pa.string())

    return compute(html)


def extract_pages(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with text and n_chars in place of the html. Columns of these names are replaced."""
    return (pages.withColumn("text", main_text(F.col(html_col), model or train()))
            .withColumn("n_chars", F.length("text").cast("long")).drop(*({html_col} - {"text"})))
