"""Main text of web pages, by a tree-structured graphical model over the elements.

Each element is a node that is article text or not. What is seen of it (tag,
attribute names, its text and links) gives a node potential, and one coupling
between parent and child, which favours equal labels, is the edge potential. Sum-
product messages passed up and then down the tree give each node's exact
marginal, so a plain paragraph is judged by what it stands in. Node potentials and
coupling are learnt from labelled pages. Names that these do not hold say nothing, like
no name. Inline elements belong to the block around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 12
# Strength of the tie between parent and child before training, in half log-odds.
COUPLING = 1.0
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style template noscript title textarea select option button iframe object svg head".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
PLAIN = frozenset("p div li ul ol dl dt dd table tbody tr td th pre blockquote figure figcaption h2 h3 h4 h5 h6 section".split())
# An opening tag that ends an open element of the same group.
CLOSES = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "parent", "names", "length", "linked", "label")

    def __init__(self, tag: str, parent: int, names: str, label: int | None):
        self.tag, self.parent, self.names, self.label = tag, parent, names, label
        self.length = self.linked = 0


class PageTree(HTMLParser):
    """Block elements in page order and the text runs between tags; tolerates unclosed and stray tags.

    The first node is the page itself.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1, "", 0)]
        self.open = [0]
        self.in_link = False
        self.runs: list[tuple[int, str]] = []
        # A tag that the page's end cuts off is no text.
        self.feed(re.sub(r"<[/!a-zA-Z][^<>]*$", "", html))
        self.close()

    def _end(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` stands between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(attrs)
        label = given.get("data-main")
        if tag in INLINE or tag in VOID or tag in ("html", "body"):
            self.in_link = self.in_link or tag == "a"
            if tag == "body" and label in ("0", "1"):
                self.nodes[0].label = int(label)
            if tag not in INLINE and tag != "img":
                self.runs.append((self.open[-1], " "))
            return
        self.in_link = False
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), frozenset({"td", "th", "article", "section", "div"}))
        elif tag in CLOSES:
            self._end(CLOSES[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        names = " ".join(filter(None, (given.get(name) for name in ("class", "id", "role"))))
        parent = self.open[-1]
        self.runs.append((parent, " "))
        self.nodes.append(Node(tag, parent, names, int(label) if label in ("0", "1") else self.nodes[parent].label))
        self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self._end((tag,))
        self.runs.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        self.runs.append((at, data))
        size = len(data.strip())
        self.nodes[at].length += size
        self.nodes[at].linked += size * self.in_link


@lru_cache(maxsize=1 << 16)
def _name_features(tag: str, names: str) -> tuple[int, ...]:
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    named = [f"tag {tag}", *(f"name {part}" for part in parts), *([] if parts else ["unnamed"])]
    return tuple(xxhash.xxh32_intdigest(name) % (SIZE - 16) for name in named)


def _features(node: Node, below: int, linked: int) -> tuple[int, ...]:
    """Names and the share of linked text. A plain block without links shows nothing: what it stands in decides."""
    share = min(int(4 * linked / below), 3) if below else 0
    if node.tag in PLAIN and not node.names:
        return (SIZE - share,) if share else ()
    return (*_name_features(node.tag, node.names), *((SIZE - 4 - share,) if share else ()))


def node_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    below, linked = [n.length for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        below[nodes[i].parent] += below[i]
        linked[nodes[i].parent] += linked[i]
    return [_features(node, below[i], linked[i]) for i, node in enumerate(nodes)]


def _message(odds: np.ndarray, coupling: float) -> np.ndarray:
    """Log-odds that neighbours with log-odds ``odds`` pass on over an edge."""
    return np.logaddexp(coupling + odds, -coupling) - np.logaddexp(odds - coupling, coupling)


def beliefs(odds: np.ndarray, parents: np.ndarray, depths: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact log-odds of every node being article text, and of being what its parent is; messages go up the tree, then down."""
    odds, sent, same = odds.copy(), np.zeros(len(odds)), np.zeros(len(odds))
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max(initial=0) + 1)))[1:]
    for level in reversed(levels):
        sent[level] = _message(odds[level], coupling)
        np.add.at(odds, parents[level], sent[level])
    for level in levels:
        above, below = odds[parents[level]] - sent[level], odds[level]
        same[level] = 2 * coupling + np.logaddexp(0, above + below) - np.logaddexp(above, below)
        odds[level] = below + _message(above, coupling)
    return odds, same


def marginals(odds: np.ndarray, parents: np.ndarray, depths: np.ndarray, coupling: float = COUPLING) -> np.ndarray:
    return beliefs(odds, parents, depths, coupling)[0]


def _shape(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    depths = np.zeros(len(nodes), np.int64)
    for i, node in enumerate(nodes[1:], 1):
        depths[i] = depths[node.parent] + 1
    return np.array([node.parent for node in nodes]), depths


def _potentials(features: list[tuple[int, ...]], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[list(f)].sum() if f else 0.0 for f in features])


def train_page_model(pages: Iterable[str], steps: int = 400, rate: float = 1.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the node features and, last, the coupling: maximum likelihood of the labels.

    The slope of each is what the model expects minus what the labels show.
    """
    features, labels, shapes, size = [], [], [], 0
    for page in pages:
        nodes = PageTree(page).nodes
        parents, depths = _shape(nodes)
        shapes.append((parents + size, depths))
        features += node_features(nodes)
        labels += [n.label for n in nodes]
        size += len(nodes)
    parents, depths = (np.concatenate(s) for s in zip(*shapes))
    owner = np.repeat(np.arange(size), [len(f) for f in features])
    columns = np.concatenate([np.array(f, np.int64) for f in features])
    labels, child = np.array(labels), depths > 0
    alike = labels[child] == labels[parents[child]]
    weights, seen = np.append(np.zeros(SIZE), COUPLING), np.full(SIZE + 1, 1e-8)
    for _ in range(steps):
        odds, same = beliefs(np.bincount(owner, weights[columns], minlength=size), parents, depths, weights[-1])
        error = (1 / (1 + np.exp(-odds)) - labels) / size
        slope = np.bincount(columns, error[owner], minlength=SIZE + 1) + penalty * weights / size
        slope[-1] = 2 * np.sum(1 / (1 + np.exp(-same[child])) - alike) / size
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The article's blocks in page order, joined by one space; empty for a null or textless page.

    A block without a telling tag, name or surrounding counts as article, a bare list of links included.
    """
    if not html:
        return ""
    tree = PageTree(html)
    shown = [True] * len(tree.nodes)
    for i, node in enumerate(tree.nodes):
        shown[i] = node.tag not in HIDDEN and (i == 0 or shown[node.parent])
    article = marginals(_potentials(node_features(tree.nodes), weights), *_shape(tree.nodes), weights[-1])
    kept = "".join(text if shown[at] and article[at] >= 0 else " " for at, text in tree.runs)
    return " ".join(kept.split())


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html)."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(pages_: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, shared.value) for html in pages_], dtype=object)

    return pages.select("page_id", "url", F.pandas_udf(extract, "string")(F.col("html").cast("string")).alias("text"))
