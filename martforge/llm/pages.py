"""Main text of web pages: a tree-structured graphical model over the page's blocks.

Every block element is a node that is main text or not. A node's own look gives a potential, and so
does each parent-child pair. Two passes of sum-product messages, up and down the tree, give the
probability of every node given the whole page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.sample_pages import labelled_pages

SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button", "canvas"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: What a head may hold; anything else ends it, with or without a tag that says so.
IN_HEAD = {"title", "meta", "link", "style", "script", "base", "noscript", "template"}
#: Elements that a new element of the same group ends, up to the element that holds them.
SIBLINGS = {"li": ("li", {"ul", "ol", "menu"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr"}), "th": ("td th", {"tr"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"})}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id and role that speak for main text and against it.
MAIN_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "consent",
    "copyright", "footer", "form", "header", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
    "pagination", "popup", "promo", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "tags", "toolbar", "widget",
}
KINDS = {
    "text": {"p", "blockquote", "pre", "figcaption"}, "heading": {"h1", "h2", "h3", "h4", "h5", "h6"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"}, "table": {"table", "tbody", "thead", "tfoot", "tr", "td", "th"},
    "frame": {"nav", "header", "footer", "aside", "menu", "form", "fieldset", "dialog"}, "main": {"article", "main"},
    "root": {"html", "body"},
}
#: Longer names that begin with one of these, such as ``commentlist``, speak against main text too.
_OTHER_STARTS = tuple(n for n in OTHER_NAMES if len(n) > 5)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    tag: str
    parent: int
    names: set[str]
    labelled: bool = False
    text: int = 0
    linked: int = 0


@dataclass
class Page:
    """Nodes in page order, parents first, and the runs of text with the node that holds each."""

    nodes: list[Node] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds a page's tree; unclosed and stray tags are settled as browsers do it, roughly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("html", -1, set())])
        self.open, self.silent, self.links, self.pieces = [0], [], 0, []
        self.held = Counter(["html"])  # open elements by tag

    def end_run(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.page.runs.append((self.open[-1], text))
            self.page.nodes[self.open[-1]].text += len(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD or tag == "body":
            self.silent.clear()
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
                return
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS and tag != "html":
            self.end_run()
            self.close_before(tag)
            given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-main")}
            names = {n.lower() for k, v in given.items() if k != "data-main" for n in _NAME.findall(v)}
            names |= {start for n in names for start in _OTHER_STARTS if n.startswith(start)}
            self.page.nodes.append(Node(tag, self.open[-1], names, "data-main" in given))
            self.open.append(len(self.page.nodes) - 1)
            self.held[tag] += 1

    def close_from(self, depth: int) -> None:
        self.held.subtract(self.page.nodes[i].tag for i in self.open[depth:])
        del self.open[depth:]

    def close_before(self, tag: str) -> None:
        nodes = self.page.nodes
        while nodes[self.open[-1]].tag in ("p", *KINDS["heading"]):
            self.close_from(-1)
        group, holders = SIBLINGS.get(tag, ("", set()))
        # Only look where there is something to find, so that deep pages take no longer than flat ones.
        for depth in range(len(self.open) - 1, 0, -1) if any(self.held[t] for t in group.split()) else ():
            held = nodes[self.open[depth]].tag
            if held in holders:
                break
            if held in group.split():
                self.close_from(depth)
                break

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.end_run()
            if tag != "html" and self.held[tag] > 0:
                self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.page.nodes[self.open[i]].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.page.nodes[self.open[-1]].linked += len(data.strip())


def read_page(html: str) -> Page:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_run()
    return reader.page


def _look(node: Node) -> list[float]:
    """What a node's own tag, names and text say."""
    return [
        1.0, *(float(node.tag in tags) for tags in KINDS.values()),
        float(bool(node.names & MAIN_NAMES)), float(bool(node.names & OTHER_NAMES)),
        math.log1p(min(node.text, 200)) / 5, min(1.0, node.linked / node.text) if node.text else 0.0,
    ]


class PageModel:
    """Weights of the nodes' looks, and how strongly parents and children agree."""

    def __init__(self, pages: list[Page]):
        looks, labels = [], []
        for page in pages:
            inside: list[bool] = []
            for node in page.nodes:
                framed = node.tag in KINDS["frame"] or bool(node.names & OTHER_NAMES)
                above = node.parent >= 0 and inside[node.parent]
                inside.append(node.labelled or (above and not framed))
                looks.append([*_look(node), 1.0 if above else -1.0])
            labels += inside
        x, y = np.array(looks), np.array(labels, float)
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(x.shape[1])
            weights += np.linalg.solve(bend, x.T @ (y - p) - 0.3 * weights)
        self.weights, self.agreement = weights[:-1], float(weights[-1])

    def marginals(self, page: Page) -> list[float]:
        """Log odds of each node being main text, given all nodes."""
        own = (np.array([_look(n) for n in page.nodes]) @ self.weights).tolist()
        agree = self.agreement

        def message(odds: float) -> float:
            """What ``odds`` at one end of an edge bring to the other end."""
            return float(np.logaddexp(0, agree + odds) - np.logaddexp(agree, odds))

        up, total = [0.0] * len(own), own[:]
        for i in range(len(own) - 1, 0, -1):
            up[i] = message(total[i])
            total[page.nodes[i].parent] += up[i]
        for i in range(1, len(own)):
            total[i] += message(total[page.nodes[i].parent] - up[i])
        return total

    def main_text(self, html: str) -> str:
        page = read_page(html)
        odds = self.marginals(page)
        return "\n".join(text for node, text in page.runs if odds[node] > 0)


def _extract(model: PageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [model.main_text(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    return run


def extract_main_text(
    pages: DataFrame, model: PageModel | None = None, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``id_column, url_column, text, n_chars`` for every page.

    ``text`` has the main blocks in page order, one a line, with white space inside a block reduced to
    single spaces. It is empty for a null or empty page and for one without main text. Without a
    ``model``, one trained on the labelled sample pages is used.
    """
    model = model or PageModel([read_page(x) for x in labelled_pages()])
    picked = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kinds = [picked.schema[c].dataType.simpleString() for c in ("id", "url")]
    out = picked.mapInArrow(_extract(model), f"id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_column, "url": url_column})
