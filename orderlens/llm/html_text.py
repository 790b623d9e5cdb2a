"""The main text of web pages by a tree-structured graphical model.

Block elements of a page are the nodes of a tree, each main text or not. A container's potential
comes from its tag, the words of its class, id and role, and how much text and link text it
holds; paragraphs and the like have none of their own; potentials of parent and child carry the decision through the tree, one for paragraphs
and other flowing text, one for containers. Messages passed
up from the leaves and down again give each node's exact marginal, for all pages of a batch at
once. The potentials are fitted to labelled pages by gradient steps on their likelihood.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose whole content is never text of the page.
HIDDEN = frozenset("audio button canvas datalist iframe math noscript object script select style "
                   "svg template textarea title video".split())
#: An element that ends at the start of the next one of its group.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that, without a name of their own, belong to what stands around them.
FLOW = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td th tr ul".split())
_TAG = re.compile(r"<!--|<[!?]|<(/?)([A-Za-z][^\s/>]*)")
_STOP = re.compile("[\"'>]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = re.compile(r'\s*data-main="(\d)"')
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TEXT_STEPS, LINK_STEPS = (1, 25, 80), (0.01, 0.3, 0.7)
STEPS = [f"text{i}" for i in range(len(TEXT_STEPS) + 1)] + [f"link{i}" for i in range(len(LINK_STEPS) + 1)]


class Tags:
    """Finds the tags of a page one after the other, in time that grows with its length however broken it is."""

    def __init__(self, text: str):
        self.text, self.last = text, {c: text.rfind(c) for c in "\"'>"}
        self.quotes = True  # whether a ">" between quotes belongs to the value

    def _end(self, at: int) -> int:
        """The place of the ">" that ends the tag open at ``at``. A quote that is never closed is a
        plain character; once quotes leave a tag without an end, they count no more."""
        place = at
        while self.quotes:
            stop = _STOP.search(self.text, place)
            if not stop:
                self.quotes = False
            elif stop[0] == ">":
                return stop.start()
            elif stop.start() < self.last[stop[0]]:
                place = self.text.index(stop[0], stop.end()) + 1
            else:
                place = stop.end()
        return self.text.index(">", at)

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start, end, whether it closes, name and attributes of the next tag; comments have no name."""
        tag = _TAG.search(self.text, at, max(self.last[">"], at))
        if not tag or tag[0] == "<!--":
            start = tag.start() if tag else self.text.find("<!--", at)
            end = self.text.find("-->", start + 4)
            return None if start < 0 else (start, end + 3 if end >= 0 else len(self.text), False, "", "")
        if not tag[2]:
            return tag.start(), self.text.index(">", tag.end()) + 1, False, "", ""
        end = self._end(tag.end())
        return tag.start(), end + 1, bool(tag[1]), tag[2].lower(), self.text[tag.end():end]


class Page:
    """Nodes of a page in document order (``parent``, ``depth``, ``source`` of the tag, own and
    link characters) and its blocks of text as (node, pieces)."""

    def __init__(self, source: str | None):
        self.parent, self.depth, self.source = [-1], [0], ["root"]
        self.chars, self.links, self.blocks = [0], [0], []
        stack, names, at, link, text = [0], ["root"], 0, False, source or ""
        pieces, tags = None, Tags(text)
        while True:
            tag = tags.after(at)
            piece = text[at:tag[0] if tag else len(text)]
            if piece:
                if pieces is None:
                    pieces = []
                    self.blocks.append((stack[-1], pieces))
                pieces.append(piece)
                self.chars[stack[-1]] += len(piece)
                self.links[stack[-1]] += len(piece) * link
            if not tag:
                break
            _, at, closes, name, attributes = tag
            if name in BLOCKS:
                pieces = None
                if closes:
                    if name in names:
                        keep = len(names) - 1 - names[::-1].index(name)
                        del names[keep:], stack[keep:]
                    continue
                if names[-1] == "p" or names[-1] in ENDS_BEFORE.get(name, ()):
                    names.pop(), stack.pop()
                    if names[-1] in ENDS_BEFORE.get(name, ()):
                        names.pop(), stack.pop()
                self.parent.append(stack[-1])
                self.depth.append(self.depth[stack[-1]] + 1)
                self.source.append(f"{name} {attributes}" if attributes else name)
                self.chars.append(0), self.links.append(0)
                if name != "hr":
                    names.append(name), stack.append(len(self.parent) - 1)
            elif name == "a":
                link = not closes
            elif name == "br" and pieces is not None:
                pieces.append(" ")
            elif name in HIDDEN and not closes and not attributes.endswith("/"):
                end = re.compile(f"</{name}", re.I).search(text, at, max(tags.last[">"], at))
                at = text.index(">", end.end()) + 1 if end else len(text)
        for i in range(len(self.parent) - 1, 0, -1):
            self.chars[self.parent[i]] += self.chars[i]
            self.links[self.parent[i]] += self.links[i]

    def text(self, main: np.ndarray) -> str:
        """The blocks of the ``main`` nodes, white space made single, joined by blank lines."""
        found = (" ".join(html.unescape("".join(p)).split()) for node, p in self.blocks if main[node])
        return "\n\n".join(block for block in found if block)


def features(source: str) -> list[str]:
    """Names of what a tag tells: its element, and the words of class, id and role."""
    if source in FLOW:
        return []
    name, _, rest = source.partition(" ")
    words = {w.lower() for value in _NAMES.findall(rest) for w in _WORD.findall(value)}
    # A bare element says more about itself than one that is named.
    return sorted({f"<{name} named>" if words else f"<{name}>", *words, *(f"{w[:4]}~" for w in words)})


class Forest:
    """The trees of many pages, for computing with all of them at once."""

    def __init__(self, pages: list[Page]):
        starts = np.cumsum([0, *(len(p.parent) for p in pages)])
        self.starts = starts
        self.parent = np.concatenate([np.array(p.parent) + s for p, s in zip(pages, starts)])
        depth = np.concatenate([np.array(p.depth) for p in pages])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:]
        chars = np.concatenate([np.array(p.chars) for p in pages])
        links = np.concatenate([np.array(p.links) for p in pages])
        self.steps = np.stack([
            np.searchsorted(TEXT_STEPS, chars, "right"),
            len(TEXT_STEPS) + 1 + np.searchsorted(LINK_STEPS, links / np.maximum(chars, 1), "right")])
        #: Which pair potential ties a node to its parent.
        self.tie = np.array([s in FLOW for p in pages for s in p.source], np.int64)

    def beliefs(self, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of each node, and of each (parent, child) by the child, from the node
        potentials ``own`` (n, 2) and ``pair`` (kind of child, parent's state, child's)."""
        pair = pair[self.tie]
        up, sent = own.copy(), np.zeros_like(own)
        for level in reversed(self.levels):
            sent[level] = np.logaddexp.reduce(pair[level] + up[level, None, :], axis=2)
            np.add.at(up, self.parent[level], sent[level])
        whole, joint = up.copy(), np.zeros((len(own), 2, 2))
        for level in self.levels:
            above = whole[self.parent[level]] - sent[level]
            joint[level] = above[:, :, None] + pair[level] + up[level, None, :]
            whole[level] += np.logaddexp.reduce(above[:, :, None] + pair[level], axis=1)
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))
        return np.exp(whole - np.logaddexp.reduce(whole, axis=1, keepdims=True)), joint


class TextModel:
    """Potentials: ``weights`` by feature, and ``pair`` for parent and child."""

    def __init__(self, weights: dict[str, float], pair: np.ndarray):
        self.weights, self.pair = weights, pair
        self.steps = np.array([weights.get(s, 0.0) for s in STEPS])
        self.known: dict[str, float] = {}

    def _tag(self, source: str) -> float:
        if len(self.known) > 50_000:
            self.known.clear()
        found = self.known[source] = sum(self.weights.get(f, 0.0) for f in features(source))
        return found

    def extract(self, sources: list[str | None]) -> list[str]:
        """The main text of each page."""
        pages = [Page(s) for s in sources]
        forest = Forest(pages)
        known = self.known.get
        own = np.zeros((len(forest.parent), 2))
        own[:, 1] = [known(s) if known(s) is not None else self._tag(s) for p in pages for s in p.source]
        own[:, 1] += self.steps[forest.steps].sum(axis=0) * (forest.tie == 0)
        main = forest.beliefs(own, self.pair)[0][:, 1] > 0.5
        return [p.text(main[s:]) for p, s in zip(pages, forest.starts)]


def fit(labelled: Iterable[str], rounds: int = 250, rate: float = 0.3, decay: float = 2e-4) -> TextModel:
    """Fit a model to pages whose elements carry ``data-main="1"`` or ``"0"``; a label holds for
    all below until the next. Expected counts come from the same message passing."""
    pages = [Page(source) for source in labelled]
    forest = Forest(pages)
    truth = np.zeros(len(forest.parent), np.int64)
    sources = [s for p in pages for s in p.source]
    forest.tie = np.array([_LABEL.sub("", s) in FLOW for s in sources], np.int64)
    for i, (source, parent) in enumerate(zip(sources, forest.parent)):
        mark = _LABEL.search(source)
        truth[i] = int(mark[1]) if mark else truth[parent] if source != "root" else 0
    names = {s: i for i, s in enumerate(STEPS)}
    rows, columns = [], []
    for i, source in enumerate(_LABEL.sub("", s) for s in sources):
        for feature in features(source):
            rows.append(i)
            columns.append(names.setdefault(feature, len(names)))
    boxes = np.flatnonzero(forest.tie == 0)
    rows = np.concatenate([rows, boxes, boxes]).astype(np.int64)
    columns = np.concatenate([columns, *forest.steps[:, boxes]]).astype(np.int64)
    weights, pair = np.zeros(len(names)), np.zeros((2, 2, 2))
    children = np.flatnonzero([s != "root" for s in sources])
    seen, kind = np.zeros((2, 2, 2)), forest.tie[children]
    np.add.at(seen, (kind, truth[forest.parent[children]], truth[children]), 1)
    sums = [np.full(len(names), 1e-8), np.full((2, 2, 2), 1e-8)]  # of squares, for step sizes
    for _ in range(rounds):
        own = np.zeros((len(truth), 2))
        own[:, 1] = np.bincount(rows, weights[columns], len(truth))
        single, joint = forest.beliefs(own, pair)
        expected = np.stack([joint[children[kind == k]].sum(axis=0) for k in (0, 1)])
        steps = (np.bincount(columns, (truth - single[:, 1])[rows], len(names)) / len(pages) - decay * weights,
                 (seen - expected) / len(pages) - decay * pair)
        for total, value, step in zip(sums, (weights, pair), steps):
            total += step**2
            value += rate * step / np.sqrt(total)
    return TextModel({n: float(weights[i]) for n, i in names.items()}, pair)


def extract_main_text(pages: DataFrame, model: TextModel, html_col: str = "html",
                      text_col: str = "main_text") -> DataFrame:
    """``pages`` with their main text in ``text_col``, which replaces a column of that name.

    Character references are decoded; a page that is NULL, empty, without block elements or
    without main text gives an empty text. Every row is read by itself, so repeated rows and ids do no harm.
    """
    weights, pair = model.weights, model.pair

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = TextModel(weights, pair)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = fitted.extract(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in kept], pa.array(texts, pa.string())],
                    names=[*[columns[i] for i in kept], text_col])

    columns, at = pages.columns, pages.columns.index(html_col)
    kept = [i for i, c in enumerate(columns) if c.lower() != text_col.lower()]
    fields = ", ".join(f"`{columns[i]}` {pages.schema[i].dataType.simpleString()}" for i in kept)
    return pages.mapInArrow(extract, f"{fields}, `{text_col}` string")
