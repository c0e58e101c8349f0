"""Main text of web pages: a tree-structured graphical model over the page's elements.

Every element and every text block of a page is either main text or not.
Features speak for each node, parent-child potentials tie it to the element
around, and sum-product message passing up and down the tree gives each
node's exact marginal probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.page_examples import labelled_pages
from hydrolake.llm.page_tree import PageTree, parse_page
from hydrolake.llm.text import broadcast_value, text_slices
from hydrolake.session import ship_package

# Elements that stand for a part of the page by themselves, with or without a class.
SECTIONS = frozenset(f"bare {name}" for name in "article aside footer form header main nav section".split())
PLAIN, TEXT, SECTION = range(3)


def node_kind(features: tuple[str, ...], text: str | None) -> int:
    """Named and sectioning elements may differ from what is around them more easily than plain ones."""
    if text is not None:
        return TEXT
    return SECTION if any(f in SECTIONS or f.startswith("tag ") for f in features) else PLAIN


@dataclass(frozen=True)
class PageModel:
    """Weight of each feature for main text, and log-potentials by kind of child, parent state and child state."""

    features: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray  # 3 x 2 x 2


class PageGraph:
    """The nodes of several pages side by side, ready for message passing."""

    def __init__(self, trees: list[PageTree], features: dict[str, int]) -> None:
        starts = np.cumsum([0, *(len(t.parents) for t in trees)])
        self.starts = starts
        size = int(starts[-1])
        parent = np.array([p for t in trees for p in t.parents], dtype=np.int64)
        self.parent = np.where(parent >= 0, parent + np.repeat(starts[:-1], np.diff(starts)), -1)
        self.kind = np.array([node_kind(f, x) for t in trees for f, x in zip(t.features, t.texts)], dtype=np.int64)
        level = np.array([n for t in trees for n in t.levels], dtype=np.int64)
        order = np.argsort(level, kind="stable")
        bounds = np.searchsorted(level[order], np.arange(1, int(level.max(initial=0)) + 2))
        self.levels = [order[a:b] for a, b in zip(bounds, bounds[1:])]
        known: dict[tuple[str, ...], list[int]] = {}
        ids = []
        for tree in trees:
            for names in tree.features:
                if names not in known:
                    known[names] = [features[n] for n in names if n in features]
                ids.append(known[names])
        self.owner = np.repeat(np.arange(size), [len(i) for i in ids])
        self.feature = np.array([f for i in ids for f in i], dtype=np.int64)

    def pass_messages(self, model: PageModel) -> tuple[np.ndarray, np.ndarray]:
        """Each node's marginals (nodes x 2) and each node's joint ones with its parent (nodes x 2 x 2)."""
        size = len(self.parent)
        belief = np.zeros((size, 2))
        belief[:, 1] = np.bincount(self.owner, model.weights[self.feature], minlength=size)
        upward = np.zeros((size, 2))
        for nodes in reversed(self.levels):
            told = np.logaddexp.reduce(model.edges[self.kind[nodes]] + belief[nodes, None, :], axis=2)
            upward[nodes] = told
            np.add.at(belief, self.parent[nodes], told)
        joint = np.zeros((size, 2, 2))
        for nodes in self.levels:
            others = belief[self.parent[nodes]] - upward[nodes]
            both = others[:, :, None] + model.edges[self.kind[nodes]]
            joint[nodes] = both + belief[nodes, None, :]
            belief[nodes] += np.logaddexp.reduce(both, axis=1)
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        marginal = np.exp(belief - belief.max(axis=1, keepdims=True))
        return marginal / marginal.sum(axis=1, keepdims=True), joint / joint.sum(axis=(1, 2), keepdims=True)


def node_labels(tree: PageTree) -> np.ndarray:
    """1 for each node inside main text, by the nearest ``data-main`` mark around it."""
    labels = np.zeros(len(tree.parents), dtype=np.int64)
    for node in range(1, len(labels)):
        mark = tree.marks.get(node)
        labels[node] = labels[tree.parents[node]] if mark is None else mark == "yes"
    return labels


def train(pages: Iterable[str] | None = None, steps: int = 100, rate: float = 0.2, ridge: float = 0.03) -> PageModel:
    """Fit all potentials to labelled pages by their exact likelihood.

    ``pages`` is a bounded set of pages marked with ``data-main`` as in
    ``page_examples``, whose pages are the default.  One page in three
    is learned from as it is; of the others, the main text's class, id and role
    count as unknown names or as absent, as on many pages.
    """
    trees, labels = [], []
    for number, page in enumerate(labelled_pages() if pages is None else pages):
        tree = parse_page(page)
        marks = node_labels(tree)
        if tag := ("", "tag ", "bare ")[number % 3]:
            unnamed = [
                tuple(f.replace("tag ", tag) for f in names if not f.startswith("hint ")) if main else names
                for names, main in zip(tree.features, marks)
            ]
            tree = replace(tree, features=unnamed)
        trees.append(tree)
        labels.append(marks)
    features = {name: n for n, name in enumerate(sorted({f for t in trees for names in t.features for f in names}))}
    graph = PageGraph(trees, features)
    truth = np.concatenate(labels)
    inner = np.flatnonzero(graph.parent >= 0)
    told_edges = np.zeros((3, 2, 2))
    np.add.at(told_edges, (graph.kind[inner], truth[graph.parent[inner]], truth[inner]), 1.0)
    told = np.bincount(graph.feature, truth[graph.owner], minlength=len(features))

    # Gradient ascent with a step size per potential (Adam).
    values = np.zeros(len(features) + 12)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        marginal, joint = graph.pass_messages(PageModel(features, values[:-12], values[-12:].reshape(3, 2, 2)))
        expected = np.bincount(graph.feature, marginal[graph.owner, 1], minlength=len(features))
        expected_edges = np.zeros((3, 2, 2))
        np.add.at(expected_edges, graph.kind[inner], joint[inner])
        slope = np.concatenate([told - expected, (told_edges - expected_edges).ravel()]) - ridge * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return PageModel(features, values[:-12], values[-12:].reshape(3, 2, 2))


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: its text blocks of probability one half or more, joined by blanks."""
    trees = [parse_page(page) for page in pages]
    graph = PageGraph(trees, model.features)
    chosen = graph.pass_messages(model)[0][:, 1] >= 0.5
    return [
        " ".join(text for text, keep in zip(tree.texts, chosen[start:end].tolist()) if keep and text)
        for tree, start, end in zip(trees, graph.starts, graph.starts[1:])
    ]


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` without its ``html_col`` but with ``text``, the main text of every whole page.

    Menus, headers, footers, side columns, notices, adverts, forms and reader
    comments are left out, as are scripts and styles.  Character references
    are decoded, white space inside a block becomes one blank, and blocks are
    joined by one blank in page order.  Null, empty and text-free pages have
    an empty text.  Repeated rows stay; an input column ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    shared = broadcast_value(pages.sparkSession, train() if model is None else model)
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    slim = pages.select(*kept, F.coalesce(F.col(html_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, html in text_slices(batches, "text"):
            texts = pa.array(main_texts(html, shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], part.schema.names)

    return slim.mapInArrow(run, slim.schema)
