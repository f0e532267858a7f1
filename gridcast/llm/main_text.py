"""The main text of web pages, found with a graphical model over the tree of each page.

Every node is outside the main text, above it (holds it together with other
parts) or inside. What a node looks like speaks for one of these states, and
each parent speaks for or against the states of its children. Messages passed
up and then down the tree give the exact chance of each state at each node.
The weights are learned from labelled pages.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.encoding import in_text_blocks
from gridcast.llm.page_layouts import labelled_pages
from gridcast.llm.page_tree import PageTree, looks
from gridcast.llm.tables import column

OUTSIDE, ABOVE, INSIDE = range(3)
PASSES, RATE, SHRINKAGE = 100, 0.2, 1e-4
HTML_AT_ONCE = 1 << 20


class Model(NamedTuple):
    """Weights of each look by state, and of parent and child states for blocks and texts."""

    known: dict[str, int]
    looks: np.ndarray
    pairs: np.ndarray


class Nodes(NamedTuple):
    """The nodes of many pages; parents of roots are -1."""

    parents: np.ndarray
    texts: np.ndarray  # is it a text?
    looks: np.ndarray
    owners: np.ndarray  # the node that each look belongs to
    levels: list[np.ndarray]


def gather(trees: list[PageTree], found: list[list[list[str]]], known: dict[str, int]) -> Nodes:
    """All nodes of some pages in one row, with the looks that the model knows."""
    firsts = np.cumsum([0] + [len(t.tags) for t in trees])
    parents = np.concatenate([np.zeros(0, np.int64)] + [np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + first)
                                                        for t, first in zip(trees, firsts)])
    depths = np.zeros(len(parents), np.int64)
    for i, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depths[i] = depths[parent] + 1
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1) if len(order) else []
    pairs = [(known[look], node) for node, names in enumerate(n for page in found for n in page) for look in names if look in known]
    at = np.array(pairs, np.int64).reshape(-1, 2)
    texts = np.array([text is not None for t in trees for text in t.texts], bool)
    return Nodes(parents, texts, at[:, 0], at[:, 1], levels)


def _totals(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the values (one array each) that belong to each of `count` rows."""
    flat = values.reshape(len(values), -1)
    sums = [np.bincount(rows, flat[:, i], count) for i in range(flat.shape[1])]
    return np.stack(sums, 1).reshape(count, *values.shape[1:])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis)) + most.squeeze(axis)


def marginals(nodes: Nodes, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each state at each node, and the sum of the chances of parent and child states, by kind of child."""
    up = _totals(nodes.owners, weights[nodes.looks], len(nodes.parents))
    up[nodes.texts, ABOVE] = -1e3  # a text holds nothing
    sent = np.zeros_like(up)
    for level in nodes.levels[:0:-1]:
        kinds = nodes.texts[level].astype(int)
        sent[level] = _log_sum(pairs[kinds] + up[level][:, None], 2)
        np.add.at(up, nodes.parents[level], sent[level])
    belief, together = up.copy(), np.zeros_like(pairs)
    for level in nodes.levels[1:]:
        kinds = nodes.texts[level].astype(int)
        above = belief[nodes.parents[level]] - sent[level]  # what the parent knows from elsewhere
        both = above[:, :, None] + pairs[kinds]
        belief[level] = up[level] + _log_sum(both, 1)
        both += up[level][:, None]
        both = np.exp(both - both.max((1, 2), keepdims=True))
        together += _totals(kinds, both / both.sum((1, 2), keepdims=True), 2)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True), together


def states(tree: PageTree) -> np.ndarray:
    """The state of each node of a labelled page."""
    found = np.full(len(tree.tags), OUTSIDE)
    for i in range(1, len(found)):
        parent = tree.parents[i]
        label = tree.labels[i]
        inside = found[parent] == INSIDE if label is None else label == "1"
        found[i] = INSIDE if inside else OUTSIDE
    for i in range(len(found) - 1, 0, -1):
        if found[i] in (INSIDE, ABOVE) and found[tree.parents[i]] == OUTSIDE:
            found[tree.parents[i]] = ABOVE
    return found


def train(pages: list[str]) -> Model:
    """Learn the weights from pages whose main text is marked (see `page_layouts`), by maximum likelihood."""
    trees = [PageTree(page) for page in pages]
    found = [looks(tree) for tree in trees]
    known = {look: i for i, look in enumerate(sorted({look for page in found for names in page for look in names}))}
    nodes, truth = gather(trees, found, known), np.concatenate([states(tree) for tree in trees])
    wanted = _totals(nodes.looks, np.eye(3)[truth[nodes.owners]], len(known))
    wanted_pairs = np.zeros((2, 3, 3))
    below = np.flatnonzero(nodes.parents >= 0)
    np.add.at(wanted_pairs, (nodes.texts[below].astype(int), truth[nodes.parents[below]], truth[below]), 1)

    weights = [np.zeros_like(wanted), np.zeros_like(wanted_pairs)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, PASSES + 1):
        chances, together = marginals(nodes, *weights)
        expected = _totals(nodes.looks, chances[nodes.owners], len(known))
        for i, (w, slope) in enumerate(zip(weights, (wanted - expected, wanted_pairs - together))):
            slope = slope / len(pages) - SHRINKAGE * w
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope * slope
            w += RATE * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return Model(known, *weights)


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model of the made-up labelled pages, trained once for each process."""
    return train(labelled_pages())


def main_texts(pages: list[str], model: Model) -> list[str]:
    """The main text of each page, one line for each block."""
    trees = [PageTree(page) for page in pages]
    nodes = gather(trees, [looks(tree) for tree in trees], model.known)
    inside = (marginals(nodes, model.looks, model.pairs)[0][:, INSIDE] >= 0.5).tolist() if len(nodes.parents) else []
    found, first = [], 0
    for tree in trees:
        last = first + len(tree.tags)
        found.append("\n".join(text for text, chosen in zip(tree.texts, inside[first:last]) if text and chosen))
        first = last
    return found


def extract_main_text(pages: DataFrame, model: Model | None = None, html_column: str = "html") -> DataFrame:
    """Pages with their main text: all columns stay but for the HTML, and `text` is added (replaced if it is there already).

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments of readers. White space within a block becomes
    one space; blocks stand in page order, one a line. Null, empty and
    textless pages have an empty text. `model` is what `train` returns;
    without one, the built-in labelled pages are used.
    """
    model = model or default_model()
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(html_column).cast("string").alias("html"))

    def run(batches):
        for table in in_text_blocks(batches, "html", HTML_AT_ONCE):
            html = [page or "" for page in column(table, "html").to_pylist()]
            yield pa.RecordBatch.from_arrays([column(table, "row"), pa.array(main_texts(html, model), pa.string())], ["row", "text"])

    schema = rows.select("row").withColumn("text", F.lit("")).schema
    return rows.mapInArrow(run, schema).select(*(F.col("row").getField(c).alias(c) for c in kept), "text")
