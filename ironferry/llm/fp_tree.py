"""Exact branch-and-bound top-k search over an FP-tree of documents (based on Han, Pei and Yin, 2000).

Term ids are assigned by descending document frequency, and each document is the path of its terms in that order, so
documents with the same frequent terms share a prefix. Each node stores the maximum frequency of each term and the
minimum length factor in its subtree. A term's score increases with frequency and decreases with the length factor, so
scoring a node like a document gives an upper bound for its subtree. At a leaf, the bound is the exact score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ironferry.llm.batches import concat_ranges

SCORE_SCALE = 1_000_000_000
FREQUENCY_SCALE = 1_000


class Node(NamedTuple):
    """A subtree's sorted ``terms``, their maximum frequencies, and its minimum length factor ``m`` and ``doc_id``."""

    terms: np.ndarray
    tf: np.ndarray
    m: int
    doc_id: int
    children: Sequence["Node"] = ()


def _make_parent(children: list[Node]) -> Node:
    if len(children) == 1:
        return children[0]
    packed = np.sort(
        np.concatenate([child.terms << 32 | child.tf for child in children])
    )
    maxima = packed[np.append(np.diff(packed >> 32) > 0, True)]
    # Visit short documents first: they tend to score high, and an early high score prunes more.
    children.sort(key=lambda child: (child.m, child.doc_id))
    return Node(
        maxima >> 32,
        maxima & 0xFFFFFFFF,
        children[0].m,
        min(child.doc_id for child in children),
        children,
    )


def _common_prefix_length(first: Node, second: Node) -> int:
    length = min(len(first.terms), len(second.terms))
    mismatches = first.terms[:length] != second.terms[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


def build_trie(documents: Sequence[Node]) -> Node:
    """Build a path-compressed trie with ``documents`` as its leaves. Requires at least one document."""
    sorted_docs = sorted(
        documents, key=lambda document: document.terms.astype(">u4").tobytes()
    )
    stack: list[tuple[int, list[Node]]] = []
    for node, next_node in pairwise([*sorted_docs, None]):
        depth = -1 if next_node is None else _common_prefix_length(node, next_node)
        while stack and stack[-1][0] > depth:
            node = _make_parent([*stack.pop()[1], node])
        if stack and stack[-1][0] == depth:
            stack[-1][1].append(node)
        else:
            stack.append((depth, [node]))
    return stack[0][1][0]


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries: their concatenated ``terms``, the number of terms per query, and the term weights."""

    terms: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    saturation: int


class TopKRanking:
    """The running top ``k`` documents for each query. Results from earlier trees also prune later ones."""

    def __init__(self, items: QueryBatch, k: int):
        self._items = items
        self._impacts = np.zeros(len(items.weights), np.int64)
        self._starts = np.cumsum(items.sizes) - items.sizes
        self.scores = np.zeros((len(items.sizes), k), np.int64)
        self.doc_ids = np.full_like(self.scores, np.iinfo(np.int64).min)
        self.documents_scored = 0

    def search(self, root: Node) -> None:
        """Search depth first for all queries at once. A query skips subtrees whose bound cannot enter its top k."""
        stack = [(root, self._party(np.arange(len(self.scores))))]
        kth_scores = self.scores[:, -1]
        kth_doc_ids = self.doc_ids[:, -1]
        while stack:
            node, batch = stack.pop()
            items = batch[0]
            bounds = self._bounds(node, *batch[1:])
            is_competitive = (
                bounds + (node.doc_id < kth_doc_ids[items]) > kth_scores[items]
            )
            active_items = items[is_competitive]
            if not node.children:
                self.documents_scored += len(items)
                if len(active_items):
                    self._admit(active_items, bounds[is_competitive], node.doc_id)
            elif len(active_items):
                batch = (
                    batch
                    if len(active_items) == len(items)
                    else self._party(active_items)
                )
                stack += [(child, batch) for child in reversed(node.children)]

    def _party(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices ``items``, their concatenated terms, and each query's start offset."""
        sizes = self._items.sizes[items]
        return (
            items,
            self._items.terms[concat_ranges(self._starts[items], sizes)],
            np.cumsum(sizes) - sizes,
        )

    def _bounds(self, node: Node, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        saturated_tf = (
            SCORE_SCALE
            * node.tf
            // (FREQUENCY_SCALE * node.tf + self._items.saturation * node.m)
        )
        self._impacts[node.terms] = self._items.weights[node.terms] * saturated_tf
        bounds = np.add.reduceat(self._impacts[terms], offsets)
        self._impacts[node.terms] = 0
        return bounds

    def _admit(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        self.scores[items, -1], self.doc_ids[items, -1] = scores, doc_id
        order = items[:, None], np.lexsort((self.doc_ids[items], -self.scores[items]))
        self.scores[items], self.doc_ids[items] = (
            self.scores[order],
            self.doc_ids[order],
        )
