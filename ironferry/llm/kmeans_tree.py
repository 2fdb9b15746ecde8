"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LLOYD_ITERATIONS = 12


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _spherical_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run spherical k-means and return the non-empty clusters."""
    centres = points[rng.choice(len(points), max_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        assignments = (points @ centres.T).argmax(axis=1)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centres = unit(np.array([cluster.sum(axis=0) for cluster in clusters]))
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a unit-length centre and a range of children (empty for a leaf)."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def grow(cls, vectors: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Build a tree, splitting until each leaf has at most ``leaf_size`` vectors or they all share one direction."""
        rng = np.random.default_rng(0)
        queue = deque([np.unique(unit(vectors), axis=0)])
        centres, children = [], []
        while queue:
            points = queue.popleft()
            centres.append(unit(points.sum(axis=0)))
            clusters = _spherical_kmeans(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            first_child = len(centres) + len(queue)
            queue.extend(clusters if len(clusters) > 1 else [])
            children.append(range(first_child, len(centres) + len(queue)))
        return cls(np.array(centres), children)

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy with the given leaves replaced by subtrees. Existing nodes keep their ids and centres."""
        centres = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            children[leaf], *descendant_ranges = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children += descendant_ranges
            centres.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = (vectors[rows] @ self.centres[children].T).argmax(axis=1)
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the nearest queued node."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if children := self.children[node]:
                for branch in zip(
                    (self.centres[children.start : children.stop] @ -vector).tolist(),
                    children,
                ):
                    heappush(queue, branch)
            else:
                yield node
