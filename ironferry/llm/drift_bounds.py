"""Geometric distance bounds that let k-means skip most vectors (Hamerly, 2010; Ryšavý and Hamerly, 2016).

Each vector stores an ``upper`` bound on the distance to its assigned centroid and a ``lower`` bound on the distance to
any other. While ``upper < lower``, its assignment cannot change. When centroids move, the lower bound need not decrease
by the maximum drift: a centroid moving past or away from a cluster approaches it by less than its full drift.
"""

from dataclasses import dataclass

import numpy as np

# Relative safety margin for the bounds, well above any floating-point rounding error.
BOUND_EPSILON = 1e-6
# Number of distances held in memory per batch, regardless of the number of centroids.
DISTANCE_BATCH_SIZE = 1 << 20


def state_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of the per-vector state carried between iterations."""
    bounds = [("upper", "<f8"), ("lower", "<f8")]
    return np.dtype(
        [
            ("vec_id", "<i8"),
            *bounds,
            ("cluster", "<i4"),
            ("point", "<i4", (dimensions,)),
        ]
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from every point to every centroid.

    Dot products use float64 where possible, as it is much faster and is exact below 2 ** 53.
    """
    points = points.astype(np.int64)
    max_dot_product = (
        int(np.abs(points).max(initial=0))
        * int(np.abs(centroids).max(initial=0))
        * points.shape[1]
    )
    exact_type = np.float64 if max_dot_product < 2**53 else np.int64
    products = (points.astype(exact_type) @ centroids.T.astype(exact_type)).astype(
        np.int64
    )
    return (points**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)


def assigned_centroid_distances(
    points: np.ndarray, clusters: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the exact squared distance from each point to its assigned centroid."""
    return ((points - centroids[clusters]) ** 2).sum(axis=1)


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Bound how much closer a centroid moving from ``start`` to ``end`` can get to any point in each sphere.

    Take the midpoint of the move as the origin. For a point at angle a to the move, with projection p along it, the
    distance decreases by at most min(drift * cos(a), 2 * p). Both terms are maximised in the plane through the move
    and the sphere's centre, where the minimum angle is that of a tangent to the circle.
    """
    drift = np.linalg.norm(end - start)
    if drift == 0:
        return np.zeros(len(centres))
    offsets = centres - (start + end) / 2
    direction = (end - start) / drift
    parallel = offsets @ direction
    perpendicular = np.linalg.norm(offsets - parallel[:, None] * direction, axis=1)
    distances = np.hypot(parallel, perpendicular)
    is_outside = distances > radii
    half_angles = np.arcsin(
        np.divide(radii, distances, out=np.ones(len(radii)), where=is_outside)
    )
    angles = np.where(
        is_outside, np.maximum(np.arctan2(perpendicular, parallel) - half_angles, 0), 0
    )
    return (
        np.minimum(drift * np.cos(angles), 2 * (parallel + radii)).clip(min=0)
        + BOUND_EPSILON * drift
    )


@dataclass(frozen=True)
class Move:
    """A centroid update: the new ``centroids`` and, per cluster, the centroid's ``drift``, the decrease in lower bounds
    (``loosening``), and the ``safe_radius`` within which no other centroid can be closer.
    """

    centroids: np.ndarray
    drift: np.ndarray
    loosening: np.ndarray
    safe_radius: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> "Move":
        """Build the update from ``old`` to ``new``. ``radii`` give each cluster's bounding sphere around ``old``."""
        bound_decrease = np.zeros(len(old))
        separations = np.full(len(old), np.inf)
        for cluster, (start, end) in enumerate(zip(old, new)):
            is_other = np.arange(len(old)) != cluster
            np.maximum(
                bound_decrease,
                max_distance_decrease(old, radii, start, end),
                out=bound_decrease,
                where=is_other,
            )
            np.minimum(
                separations,
                np.linalg.norm(new - end, axis=1),
                out=separations,
                where=is_other,
            )
        return cls(
            new,
            np.linalg.norm(new - old, axis=1) * (1 + BOUND_EPSILON),
            bound_decrease,
            separations / 2 * (1 - BOUND_EPSILON),
        )

    def reassign(self, state: np.ndarray) -> int:
        """Assign each vector to its nearest centroid in place, breaking ties by lowest cluster id.

        Return the number of vectors that had to be scanned against all centroids.
        """
        points = state["point"]
        clusters = state["cluster"]
        upper = state["upper"]
        lower = state["lower"]
        upper += self.drift[clusters]
        lower -= self.loosening[clusters]
        thresholds = np.maximum(lower, self.safe_radius[clusters])
        candidates = np.flatnonzero(upper >= thresholds)
        upper[candidates] = np.sqrt(
            assigned_centroid_distances(
                points[candidates], clusters[candidates], self.centroids
            )
        ) * (1 + BOUND_EPSILON)
        candidates = candidates[upper[candidates] >= thresholds[candidates]]
        batch_size = max(DISTANCE_BATCH_SIZE // len(self.centroids), 1)
        for batch in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            distances = squared_distances(points[batch], self.centroids)
            clusters[batch] = distances.argmin(axis=1)
            nearest, second = np.sqrt(
                np.partition(np.c_[distances, np.full(len(batch), np.inf)], 1, axis=1)[
                    :, :2
                ]
            ).T
            upper[batch], lower[batch] = nearest * (1 + BOUND_EPSILON), second * (
                1 - BOUND_EPSILON
            )
        return len(candidates)
