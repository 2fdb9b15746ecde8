"""K-means over all embeddings in exact integer arithmetic, so the result does not depend on partitioning.

Vectors stay in their input partitions, packed into blocks with their cluster and distance bounds. Each iteration
updates the bounds, scans only the vectors whose assignment may change, and shuffles only per-cluster partial sums.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ironferry.llm.drift_bounds import Move, assigned_centroid_distances, state_dtype
from ironferry.llm.frames import stored
from ironferry.sql import collection_literal, quote, sql
from ironferry.workspace import materialize

BLOCK_BYTES = 1 << 20
# After an executor failure, at most this many iterations are recomputed, and only for that executor's blocks.
ROUNDS_PER_CHECKPOINT = 6

BLOCK_SCHEMA = """state binary, scanned bigint,
            clusters array<struct<cluster int, members bigint, radius double, sums array<bigint>>>"""
ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"

Batches = Iterator[pa.RecordBatch]


def _quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    points = np.floor(vectors.astype(float) * scale)
    if np.abs(points).max(initial=0) >= np.sqrt(2**61 / vectors.shape[1]):
        raise ValueError(
            f"at scale {scale}, the squared distances of these vectors exceed 64 bits"
        )
    return points.astype(np.int64)


def _block(state: np.ndarray, move: Move) -> pa.RecordBatch:
    """Apply ``move`` to ``state`` and serialise it with the per-cluster statistics for the next centroid update."""
    num_scanned = move.reassign(state)
    order = np.argsort(state["cluster"])
    clusters, starts, counts = np.unique(
        state["cluster"][order], return_index=True, return_counts=True
    )
    summary = {
        "cluster": clusters,
        "members": counts,
        "radius": np.maximum.reduceat(state["upper"][order], starts),
        "sums": list(np.add.reduceat(state["point"][order], starts, dtype=np.int64)),
    }
    cluster_stats = pa.ListArray.from_arrays(
        [0, len(clusters)], pa.record_batch(summary).to_struct_array()
    )
    return pa.record_batch(
        {
            "state": [state.tobytes()],
            "scanned": [num_scanned],
            "clusters": cluster_stats,
        }
    )


def _pack_blocks(move: Move, scale: int, batches: Batches) -> Batches:
    dimensions = move.centroids.shape[1]
    block_rows = max(BLOCK_BYTES // state_dtype(dimensions).itemsize, 1)
    for rows in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        state = np.zeros(len(rows), state_dtype(dimensions))
        state["vec_id"], state["upper"] = rows["vec_id"].to_numpy(), np.inf
        state["point"] = _quantise(
            rows["embedding"].flatten().to_numpy().reshape(-1, dimensions), scale
        )
        yield _block(state, move)


def _deserialise_states(batches: Batches, dimensions: int) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(blob.as_buffer(), state_dtype(dimensions)).copy()
        for batch in batches
        for blob in batch["state"]
    )


def _update_blocks(move: Move, batches: Batches) -> Batches:
    return (
        _block(state, move)
        for state in _deserialise_states(batches, move.centroids.shape[1])
    )


def _unpack_assignments(centroids: np.ndarray, batches: Batches) -> Batches:
    for state in _deserialise_states(batches, centroids.shape[1]):
        distances = assigned_centroid_distances(
            state["point"], state["cluster"], centroids
        )
        yield pa.record_batch(
            {name: state[name].copy() for name in ("vec_id", "cluster")}
            | {"distance": distances}
        )


def _compute_centroid_update(
    blocks: DataFrame, centroids: np.ndarray
) -> tuple[Move, int]:
    """Return the move to each non-empty cluster's floored mean, and the number of vectors scanned in ``blocks``."""
    totals = sql(
        """SELECT cluster, axis, sum(CAST(part AS decimal(28, 0))) AS total, sum(members) AS members,
                  max(radius) AS radius, sum(IF(place = 0 AND axis = 0, scanned, 0)) AS scanned
           FROM (SELECT scanned, place, one.* FROM blocks LATERAL VIEW posexplode(clusters) AS place, one)
           LATERAL VIEW posexplode(sums) AS axis, part GROUP BY cluster, axis""",
        blocks=blocks.select("scanned", "clusters"),
    ).collect()
    means = centroids.copy()
    radii = np.zeros(len(centroids))
    for row in totals:
        means[row.cluster, row.axis], radii[row.cluster] = (
            int(row.total) // row.members,
            row.radius,
        )
    return Move.between(centroids, means, radii), sum(row.scanned for row in totals)


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: integer ``centroids``, the ``assigned`` rows ``(vec_id, cluster, distance)`` with squared
    distances, and the number of vectors ``scanned`` against all centroids in each assignment step.
    """

    centroids: np.ndarray
    assigned: DataFrame
    scanned: list[int]

    def described(self) -> DataFrame:
        """Return ``assigned`` with per-cluster inertia, total inertia and the SHA-256 of the centroid as text.

        An inertia that overflows 64 bits is null.
        """
        sums = dict(
            sql(
                "SELECT cluster, try_sum(distance) FROM rows GROUP BY cluster",
                rows=self.assigned,
            ).collect()
        )
        inertias = [sums.get(cluster, 0) for cluster in range(len(self.centroids))]
        digests = [
            hashlib.sha256(",".join(map(str, coords)).encode()).hexdigest()
            for coords in self.centroids.tolist()
        ]
        return self.assigned.selectExpr(
            "*",
            f"{collection_literal(inertias, 'array<bigint>')}[cluster] AS cluster_inertia",
            f"try_cast({'NULL' if None in inertias else sum(inertias)} AS bigint) AS inertia",
            f"{collection_literal(digests, 'array<string>')}[cluster] AS centroid_sha256",
        )


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    max_iterations: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> ClusteringResult:
    """Run k-means on ``(vec_id, embedding)``, quantising each component x to floor(``scale`` * x).

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there
    are fewer. Each of up to ``max_iterations`` iterations assigns every vector to its nearest centroid, breaking ties
    by lowest cluster id, and updates the centroid of every non-empty cluster to its floored mean. A final assignment
    follows the last iteration.

    Rows are dropped if the id is null, or if the vector is null, does not have exactly ``dimensions`` components, or
    contains a null or non-finite value. Duplicate rows are each counted and returned. Other columns are ignored, and
    empty input produces no centroids or rows. Vectors whose squared distances could overflow 64 bits raise an error.
    """
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"""vec_id IS NOT NULL AND size(embedding) = {dimensions}
            AND forall(embedding, part -> abs(part) < double('inf'))"""
    )
    hashed_df = valid_df.selectExpr(
        f"sha2(concat({quote(f'{seed}:')}, vec_id), 256) AS lot", "embedding"
    )
    initial_vectors = [
        row.embedding
        for row in hashed_df.orderBy("lot", "embedding").limit(k).collect()
    ]
    centroids = _quantise(np.reshape(initial_vectors, (-1, dimensions)), scale)
    initial_move = Move.between(centroids, centroids, np.zeros(len(centroids)))
    blocks = materialize(
        valid_df.mapInArrow(partial(_pack_blocks, initial_move, scale), BLOCK_SCHEMA)
    )
    cached_dfs = []
    scan_counts = []
    try:
        for iteration in range(max_iterations + 1):
            move, num_scanned = _compute_centroid_update(blocks, centroids)
            scan_counts.append(num_scanned)
            while len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
            if iteration == max_iterations or not move.drift.any():
                break
            centroids, blocks = move.centroids, blocks.select("state").mapInArrow(
                partial(_update_blocks, move), BLOCK_SCHEMA
            )
            if (iteration + 1) % ROUNDS_PER_CHECKPOINT == 0:
                blocks = materialize(blocks)
            else:
                cached_dfs.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        assigned_df = stored(
            blocks.select("state").mapInArrow(
                partial(_unpack_assignments, centroids), ASSIGNMENT_SCHEMA
            )
        )
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()
    return ClusteringResult(centroids, assigned_df, scan_counts)
