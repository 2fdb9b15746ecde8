"""Approximate nearest neighbour search by cosine similarity, probing the leaves of a k-means tree.

The top of the tree is trained on a sample, and tasks then build subtrees under oversized leaves, so leaves stay
small as the table grows. The tree is shipped in task closures. The vectors stay in Spark, partitioned into cells of
adjacent leaves, and a query is sent once to each cell in which it probes a leaf. The number of leaves to probe is
calibrated against exact results for a sample of the queries.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ironferry.llm.frames import (
    bounded_sample,
    narrow_side,
    stored,
    deterministic_uniform,
)
from ironferry.llm.kmeans_tree import KMeansTree
from ironferry.sql import collection_literal, constant_table, sql
from ironferry.workspace import collect_bounded

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Target number of vectors per cell. Cells with more vectors or queries are searched in tiles of about TILE x TILE.
TILE = 2_048
# Number of standard errors by which the sample recall must exceed the target.
RECALL_MARGIN = 2
# A leaf that exceeds its target size by this factor gets a subtree, trained on up to about SUBTREE_ROWS vectors.
LEAF_OVERFLOW_FACTOR = 3
SUBTREE_ROWS = 4_096
MAX_SPLIT_ROUNDS = 4
MAX_LENGTHS = 64


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` rows with a non-null id and a nonzero vector of finite, non-null elements."""
    squared_norm = (
        "aggregate(embedding, 0D, (total, part) -> total + double(part) * part)"
    )
    is_valid = f"vec_id IS NOT NULL AND exists(array({squared_norm}), total -> total > 0 AND total < double('inf'))"
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(is_valid)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ``rows``. Unlike BLAS, einsum gives identical vectors exactly equal scores."""
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    left = _to_matrix(queries["embedding"])
    right = _to_matrix(rows["embedding"])
    scores = np.einsum("qd,rd->qr", left, right) / np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    row_ids, group_starts = np.unique(row_ids, return_index=True)
    scores = np.where(
        query_ids[:, None] == row_ids,
        -np.inf,
        np.maximum.reduceat(scores, group_starts, axis=1),
    )
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    top_scores = np.take_along_axis(scores, top_k, axis=1).ravel()
    columns = {
        "query_id": query_ids.repeat(top_k.shape[1]),
        "vec_id": row_ids[top_k].ravel(),
        "score": top_scores,
    }
    return pa.table(columns).filter(top_scores > -np.inf)


def _search_tile(visitors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """For each query in ``visitors``, return the ``k`` nearest ``rows`` within the ``leaves`` it probes."""
    query_indices = pc.list_parent_indices(visitors["leaves"])
    leaves = pc.list_flatten(visitors["leaves"])
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    for leaf in np.intersect1d(leaves, rows["leaf"]):
        leaf_queries = visitors.drop(["leaves"]).take(
            query_indices.filter(pc.equal(leaves, leaf))
        )
        results.append(
            _exact_knn(leaf_queries, rows.filter(pc.equal(rows["leaf"], leaf)), k)
        )
    ranked = pa.concat_tables(results).sort_by(
        [("score", "descending"), ("vec_id", "ascending")]
    )
    return ranked.take(ranked.to_pandas().groupby("query_id").head(k).index.to_numpy())


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    return sql(
        f"""SELECT query_id, int(row_number() OVER (PARTITION BY query_id ORDER BY min(place))) AS rank,
                   vec_id, max(score) AS score
            FROM (SELECT *, dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place FROM found)
            WHERE place <= {k} GROUP BY query_id, vec_id""",
        found=found,
    )


def _select_probe_leaves(
    leaves: Iterator[int], sizes: Mapping[int, int], visits: int, min_rows: int
) -> list[int]:
    """Return the first ``visits`` leaves, plus any more needed to cover ``min_rows`` rows."""
    selected, row_count = [], 0
    for leaf in leaves:
        if len(selected) >= visits and row_count >= min_rows:
            break
        selected.append(leaf)
        row_count += sizes.get(leaf, 0)
    return selected


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and its indexed vectors, held in ``rows`` as ``(leaf, vec_id, embedding)``."""

    tree: KMeansTree
    rows: DataFrame

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).where(
            f"size(embedding) = {self.tree.centres.shape[1]}"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 500
    ) -> int:
        """Return the minimum number of leaves to probe to reach the target ``recall`` on a sample of the queries."""
        sample = bounded_sample(
            self._fitting(queries), "vec_id", sample_queries
        ).toArrow()
        if not len(sample):
            return 1

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), TILE):
                    yield from _exact_knn(
                        sample, pa.table(batch.slice(start, TILE)), k
                    ).to_batches()

        exact_df = _rank_top_k(self.rows.mapInArrow(search_exact, RESULT_SCHEMA), k)
        leaf_df = (
            self.rows.join(exact_df.hint("broadcast"), "vec_id")
            .select("query_id", "vec_id", "leaf")
            .distinct()
        )
        leaves_by_query = dict(
            leaf_df.groupBy("query_id").agg(expr("collect_list(leaf)")).collect()
        )
        probe_ranks = []
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"])
        ):
            leaves = leaves_by_query.get(query_id, [])
            leaf_ranks = (
                (leaf, rank)
                for rank, leaf in enumerate(self.tree.best_bins(vector), 1)
                if leaf in leaves
            )
            probe_ranks += map(dict(islice(leaf_ranks, len(set(leaves)))).get, leaves)
        margin = RECALL_MARGIN * np.sqrt(
            recall * (1 - recall) / max(len(probe_ranks), 1)
        )
        return int(
            np.quantile(
                probe_ranks or [1], min(recall + margin, 1), method="inverted_cdf"
            )
        )

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's ``k`` nearest vectors, probing ``visits`` leaves, or more if they hold too few rows."""
        tree = self.tree
        sizes = dict(self.rows.groupBy("leaf").count().collect())
        cell_by_node = (
            np.cumsum([sizes.get(node, 0) for node in range(len(tree.children))])
            // TILE
        ).tolist()

        def route_query(vector: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_cell = defaultdict(list)
            for leaf in _select_probe_leaves(
                tree.best_bins(vector), sizes, visits, k + 1
            ):
                leaves_by_cell[cell_by_node[leaf]].append(leaf)
            return list(leaves_by_cell.items())

        @arrow_udf("map<bigint, array<int>>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(route_query, _to_matrix(embeddings)),
                pa.map_(pa.int64(), pa.list_(pa.int32())),
            )

        routed_queries = stored(
            self._fitting(queries).withColumn("stops", route_queries("embedding"))
        )
        cell_queries = routed_queries.selectExpr(
            "explode(stops) AS (cell, leaves)", "vec_id", "embedding"
        )
        rows = self.rows.selectExpr(
            f"{collection_literal(cell_by_node, 'array<bigint>')}[leaf] AS cell", "*"
        )
        tile_counts = sql(
            f"""SELECT cell, ceil(count_if(visits) / {TILE}) AS across, ceil(count_if(NOT visits) / {TILE}) AS down
                FROM (SELECT cell, true AS visits FROM visitors UNION ALL SELECT cell, false FROM rows)
                GROUP BY cell HAVING across > 0 AND down > 0""",
            visitors=cell_queries,
            rows=rows,
        ).transform(narrow_side)
        cell_queries = cell_queries.join(tile_counts, "cell").selectExpr(
            *cell_queries.columns,
            "pmod(xxhash64(vec_id), across) AS x",
            "explode(sequence(0, down - 1)) AS y",
        )
        rows = rows.join(tile_counts, "cell").selectExpr(
            *rows.columns,
            "explode(sequence(0, across - 1)) AS x",
            "pmod(xxhash64(vec_id), down) AS y",
        )
        tiles = cell_queries.groupBy("cell", "x", "y").cogroup(
            rows.groupBy("cell", "x", "y")
        )
        return _rank_top_k(
            tiles.applyInArrow(
                lambda left, right: _search_tile(left, right, k), RESULT_SCHEMA
            ),
            k,
        )


def _assign_leaves(tree: KMeansTree, vectors: DataFrame) -> DataFrame:
    @arrow_udf("int")
    def predict_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings)))

    return vectors.withColumn("leaf", predict_leaf("embedding"))


def _build_subtrees(
    rows: DataFrame, sizes: Mapping[int, int], branching: int, leaf_size: int
) -> dict[int, KMeansTree]:
    """Build a subtree for each leaf in ``sizes``, trained on an executor from a sample of that leaf's rows."""
    rates = {leaf: min(SUBTREE_ROWS / size, 1) for leaf, size in sizes.items()}

    def fit_subtree(leaf_rows: pa.Table) -> pa.Table:
        leaf = leaf_rows["leaf"][0].as_py()
        tree = KMeansTree.grow(
            _to_matrix(leaf_rows["embedding"]),
            branching,
            max(round(leaf_size * rates[leaf]), 8),
        )
        children = [
            [child_range.start, child_range.stop] for child_range in tree.children
        ]
        return pa.table(
            {
                "leaf": [leaf],
                "centres": [tree.centres.tobytes()],
                "children": [children],
            }
        )

    rates_sql = collection_literal(
        [rates.get(leaf, 0) for leaf in range(max(rates) + 1)], "array<double>"
    )
    sample = rows.where(
        f"{deterministic_uniform('vec_id', 'embedding')} < get({rates_sql}, leaf)"
    ).distinct()
    subtrees = sample.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf bigint, centres binary, children array<array<bigint>>"
    )
    return {
        leaf: KMeansTree(
            np.frombuffer(centres).reshape(len(children), -1),
            [range(*bounds) for bounds in children],
        )
        for leaf, centres, children in subtrees.collect()
    }


def build_index(
    vectors: DataFrame,
    sample_rows: int = 30_000,
    branching: int = 32,
    leaf_size: int = 64,
    max_leaves: int = 100_000,
) -> TreeIndex | None:
    """Index the vectors in a k-means tree, or return None if none is valid. All must have the same dimension.

    The top of the tree is trained on at most ``sample_rows`` vectors. Leaves hold about ``leaf_size`` vectors, and more
    only if they share the same direction or the tree would otherwise far exceed ``max_leaves``.
    """
    valid_df = filter_valid_vectors(vectors)
    if not (
        sample := bounded_sample(valid_df, "vec_id", sample_rows)
        .select("embedding")
        .toArrow()
    ):
        return None
    tree, processed = (
        KMeansTree.grow(_to_matrix(sample["embedding"]), branching, leaf_size),
        set(),
    )
    rows = initial_rows = stored(_assign_leaves(tree, valid_df))
    for _ in range(MAX_SPLIT_ROUNDS):
        sizes = dict(rows.groupBy("leaf").count().collect())
        target_size = max(leaf_size, sum(sizes.values()) // max_leaves)
        oversized = {
            leaf: size
            for leaf, size in sizes.items()
            if size > LEAF_OVERFLOW_FACTOR * target_size and leaf not in processed
        }
        subtrees = (
            _build_subtrees(rows, oversized, branching, target_size)
            if oversized
            else {}
        )
        if not any(subtree.children[0] for subtree in subtrees.values()):
            break
        tree, processed = tree.grafted(subtrees), processed | oversized.keys()
        rows = _assign_leaves(tree, initial_rows)
    return TreeIndex(tree, rows if rows is initial_rows else stored(rows))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    **index_options: int,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored, and an empty input returns no rows. The score
    is the double-precision cosine similarity, ties go to the smaller ``vec_id``, and a query never matches its own id.
    Only rows that pass ``filter_valid_vectors`` are used, and a query is compared with vectors of the same dimension.
    A duplicate id appears once per result, with its best score. ``index_options`` are passed to ``build_index``.
    """
    dimensions = filter_valid_vectors(queries).selectExpr("size(embedding)").distinct()
    results = []
    for (dimension,) in sorted(
        collect_bounded(dimensions, MAX_LENGTHS, "vector lengths")
    ):
        if index := build_index(
            vectors.where(f"size(embedding) = {dimension}"), **index_options
        ):
            results.append(
                index.search(queries, k, index.calibrate(queries, k, recall))
            )
    if len(results) == 1:
        return results[0]
    empty_df = constant_table(vectors.sparkSession, [], RESULT_SCHEMA)
    return _rank_top_k(
        reduce(DataFrame.union, (df.drop("rank") for df in results), empty_df), k
    )
