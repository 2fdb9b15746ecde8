import math

import numpy as np
import pytest

from ironferry.llm import jobs, neighbours
from ironferry.llm.kmeans_tree import KMeansTree, unit
from ironferry.llm.neighbours import build_index, nearest_neighbours
from tests.llm.brute_force import cosine_similarity, exact_nearest_neighbours
from tests.llm.support import read_sample_rows
from tests.support import assert_same_rows, collect_rows


def vector_table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "0 AS leaf", "0 AS score", "0 AS query_id", "0 AS place")


def recall(results, vectors, query_ids) -> float:
    ground_truth = {
        (query_id, vec_id)
        for query_id, vec_ids in exact_nearest_neighbours(vectors, query_ids).items()
        for vec_id in vec_ids
    }
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_search_has_high_recall_and_exact_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    query_ids = [n for n in vectors if n % 50 == 0]
    results = sorted(collect_rows(jobs.search_neighbours(spark, sample_dir)))
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [cosine_similarity(vectors[q], vectors[v]) for q, _, v, _ in results], 1e-12
    )
    assert recall(results, vectors, query_ids) >= 0.9


def test_calibration_generalises_to_unseen_queries_and_prunes_most_leaves(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE", 16)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(25, 12))[rng.integers(25, size=2000)] + 0.4 * rng.normal(
        size=(2000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = vector_table(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=1000, branching=5, leaf_size=15)
    visits = index.calibrate(
        vectors_df.where("vec_id >= 60"), k=5, recall=0.95, sample_queries=150
    )
    assert index.rows.count() == 2000
    assert visits < sum(not children for children in index.tree.children) / 4
    assert (
        recall(
            collect_rows(index.search(vectors_df.where("vec_id < 60"), 5, visits)),
            vectors,
            range(60),
        )
        >= 0.9
    )
    assert index.search(vectors_df.where("vec_id < 3"), k=100, visits=1).count() == 300


def test_tiled_search_of_identical_vectors_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 20)
    vectors_df = vector_table(spark, ((n, [0.1, 0.7, -0.3]) for n in range(90)))
    expected = [
        (q, rank, v)
        for q in range(90)
        for rank, v in enumerate([v for v in range(6) if v != q][:5], 1)
    ]
    assert_same_rows(
        collect_rows(nearest_neighbours(vectors_df, vectors_df).drop("score")), expected
    )


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0]), (3, [-2.0, 0.0])]
    vectors_df = vector_table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    results = collect_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id != 3"))
    )
    assert_same_rows(
        results, [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = nearest_neighbours(vector_table(spark, rows), vector_table(spark, rows))
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_best_bin_first_visits_every_leaf_once():
    points = np.random.default_rng(2).normal(size=(500, 6))
    tree = KMeansTree.grow(points, branching=4, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(points[0])) == leaves
    assert set(tree.leaves_of(points)) <= set(leaves)


def test_only_matches_vectors_of_same_dimension(spark):
    vectors_df = vector_table(
        spark,
        [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0]), (4, [2.0]), (5, [-1.0])],
    )
    results = collect_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id IN (1, 4)"))
    )
    assert_same_rows(results, [(1, 1, 2, 0.6), (1, 2, 3, 0.0), (4, 1, 5, -1.0)])


def test_leaf_size_is_bounded_and_recall_is_high_with_small_training_sample(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(150, 12))[
        rng.integers(150, size=8_000)
    ] + 0.3 * rng.normal(size=(8_000, 12))
    vectors_df = vector_table(spark, enumerate(points.tolist())).checkpoint()
    index = build_index(vectors_df, sample_rows=200, branching=8, leaf_size=20)
    leaf_sizes = [size for _, size in collect_rows(index.rows.groupBy("leaf").count())]
    assert (
        sum(leaf_sizes) == 8_000
        and max(leaf_sizes) <= neighbours.LEAF_OVERFLOW_FACTOR * 20
    )
    visits = index.calibrate(vectors_df.where("vec_id >= 400"), k=5, recall=0.95)
    assert visits * 20 < 8_000 / 10
    retrieved_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in collect_rows(
            index.search(vectors_df.where("vec_id < 400"), 5, visits)
        )
    }
    ground_truth = np.argsort(-unit(points[:400]) @ unit(points).T)[:, 1:6]
    assert (
        np.mean(
            [
                (query_id, vec_id) in retrieved_pairs
                for query_id, vec_ids in enumerate(ground_truth)
                for vec_id in vec_ids
            ]
        )
        >= 0.9
    )
