from importlib.resources import files
from random import Random

import duckdb
import numpy as np
import pytest

from ironferry.llm import jobs
from ironferry.llm.fp_tree import QueryBatch, Node, TopKRanking, build_trie
from ironferry.llm.lexical_search import ranked_search
from ironferry.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.llm.support import corpus, generate_text, table, words
from tests.support import assert_same_rows, collect_rows


def run_search(spark, documents, items, **options) -> list[tuple]:
    items = table(spark, items, SCHEMAS["benchmark"]).selectExpr(
        "*", "1 AS term", "1 AS doc_id"
    )
    documents = corpus(spark, documents).selectExpr(
        "*", "1 AS vector", "1 AS n", "1 AS item_id"
    )
    return collect_rows(ranked_search(documents, items, **options))


def leaf(doc_id: int, frequencies: dict[int, int], m: int = 100) -> Node:
    return Node(*np.array(sorted(frequencies.items())).T, m, doc_id)


def test_sample_ranking_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(
            files("ironferry.llm").joinpath("best_documents.sql").read_text()
        ).fetchall()
    result_df = jobs.search_documents(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    "options",
    [{}, {"terms_per_pass": 40, "tree_entries": 30}],
    ids=["whole", "in_parts"],
)
def test_edge_cases_and_ties_match_brute_force(spark, options):
    duplicate_text = generate_text(30, 1)
    documents = [
        (doc_id, generate_text(doc_id % 70, doc_id)) for doc_id in range(100, 220)
    ]
    documents += [(doc_id, duplicate_text) for doc_id in range(60, -5, -1)] + [
        (3, duplicate_text),
        (None, duplicate_text),
        (70, None),
        (71, ""),
    ]
    documents += [
        (72, "?!"),
        (73, generate_text(80_000, 2) + " needle"),
        (74, "ÉTÉ été_x2 y İ K"),
        (75, "Été 東京、x2"),
    ]
    items = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, "needle NEEDLE"),
        (3, None),
        (4, ""),
        (5, "absent"),
        (6, "the"),
    ]
    items += [
        (7, "Été"),
        (7, "k 東京、X2"),
        (None, generate_text(25, 105)),
        (8, " ".join(words(40, 150))),
    ]
    assert_same_rows(
        run_search(spark, documents, items, **options),
        brute_force.best_documents(documents, items, 10),
    )


def test_zero_weight_terms_and_empty_inputs_return_no_results(spark):
    assert (
        run_search(spark, [(doc_id, "same") for doc_id in range(600)], [(1, "same")])
        == []
    )
    assert (
        run_search(spark, [], [(1, "word")])
        == run_search(spark, [(1, "word")], [])
        == []
    )


def test_trie_shares_frequent_term_prefixes_and_stores_bounds():
    root = build_trie(
        [
            leaf(1, {0: 2, 1: 1, 3: 1}),
            leaf(2, {0: 1, 2: 5}, m=300),
            leaf(3, {0: 1, 1: 4}, m=50),
        ]
    )
    branch, leaf_node = root.children
    assert [child.doc_id for child in branch.children] == [
        3,
        1,
    ] and leaf_node.doc_id == 2
    assert (branch.terms.tolist(), branch.tf.tolist(), branch.m, branch.doc_id) == (
        [0, 1, 3],
        [2, 4, 1],
        50,
        1,
    )


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng, weights = Random(0), np.arange(1, 301) * 10
    documents = (rng.choices(range(300), 1 / weights, k=12) for _ in range(2_000))
    vectors = [
        ({term: doc.count(term) for term in doc}, rng.randint(40, 200))
        for doc in documents
    ]
    ranking = TopKRanking(
        QueryBatch(np.array([0, 40, 200]), np.array([3]), weights, 8), k=5
    )
    ranking.search(
        build_trie([leaf(doc_id, *vector) for doc_id, vector in enumerate(vectors)])
    )
    scores = [
        sum(
            weights[term] * (10**9 * tf[term] // (1_000 * tf[term] + 8 * m))
            for term in (0, 40, 200)
            if term in tf
        )
        for tf, m in vectors
    ]
    assert (
        ranking.doc_ids[0].tolist()
        == sorted(range(2_000), key=lambda doc_id: -scores[doc_id])[:5]
    )
    assert ranking.documents_scored < 600
