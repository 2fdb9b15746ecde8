import tracemalloc
from importlib.resources import files
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ironferry.llm import frames, jobs, near_duplicates
from ironferry.llm.components import connected_components
from ironferry.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ironferry.llm.sketches import MinHash
from tests.llm import brute_force
from tests.llm.support import corpus, read_sample_texts, table, words
from tests.support import assert_same_rows, collect_rows


def edited(original_words: list[str], num_edits: int, seed: int) -> str:
    edited_words = list(original_words)
    for position, word in zip(
        Random(seed).sample(range(len(original_words)), num_edits),
        words(num_edits, seed),
    ):
        edited_words[position] = word
    return " ".join(edited_words)


def assert_groups_match_brute_force(spark, texts: list[str | None]):
    texts_by_id = dict(
        zip(Random(1).sample(range(-5, 10 * len(texts)), len(texts)), texts)
    )
    groups_df = near_duplicate_groups(corpus(spark, texts_by_id)).drop("n_rows")
    assert_same_rows(collect_rows(groups_df), brute_force.duplicate_groups(texts_by_id))


def test_sample_groups_are_exact_despite_lost_shuffle_output(
    spark, sample_dir, losing_shuffle_output
):
    actual = collect_rows(jobs.group_near_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, brute_force.duplicate_groups(read_sample_texts(sample_dir))
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        query = files("ironferry.llm").joinpath("near_duplicate_groups.sql").read_text()
        assert_same_rows(actual, connection.execute(query).fetchall())


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    chain_words = words(400, 1)
    long_text_words = words(60_000, 2)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        " a\x0bB\r",
        "É",
        "é",
        "a\xa0b",
        "\0",
    ]
    edge_cases += ["x " * count for count in (4, 5, 9)]
    at_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    below_threshold = [" ".join(words(count, 3)) for count in (299 + 4, 399 + 4)]
    chain = [" ".join(chain_words[start : start + 84]) for start in range(0, 300, 10)]
    assert_groups_match_brute_force(
        spark,
        edge_cases
        + at_threshold
        + below_threshold
        + chain
        + [" ".join(long_text_words), edited(long_text_words, 900, 4)],
    )


def test_skewed_buckets_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_PART", 16)
    base_words, prefix = words(100, 5), words(64, 6)
    near_threshold = [edited(base_words, 2 + n % 3, 100 + n) for n in range(150)]
    shared_prefix_texts = [
        " ".join(prefix + words(9 + n % 25, 1000 + n)) for n in range(150)
    ]
    shared_edit_texts = [
        edited(edited(base_words, 2, 2000 + n % 12).split(), 1 + n % 2, 3000 + n)
        for n in range(60)
    ]
    truncated_texts = [" ".join(text.split()[:85]) for text in shared_edit_texts[:15]]
    exact_duplicates = ["one and the very same text"] * 150
    assert_groups_match_brute_force(
        spark,
        near_threshold
        + shared_prefix_texts
        + shared_edit_texts
        + truncated_texts
        + exact_duplicates,
    )


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._PairVerifier.confirmed

    def count_and_verify_pairs(verifier, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_confirmed(verifier, pairs_df)

    monkeypatch.setattr(
        near_duplicates._PairVerifier, "confirmed", count_and_verify_pairs
    )
    base_words, prefix = words(200, 7), words(84, 8)
    near_duplicate_texts = [edited(base_words, n % 10, 100 + n) for n in range(500)]
    non_duplicate_texts = [" ".join(prefix + words(16, 1000 + n)) for n in range(500)]
    assert_groups_match_brute_force(spark, near_duplicate_texts + non_duplicate_texts)
    assert sum(pair_counts) <= 2 * 1000


def test_deduplication_keeps_one_original_row_per_group(spark):
    text = " ".join(words(50, 9))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, text + " more"),
        (3, None),
        (None, text),
        (4, "a"),
        (4, "b"),
    ]
    documents_df = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")), [(1,), (3,), (None,), (4,)]
    )
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(documents_df))


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, {})).count() == 0


@pytest.mark.parametrize("shift", [0, 10, 50, 100])
def test_odd_sketches_estimate_similarity_within_error_bounds(spark, shift):
    minhash = MinHash()
    similarity = (350 - shift) / (350 + shift)
    word_lists = [words(354 + shift, seed) for seed in range(200)]
    text_arrays = [
        pa.array([" ".join(word_list[start : start + 354]) for word_list in word_lists])
        for start in (0, shift)
    ]
    sketches = zip(
        *(
            minhash.signatures(texts).field("sketch").to_pylist()
            for texts in text_arrays
        )
    )
    pairs_df = table(spark, sketches, "a array<bigint>, b array<bigint>")
    errors = (
        np.array(collect_rows(pairs_df.selectExpr(minhash.similarity("a", "b"))))
        - similarity
    )
    assert abs(errors.mean()) < 0.01
    assert errors.std() <= 1.2 * minhash.standard_error(similarity)


def test_minhash_memory_is_bounded_for_full_batch_of_short_texts():
    minhash = MinHash()
    texts = pa.array(
        [f"note {n}" if n % 7 and n > 2_500 else "" for n in range(10_000)]
    )
    tracemalloc.start()
    try:
        signatures = minhash.signatures(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    signature_batches = [
        minhash.signatures(texts[start : start + 77])
        for start in range(0, len(texts), 77)
    ]
    assert signatures.equals(pa.concat_arrays(signature_batches))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, n) for n in range(2000, 2100)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = collect_rows(
        connected_components(table(spark, edges * 2, "a bigint, b bigint"))
    )
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )
