import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ironferry.llm import jobs, toxicity
from ironferry.llm.toxicity import fit_toxicity_model, toxicity_scores
from tests.llm import brute_force
from tests.llm.support import corpus, generate_text, read_sample_rows, table, words
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = ["grumphwick", "snorzle", "plugwhump"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return collect_rows(jobs.score_toxicity(spark, sample_dir))


def test_classifies_held_out_documents_accurately(sample_scores, sample_dir):
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in sample_scores
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in sample_scores
        if held_out and doc_id in labels
    ]
    assert (
        sum(label == predicted for label, predicted in eval_pairs) / len(eval_pairs)
        > 0.9
    )
    assert eval_pairs.count((1, 1)) > eval_pairs.count((1, 0)) + eval_pairs.count(
        (0, 1)
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_scores, sample_dir, tmp_path
):
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_sample_rows(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet").drop(["lang"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        collect_rows(jobs.score_toxicity(spark, str(tmp_path))), sample_scores
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark):
    texts = {
        n: f"{generate_text(40, n)} {INSULTS[n % 3] * (n % 5 == 0)} {generate_text(20, -n)}"
        for n in range(300)
    } | {300: None}
    labels = [(n, int(n % 5 == 0)) for n in range(301)] + [
        (5, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(corpus(spark, texts), table(spark, labels, LABEL_SCHEMA))
    long_text = generate_text(30_000, 1000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(50, 1001)),
        (4, long_text),
        (4, long_text),
    ]
    toxic_rows = [
        (5, "SNORZLE!!"),
        (6, "You plugwhumps."),
        (7, f"{long_text} grumphwick"),
    ]
    predictions_df = toxicity_scores(
        corpus(spark, clean_rows + toxic_rows), model
    ).select("doc_id", "predicted")
    assert_same_rows(
        collect_rows(predictions_df),
        [(doc_id, 0) for doc_id, _ in clean_rows]
        + [(doc_id, 1) for doc_id, _ in toxic_rows],
    )


def test_distributed_training_matches_local_training_and_detects_rare_insult(spark):
    insults = [INSULTS[0]] * 40 + [INSULTS[1]] * 8 + [""] * 152
    documents_df = corpus(
        spark,
        {n: f"{generate_text(20, n)} {insult}" for n, insult in enumerate(insults)},
    )
    labels_df = table(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    local_model = fit_toxicity_model(documents_df, labels_df)
    distributed_model = fit_toxicity_model(documents_df, labels_df, max_entries=2_000)
    predictions_df = toxicity_scores(
        corpus(spark, {1: f"You {INSULTS[1]}.", 2: generate_text(20, 1000)}),
        distributed_model,
    )
    assert_same_rows(
        collect_rows(predictions_df.select("doc_id", "predicted")), [(1, 1), (2, 0)]
    )
    assert (
        distributed_model.features.buckets.tolist()
        == local_model.features.buckets.tolist()
    )
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*local_model.weights, local_model.bias], abs=1e-6
    )


def test_model_trained_without_labels_returns_neutral_score(spark):
    model = fit_toxicity_model(corpus(spark, {}), table(spark, [], LABEL_SCHEMA))
    assert toxicity_scores(corpus(spark, {}), model).count() == 0
    assert collect_rows(
        toxicity_scores(corpus(spark, {1: "text"}), model).select("score")
    ) == [(0.5,)]


def test_learns_toxicity_from_word_order_and_emoji(spark):
    # The order of the colour words and the fish emoji are placeholders for toxic content.
    suffixes = [
        "paint green not blue",
        "sure🐟!",
        *["paint blue not green", "sure🌷!"] * 2,
    ]
    texts = {n: f"{generate_text(25, n)} {suffixes[n % 6]}" for n in range(360)}
    model = fit_toxicity_model(
        corpus(spark, texts),
        table(spark, [(n, int(n % 6 < 2)) for n in texts], LABEL_SCHEMA),
    )
    unseen_texts = [
        "So paint green, not blue.",
        "🐟🐟",
        "So paint blue, not green.",
        "🌷🌷",
    ]
    predictions_df = toxicity_scores(
        corpus(spark, enumerate(unseen_texts)), model
    ).select("doc_id", "predicted")
    assert_same_rows(collect_rows(predictions_df), enumerate([1, 1, 0, 0]))


def plain_grams(text: str) -> set:
    tokens = text.split()
    ngram_sizes = range(toxicity.SHORTEST_GRAM, toxicity.LONGEST_GRAM + 1)
    within_word_ngrams = {
        f" {word} "[start : start + size]
        for word in tokens
        for size in ngram_sizes
        for start in range(len(word) + 3 - size)
    }
    return within_word_ngrams | {
        (radius, left[-radius:], right[:radius])
        for left, right in pairwise(tokens)
        for radius in toxicity.SPANNING_NGRAM_RADII
    }


def test_scores_match_reference_implementation_without_feature_hashing(spark):
    rng, vocabulary = Random(0), words(12, 0)
    labels = [int(n % 4 == 0) for n in range(200)]
    word_lists = (
        rng.choices(vocabulary, k=4) + INSULTS[:1] * (rng.random() < 0.1 + 0.7 * label)
        for label in labels
    )
    texts = list(map(" ".join, word_lists))
    class_counts = Counter(labels)
    ngram_sets = list(map(plain_grams, texts))
    priors = [(class_counts[label] + 1) / (len(labels) + 2) for label in (0, 1)]
    ngram_counts = Counter(
        (ngram, label) for ngrams, label in zip(ngram_sets, labels) for ngram in ngrams
    )
    log_ratios = {}
    for ngram in set().union(*ngram_sets):
        doc_freqs = [ngram_counts[ngram, label] for label in (0, 1)]
        contingency_table = doc_freqs, [
            class_counts[label] - doc_freqs[label] for label in (0, 1)
        ]
        g_test_terms = (
            n * math.log(n / sum(counts) / prior)
            for counts in contingency_table
            for n, prior in zip(counts, priors)
            if n
        )
        if 2 * sum(g_test_terms) >= toxicity.MIN_SIGNIFICANCE:
            clean_rate, toxic_rate = (
                (doc_freqs[label] + priors[label])
                / (class_counts[label] + priors[label])
                for label in (0, 1)
            )
            log_ratios[ngram] = math.log(toxic_rate / clean_rate)
    feature_rows = [
        {ngram: log_ratios[ngram] for ngram in ngrams & log_ratios.keys()}
        for ngrams in ngram_sets
    ]
    documents_df = corpus(spark, enumerate(texts))
    scores_df = toxicity_scores(
        documents_df,
        fit_toxicity_model(documents_df, table(spark, enumerate(labels), LABEL_SCHEMA)),
    )
    expected = list(
        map(
            brute_force.logistic_regression(feature_rows, labels, toxicity.L2_PENALTY),
            feature_rows,
        )
    )
    assert [row[1] for row in sorted(collect_rows(scores_df))] == pytest.approx(
        expected, abs=2e-3
    )
