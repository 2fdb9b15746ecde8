import math
import re
from random import Random

import pyarrow as pa
import pytest

from ironferry.llm import jobs, quality
from ironferry.llm.quality import drop_low_quality, fit_quality_model, quality_scores
from tests.llm.support import corpus, generate_text, read_sample_rows, words
from tests.support import assert_same_rows, collect_rows

# Each function turns a word list into synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(f"{word}###" for word in tokens),
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:6] for _ in range(12)),
]


def generate_mixed_quality_texts(first_id: int) -> dict[int, str]:
    """Generate 200 texts keyed by document ID, with every fifth text low quality."""
    ids = range(first_id, first_id + 200)
    return {
        n: (
            generate_text(40 + n % 90, n)
            if n % 5
            else TEXT_CORRUPTIONS[n % 4](words(70, n))
        )
        for n in ids
    }


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(corpus(spark, generate_mixed_quality_texts(0)))


def test_predictions_match_labels_not_used_in_training(spark, sample_dir):
    predictions = {
        row.doc_id: row.kept for row in jobs.score_quality(spark, sample_dir).collect()
    }
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        label_matches = [
            predictions[row["doc_id"]] == label
            for row in read_sample_rows(sample_dir, "labels")
            if row["quality"] == label
        ]
        assert sum(label_matches) / len(label_matches) >= min_recall


def test_model_generalises_to_unseen_documents(spark, model):
    predictions_df = quality_scores(
        corpus(spark, generate_mixed_quality_texts(1000)), model
    ).select("doc_id", "kept")
    assert_same_rows(
        collect_rows(predictions_df), [(n, n % 5 != 0) for n in range(1000, 1200)]
    )


def test_labeller_specificity_reflects_low_quality_detection_rate(model):
    assert model.labellers.positive_share == pytest.approx(0.8, abs=0.02)
    assert model.labellers.accuracies["shouted"].specificity == pytest.approx(
        0.25, abs=0.05
    )
    assert model.labellers.accuracies["not_plain"].specificity > 0.6


def test_drops_null_and_blank_texts_and_keeps_valid_edge_cases(spark, model):
    valid_rows = [
        (1, "Yes."),
        (2, generate_text(200_000, 1)),
        (None, generate_text(30, 2)),
        (3, generate_text(30, 3)),
        (3, generate_text(30, 3)),
    ]
    documents_df = corpus(spark, [*valid_rows, (4, None), (5, ""), (6, " \n ")])
    assert (
        collect_rows(
            quality_scores(documents_df, model).where("doc_id > 3").select("score")
        )
        == [(0.0,)] * 3
    )
    assert_same_rows(
        collect_rows(drop_low_quality(documents_df, model)),
        collect_rows(corpus(spark, valid_rows)),
    )


@pytest.mark.parametrize("count", [0, 1, 60])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    assert (
        drop_low_quality(
            corpus(spark, {n: generate_text(1 + 3 * n, n) for n in range(count)})
        ).count()
        == count
    )


def test_rejects_repetitive_text_and_unspaced_noise_unseen_in_training(spark, model):
    # The low-quality texts are synthetic test data.
    low_quality = [
        f"{generate_text(12, 1)} " * 200,
        "buy now " * 500,
        f"{generate_text(40, 2)}\n" * 9,
        "#" * 5_000,
        "ab" * 900,
    ]
    low_quality += [Random(0).randbytes(900).hex(), "これは安い。" * 300]
    rng = Random(1)
    cjk_text = "。".join(
        "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(25))
        for _ in range(30)
    )
    high_quality = [
        cjk_text,
        f"{generate_text(80, 3)} See https://example.com/{'a/b-1' * 20}.",
        f"{generate_text(90, 4)}\n{generate_text(9, 5) * 2}",
    ]
    predictions_df = quality_scores(
        corpus(spark, enumerate(low_quality + high_quality)), model
    ).select("doc_id", "kept")
    assert_same_rows(
        collect_rows(predictions_df),
        [(n, n >= len(low_quality)) for n in range(len(low_quality + high_quality))],
    )


def expected_rule_penalties(text: str) -> dict[str, float]:
    tokens = text.split()

    def duplicate_ngram_ratio(length: int) -> float:
        return 1 - len(
            {
                tuple(tokens[max(end - length, 0) : end])
                for end in range(1, len(tokens) + 1)
            }
        ) / len(tokens)

    metrics = {
        "stuttering": sum(
            word == previous for previous, word in zip(tokens, tokens[1:])
        )
        / len(tokens),
        "repeated_pairs": duplicate_ngram_ratio(2),
        "looped": duplicate_ngram_ratio(4),
        "narrow_vocabulary": 1 - math.log1p(len(set(tokens))) / math.log1p(len(tokens)),
        "shouted": sum(
            bool(re.fullmatch("[^a-z]*[A-Z]{2}[^a-z]*", word)) for word in tokens
        )
        / len(tokens),
        "symbolic": sum(not any(map(str.isalnum, word)) for word in tokens)
        / len(tokens),
        "chopped": sum(word[-1] in ".!?" for word in tokens) / len(tokens),
    }
    rules = {name: quality.LABELLERS[name] for name in metrics}
    return {
        name: min(
            max(
                (metrics[name] - pass_threshold) / (fail_threshold - pass_threshold), 0
            ),
            1,
        )
        for name, (pass_threshold, fail_threshold, _) in rules.items()
    }


def test_votes_and_scores_match_reference_implementation(spark, model):
    texts = [
        *generate_mixed_quality_texts(2000).values(),
        *(
            f"{generate_text(30, n)} " * (1 + n % 4) + generate_text(n, -n)
            for n in range(1, 40)
        ),
    ]
    votes, features = (
        transform(pa.array(texts)).to_pylist()
        for transform in (quality.cast_votes, quality.feature_lists)
    )
    scores = dict(
        collect_rows(
            quality_scores(corpus(spark, enumerate(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    for n, text in enumerate(texts):
        feature_values = {
            feature["bucket"]: feature["value"] for feature in features[n]
        }
        for name, penalty in expected_rule_penalties(text).items():
            rule_index = list(quality.LABELLERS).index(name)
            assert votes[n][rule_index] == (penalty == 0) - (penalty == 1)
            assert feature_values.get(
                quality.FEATURE_BUCKETS + rule_index, 0
            ) == pytest.approx(penalty**2)
        logit = model.bias + sum(
            float(model.weights[bucket]) * value
            for bucket, value in feature_values.items()
        )
        assert scores[n] == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)
