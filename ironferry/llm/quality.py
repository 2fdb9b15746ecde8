"""A weakly supervised quality classifier: a label model combines heuristic votes into soft labels for training."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ironferry.llm.batches import (
    TokenizedBatch,
    count_pairs,
    hash_strings,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    record,
    mix64,
    split_words,
)
from ironferry.llm.frames import bounded_sample, stored
from ironferry.llm.label_model import Accuracy, LabelModel, fit_label_model
from ironferry.llm.linear import SparseRows, fit_logistic, sigmoid

FEATURE_BUCKETS = 1 << 17
# Added to the word count when normalising feature counts, so that one or two words cannot dominate the score.
SMOOTHING_WORDS = 12
# Number of training examples with no features or votes. They pull near-empty texts towards the average score.
BLANK_EXAMPLES = 30
L2_PENALTY = 0.02
TEXT_KEY = "xxhash64(text) AS text_key"

# Longer runs of non-whitespace are split into subwords: 2 characters for scripts written without spaces (Thai to
# Khmer, kana, Han), and 8 characters otherwise.
MAX_WORD_CHARS = 40
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
LONG_WORD_PATTERN = re.compile(rf"\S{{{MAX_WORD_CHARS + 1},}}", re.ASCII)
SUBWORD_PATTERN = re.compile(
    rf"[{UNSPACED_SCRIPT_RANGES}]{{1,2}}|[^{UNSPACED_SCRIPT_RANGES}\u3000-\u303F\uFF00-\uFF20]{{1,8}}"
)

# Number of examples to augment with corrupted copies, since a corpus may lack some kinds of low-quality text.
CORRUPTED_EXAMPLES = 60
CORRUPTION_EXPRS = (
    "repeat(substring_index(left(text, 400), ' ', 1 + turn % 4) || ' ', 8 + turn)",
    r"repeat(substring_index(left(text, 400), ' ', 5 + turn % 30) || '\n', 4 + turn % 7 * 8)",
    "repeat(replace(left(text, 1 + turn % 12), ' '), 100 + turn)",
    "repeat(substr('#*=-.!', 1 + turn % 6, 1), 100 + 20 * turn)",
    "base64(binary(left(text, 200 + 20 * turn)))",
)

WORD_TRAITS = {
    "shouted": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "symbolic": r"^[^\pL\pN]+$",
    "decorated": r"[^\pL\pM\pN]{2}$",
    "marked": r"[#$%&*|^~<>{}=\\]",
    "closing": r"[.!?]$",
    "short": r"^\PL*\pL{1,4}\PL*$",
    "capitalised": r"^\p{Lu}",
    "numeric": r"\pN",
    "plain": r"^[\"'(“‘«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\"')”’»]?[.,;:!?]?$",
}


class Labeller(NamedTuple):
    """A labelling function: votes positive if its metric is at most ``good``, negative if it is at least ``bad``."""

    good: float
    bad: float
    least_words: int


# Each metric is a fraction of the text's words. They overlap so that each kind of low-quality text triggers several.
LABELLERS = {
    "stuttering": Labeller(0.1, 0.3, 4),
    "repeated_pairs": Labeller(0.35, 0.55, 4),
    "looped": Labeller(0.4, 0.7, 12),
    "narrow_vocabulary": Labeller(0.2, 0.3, 4),
    "shouted": Labeller(0.2, 0.5, 2),
    "symbolic": Labeller(0.1, 0.25, 2),
    "decorated": Labeller(0.15, 0.4, 2),
    "marked": Labeller(0.1, 0.3, 2),
    "not_plain": Labeller(0.25, 0.4, 20),
    "chopped": Labeller(0.35, 0.6, 12),
    "no_function_words": Labeller(0.85, 0.93, 12),
}
# Good text rarely triggers a heuristic, but each heuristic catches only a fraction of low-quality text.
EXPECTED_ACCURACY = Accuracy(sensitivity=0.98, specificity=0.3)
EXPECTED_GOOD_SHARE = 0.8


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words, breaking words longer than ``MAX_WORD_CHARS`` into subwords."""
    words = split_words(texts)
    long_word_rows = np.flatnonzero(
        words.per_text(
            (pc.utf8_length(words.vocabulary).to_numpy() > MAX_WORD_CHARS)[words.ids]
        )
    )
    if not len(long_word_rows):
        return words
    segmented_texts = texts.to_pylist()
    for row in long_word_rows:
        segmented_texts[row] = LONG_WORD_PATTERN.sub(
            lambda match: " ".join(SUBWORD_PATTERN.findall(match[0])),
            segmented_texts[row],
        )
    return split_words(pa.array(segmented_texts, pa.string()))


def _compute_word_traits(words: TokenizedBatch) -> dict[str, np.ndarray]:
    """Return a boolean mask over the vocabulary for each trait."""
    return {
        name: pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for name, pattern in WORD_TRAITS.items()
    }


def _lag(words: TokenizedBatch, values: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or -1 at the start of a text."""
    return np.where(np.diff(words.rows, prepend=-1) == 0, np.roll(values, 1), -1)


def _repetition_ratio(words: TokenizedBatch, hashes: np.ndarray) -> np.ndarray:
    distinct_counts = np.bincount(
        count_pairs(words.rows, hashes >> 33)[0], minlength=words.height
    )
    return 1 - distinct_counts / np.maximum(words.per_text(), 1)


def _labeller_penalties(
    words: TokenizedBatch, traits: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a penalty from 0 (good) to 1 (bad) per text and labeller, or NaN if the text has too few words."""
    word_counts = np.maximum(words.per_text(), 1)
    previous_ids = _lag(words, words.ids)
    trait_ratios = {
        name: words.per_text(mask[words.ids]) / word_counts
        for name, mask in traits.items()
    }
    hashes = hash_strings(words.vocabulary)[words.ids]
    positions = concat_ranges(np.zeros(words.height, int), words.per_text())
    bigram_hashes = mix64(hashes) + np.roll(hashes, 1) * (positions >= 1)
    distinct_words = np.bincount(words.frequencies()[0], minlength=words.height)
    metrics = trait_ratios | {
        "stuttering": words.per_text(previous_ids == words.ids) / word_counts,
        "repeated_pairs": _repetition_ratio(words, bigram_hashes),
        "looped": _repetition_ratio(
            words, mix64(bigram_hashes) + np.roll(bigram_hashes, 2) * (positions >= 2)
        ),
        "narrow_vocabulary": 1 - np.log1p(distinct_words) / np.log1p(word_counts),
        "not_plain": 1 - trait_ratios["plain"],
        "chopped": trait_ratios["closing"],
        "no_function_words": 1 - trait_ratios["short"],
    }
    penalties = [
        np.where(word_counts < min_words, np.nan, (metrics[name] - good) / (bad - good))
        for name, (good, bad, min_words) in LABELLERS.items()
    ]
    return np.column_stack(penalties).clip(0, 1)


def cast_votes(texts: pa.Array) -> pa.Array:
    """Return the votes of all ``LABELLERS`` for each text: 1 (good), -1 (bad) or 0 (abstain)."""
    words = _tokenize(texts)
    penalties = _labeller_penalties(words, _compute_word_traits(words))
    return pa.array(
        list(np.int8(penalties == 0) - np.int8(penalties == 1)), pa.list_(pa.int8())
    )


def _extract_features(
    texts: pa.Array,
) -> tuple[TokenizedBatch, list[np.ndarray], np.ndarray]:
    """Extract three hashed features per word: the word, its shape (trait bitmask) with a repeat flag, and a shape bigram.

    Word-level features miss longer repetition, so each text also gets its ``_labeller_penalties``, indexed after the buckets.
    """
    words = _tokenize(texts)
    traits = _compute_word_traits(words)
    shapes = sum(
        mask.astype(np.int64) << bit for bit, mask in enumerate(traits.values())
    )[words.ids]
    shapes_with_repeat = shapes << 2 | (_lag(words, words.ids) == words.ids) << 1
    shape_bigrams = ((_lag(words, shapes) + 1) << len(WORD_TRAITS) | shapes) << 1 | 1
    shape_hashes = [
        mix64(code.astype(np.uint64)) for code in (shapes_with_repeat, shape_bigrams)
    ]
    buckets = [
        hashes % FEATURE_BUCKETS
        for hashes in (hash_strings(words.vocabulary)[words.ids], *shape_hashes)
    ]
    return words, buckets, np.nan_to_num(_labeller_penalties(words, traits)) ** 2


def feature_lists(texts: pa.Array) -> pa.Array:
    """Return each text's sparse features as a list of ``(bucket, value)``."""
    words, features, penalties = _extract_features(texts)
    rows, buckets, counts = count_pairs(
        np.tile(words.rows, len(features)), np.concatenate(features)
    )
    penalty_rows, labeller_ids = np.nonzero(penalties)
    values = np.append(
        counts / (words.per_text()[rows] + SMOOTHING_WORDS),
        penalties[penalty_rows, labeller_ids],
    )
    rows = np.append(rows, penalty_rows)
    buckets = np.append(buckets, FEATURE_BUCKETS + labeller_ids)
    order = np.argsort(rows, kind="stable")
    return to_list_array(
        rows[order],
        record(bucket=np.int32(buckets[order]), value=np.float32(values[order])),
        len(texts),
    )


@dataclass(frozen=True)
class QualityModel:
    labellers: LabelModel
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        words, features, penalties = _extract_features(texts)
        word_counts = words.per_text()
        weight_sums = words.per_text(sum(self.weights[bucket] for bucket in features))
        logits = (
            self.bias
            + weight_sums / (word_counts + SMOOTHING_WORDS)
            + penalties @ self.weights[FEATURE_BUCKETS:]
        )
        return pa.array(np.where(word_counts > 0, sigmoid(logits), 0.0))

    def score(self) -> Column:
        """Return the probability that the full ``text`` is high quality, or 0 if it is null or has no words."""
        return apply_text_udf(self._scores, "double")


def fit_quality_model(documents: DataFrame, max_examples: int = 4_500) -> QualityModel:
    """Estimate labeller accuracies on all documents, then train the classifier on the posterior labels.

    Training samples at most ``max_examples`` distinct texts, stratified equally into those with a negative vote,
    those with only positive votes, and those where all labellers abstain. Corrupted copies of a few are also labelled.
    """
    texts = documents.selectExpr(TEXT_KEY, "text")
    votes_df = stored(
        texts.select(
            "text_key", apply_text_udf(cast_votes, "array<tinyint>").alias("votes")
        )
    )
    label_model = fit_label_model(
        votes_df, dict.fromkeys(LABELLERS, EXPECTED_ACCURACY), EXPECTED_GOOD_SHARE
    )
    stratum_expr = "IF(array_min(votes) < 0, -1, array_max(votes))"
    sample = bounded_sample(
        stored(votes_df.distinct()), "text_key", max_examples // 3, stratum_expr
    )
    examples = stored(
        texts.join(
            sample.select("text_key").hint("broadcast"), "text_key"
        ).dropDuplicates(["text_key"])
    )
    to_corrupt_df = (
        examples.orderBy("text_key")
        .limit(CORRUPTED_EXAMPLES)
        .selectExpr("text", "int(pmod(text_key, 97)) AS turn")
    )
    training_df = examples.select("text").union(
        to_corrupt_df.selectExpr(f"explode(array({', '.join(CORRUPTION_EXPRS)}))")
    )
    votes = apply_text_udf(cast_votes, "array<tinyint>").alias("votes")
    features = apply_text_udf(
        feature_lists, "array<struct<bucket int, value float>>"
    ).alias("features")
    table = (
        training_df.select(expr(TEXT_KEY), votes, features)
        .toArrow()
        .sort_by("text_key")
    )
    sparse_features = table["features"].combine_chunks()
    buckets, values = (
        field.to_numpy() for field in sparse_features.flatten().flatten()
    )
    matrix = SparseRows(
        pc.list_parent_indices(sparse_features).to_numpy(),
        buckets,
        values,
        len(table) + BLANK_EXAMPLES,
    )
    targets = np.append(
        label_model.posterior(table["votes"].to_pylist()),
        [label_model.positive_share] * BLANK_EXAMPLES,
    )
    weights, bias = fit_logistic(
        matrix, targets, FEATURE_BUCKETS + len(LABELLERS), L2_PENALTY
    )
    return QualityModel(label_model, weights.astype(np.float32), bias)


def quality_scores(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` (whether the score is at least ``threshold``) for each row.

    If no ``model`` is given, one is fitted on the documents. Only ``text`` is scored, so duplicate rows get the same
    result and other columns are ignored. Null texts and texts with no words score 0. Empty input returns no rows.
    """
    scored_df = documents.select(
        "doc_id", (model or fit_quality_model(documents)).score().alias("score")
    )
    return scored_df.withColumn("kept", expr(f"score >= {threshold}"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``quality_scores`` marks as ``kept``, preserving all columns. Filtering shuffles no text."""
    return documents.where((model or fit_quality_model(documents)).score() >= threshold)
