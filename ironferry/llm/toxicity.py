"""A toxicity classifier: character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Features indicate n-gram presence, so an insult has the same weight in a long text as in a short one. Only n-grams
whose counts differ significantly between the classes are used, since noise from the rest would accumulate in long
texts. Features cover n-grams within words, n-grams spanning word boundaries (to distinguish phrases), and single
symbols such as emoji.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ironferry.llm.batches import (
    TokenizedBatch,
    code_points,
    count_pairs,
    join_strings,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    mix64,
    iter_slices,
    split_words,
)
from ironferry.llm.frames import bounded_sample, stored
from ironferry.llm.linear import SparseRows, fit_logistic, minimise, sigmoid
from ironferry.sql import sql

SHORTEST_GRAM, LONGEST_GRAM = 3, 12
# Number of characters taken from each side of a word boundary to form a spanning n-gram.
SPANNING_NGRAM_RADII = (3, 6)
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NUM_BLOCKS = 64
# Target input size per counting task, to amortise the cost of each task emitting a full set of buckets.
CHARS_PER_COUNT_TASK = 5_000_000
# Minimum likelihood-ratio (G-test) statistic for selecting an n-gram; corresponds to a p-value of about 0.0001.
MIN_SIGNIFICANCE = 15
L2_PENALTY = 10.0


class _WordCharBuffer:
    """A contiguous code point buffer of distinct words, each padded with a space on both sides."""

    def __init__(self, words: pa.Array):
        self._codes = code_points(
            f" {join_strings(words, '  ')} " if len(words) else ""
        )
        self._lengths = pc.utf8_length(words).to_numpy()
        self._ends = np.cumsum(self._lengths + 2)

    def grams(self, bucket_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and bucket of each n-gram selected by ``bucket_mask``. Padding counts as characters."""
        word_ids = np.arange(len(self._lengths), dtype=np.int32).repeat(
            self._lengths + 2
        )
        remaining_chars = (
            (self._ends[word_ids] - np.arange(len(word_ids)))
            .clip(max=LONGEST_GRAM)
            .astype(np.int8)
        )
        hashes = np.zeros(len(word_ids), np.uint32)
        matches = []
        for length in range(1, LONGEST_GRAM + 1):
            next_codes = self._codes[length - 1 :]
            hashes[: len(next_codes)] += next_codes
            hashes *= HASH_MULTIPLIER
            if length >= SHORTEST_GRAM:
                positions = np.flatnonzero(remaining_chars >= length)
                buckets = _hashes_to_buckets(hashes.take(positions))
                selected = np.flatnonzero(bucket_mask.take(buckets))
                matches.append((word_ids[positions[selected]], buckets[selected]))
        return tuple(map(np.concatenate, zip(*matches)))

    def edges(self, radius: int) -> list[np.ndarray]:
        """Return the suffix and prefix hashes of each word, using up to ``radius`` characters."""
        affix_lengths = self._lengths.clip(max=radius)
        affix_hashes = []
        for starts in (self._ends - 1 - affix_lengths, self._ends - 1 - self._lengths):
            hashes = np.full(len(starts), radius, np.uint64)
            for offset in range(radius):
                hashes = mix64(
                    hashes
                    + self._codes.take(starts + offset, mode="clip")
                    * (offset < affix_lengths)
                )
            affix_hashes.append(hashes.astype(np.uint32))
        return affix_hashes


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (32 - BUCKET_BITS)).view(np.int32)


def _spanning_ngrams(
    words: TokenizedBatch, char_buffer: _WordCharBuffer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each radius, yield the rows and buckets of the n-grams spanning word boundaries."""
    boundaries = np.flatnonzero(np.diff(words.rows) == 0)
    rows = words.rows[boundaries]
    left_ids = words.ids[boundaries]
    right_ids = words.ids[boundaries + 1]
    for suffix_hashes, prefix_hashes in map(char_buffer.edges, SPANNING_NGRAM_RADII):
        yield rows, _hashes_to_buckets(
            suffix_hashes[left_ids] * HASH_MULTIPLIER + prefix_hashes[right_ids]
        )


def _hash_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and bucket of each Unicode symbol character."""
    codes = code_points(join_strings(texts))
    is_symbol = np.bincount(codes) > 0
    is_symbol[is_symbol] = [
        unicodedata.category(chr(code))[0] == "S" for code in np.flatnonzero(is_symbol)
    ]
    positions = np.flatnonzero(is_symbol[codes])
    rows = np.searchsorted(
        np.cumsum(pc.utf8_length(texts).to_numpy()), positions, side="right"
    )
    return rows, _hashes_to_buckets(codes[positions] * HASH_MULTIPLIER)


def _extract_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and buckets of each text's distinct n-grams, filtered by ``bucket_mask``."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.replace_substring_regex(
        words.vocabulary, r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    )
    char_buffer = _WordCharBuffer(
        pc.if_else(pc.equal(trimmed, ""), words.vocabulary, trimmed)
    )
    ngram_word_ids, buckets, _ = count_pairs(*char_buffer.grams(bucket_mask))
    sizes = np.bincount(ngram_word_ids, minlength=len(trimmed))
    rows, ids, _ = words.frequencies()
    matches = [
        (
            rows.repeat(sizes[ids]),
            buckets[concat_ranges((np.cumsum(sizes) - sizes)[ids], sizes[ids])],
        )
    ]
    for rows, buckets in (*_spanning_ngrams(words, char_buffer), _hash_symbols(texts)):
        is_selected = bucket_mask[buckets]
        matches.append((rows[is_selected], buckets[is_selected]))
    return count_pairs(*map(np.concatenate, zip(*matches)))[:2]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies per bucket and class, packed into blocks of buckets."""
    counts = np.zeros((BUCKETS, 2), np.int32)
    all_buckets_mask = np.ones(BUCKETS, bool)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                np.add.at(
                    counts[:, label],
                    _extract_ngrams(texts, all_buckets_mask)[1],
                    np.int32(1),
                )
    yield pa.record_batch(
        {
            "block": np.arange(NUM_BLOCKS),
            "counts": [block.tobytes() for block in np.split(counts, NUM_BLOCKS)],
        }
    )


def _select_significant_ngrams(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the significant buckets in ascending order, their log-count ratios, and their total document frequency."""
    *class_sizes, total_chars = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)", "sum(length(text))"
    ).first()
    class_totals = np.array(class_sizes)
    n_tasks = 1 + (total_chars or 0) // CHARS_PER_COUNT_TASK
    class_priors = (class_totals + 1) / (class_totals.sum() + 2)

    def select_block_features(partial_counts: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(packed.as_buffer(), np.int32)
            for packed in partial_counts["counts"]
        ).reshape(-1, 2)
        g_statistic = 0
        for observed in (counts, class_totals - counts):
            expected = np.maximum(observed.sum(axis=1, keepdims=True), 1) * class_priors
            g_statistic += 2 * (
                observed * np.log(np.maximum(observed, 1) / expected)
            ).sum(axis=1)
        significant_indices = np.flatnonzero(g_statistic >= MIN_SIGNIFICANCE)
        rates = (counts[significant_indices] + class_priors) / (
            class_totals + class_priors
        )
        return pa.table(
            {
                "bucket": significant_indices
                + partial_counts["block"][0].as_py() * len(counts),
                "texts": counts[significant_indices].sum(axis=1),
                "ratio": np.log(rates[:, 1] / rates[:, 0]),
            }
        )

    blocks = (
        examples.repartition(n_tasks)
        .mapInArrow(_count_ngrams, "block bigint, counts binary")
        .groupBy("block")
    )
    ngrams_df = blocks.applyInArrow(
        select_block_features, "bucket bigint, texts bigint, ratio double"
    )
    significant = ngrams_df.toArrow().sort_by("bucket")
    return (
        significant["bucket"].to_numpy(),
        significant["ratio"].to_numpy(),
        int(significant["texts"].to_numpy().sum()),
    )


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram buckets in ascending order, with their log-count ratios as feature values."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        bucket_mask = np.zeros(BUCKETS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the indices of the features present in each text."""
        rows, buckets = _extract_ngrams(texts, self._wanted)
        return to_list_array(
            rows,
            pa.array(np.searchsorted(self.buckets, buckets), pa.int32()),
            len(texts),
        )

    def matrix(self, feature_indices: pa.ListArray) -> SparseRows:
        columns = feature_indices.flatten().to_numpy()
        return SparseRows(
            pc.list_parent_indices(feature_indices).to_numpy(),
            columns,
            self.ratios[columns],
            len(feature_indices),
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        matrix = self.features.matrix(self.features.lists(texts))
        return pa.array(sigmoid(matrix.times(self.weights[:, None])[:, 0] + self.bias))

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic."""
        return apply_text_udf(self._scores, "double")


def _fit_in_memory(
    table: DataFrame, features: NgramFeatures
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on the driver from ``(key, toxic, has)`` rows, where ``has`` holds the feature indices."""
    rows = table.toArrow().sort_by("key")
    matrix = features.matrix(rows["has"].combine_chunks())
    return fit_logistic(
        matrix, rows["toxic"].to_numpy(), len(features.buckets), L2_PENALTY
    )


def _fit_distributed(
    table: DataFrame, features: NgramFeatures
) -> tuple[np.ndarray, float]:
    """Fit the same model as ``_fit_in_memory`` at any scale by summing per-partition losses and gradients at each step."""
    table = stored(table).coalesce(table.sparkSession.sparkContext.defaultParallelism)
    n_features = len(features.buckets)
    ratios = features.ratios

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss = 0.0
            gradient = np.zeros(n_features + 1)
            scaled_weights = parameters[:-1] * ratios
            for batch in batches:
                columns = batch["has"].flatten().to_numpy()
                targets = batch["toxic"].to_numpy()
                sizes = batch["has"].value_lengths().to_numpy()
                sums = np.add.reduceat(
                    np.append(scaled_weights.take(columns), 0), np.cumsum(sizes) - sizes
                )
                logits = sums * (sizes > 0) + parameters[-1]
                errors = sigmoid(logits) - targets
                loss += np.sum(np.logaddexp(0, logits) - targets * logits)
                gradient += np.append(
                    np.bincount(columns, errors.repeat(sizes), n_features) * ratios,
                    errors.sum(),
                )
            yield pa.record_batch({"loss": [loss], "gradient": [gradient.tobytes()]})

        partition_results = (
            table.select("toxic", "has")
            .mapInArrow(evaluate_partition, "loss double, gradient binary")
            .collect()
        )
        loss = L2_PENALTY / 2 * np.sum(parameters**2) + sum(
            row.loss for row in partition_results
        )
        return loss, L2_PENALTY * parameters + sum(
            np.frombuffer(row.gradient) for row in partition_results
        )

    parameters = minimise(loss_and_gradient, np.zeros(n_features + 1))
    return parameters[:-1], float(parameters[-1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    *,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Train the classifier on at most ``max_examples`` documents sampled from ``labels`` ``(doc_id, toxic)``.

    All significant n-grams are used. If the training matrix has more than ``max_entries`` entries, it stays on the
    executors instead of being collected, which is slower but optimises the same objective. Labels other than 0 and 1
    and labels without a text are ignored. Texts are deduplicated and treated as toxic if any copy is labelled toxic.
    With no examples, every text scores 0.5.
    """
    valid_labels_df = sql(
        "SELECT doc_id, int(max(toxic)) AS toxic FROM labels WHERE toxic IN (0, 1) GROUP BY 1",
        labels=labels,
    )
    examples = sql(
        """SELECT /*+ BROADCAST(l) */ text, max(toxic) AS toxic
           FROM texts JOIN sample l USING (doc_id) WHERE text IS NOT NULL GROUP BY text""",
        texts=documents.selectExpr("doc_id", "make_valid_utf8(text) AS text"),
        sample=bounded_sample(valid_labels_df, "doc_id", max_examples),
    ).transform(stored)
    buckets, ratios, n_entries = _select_significant_ngrams(examples)
    features = NgramFeatures(buckets, ratios)
    training_df = examples.select(
        expr("xxhash64(text) AS key"),
        "toxic",
        apply_text_udf(features.lists, "array<int>").alias("has"),
    )
    fit = _fit_in_memory if n_entries <= max_entries else _fit_distributed
    return ToxicityModel(features, *fit(training_df, features))


def toxicity_scores(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) for each row.

    Only ``text`` is scored, so duplicate rows get the same result and other columns are ignored. Null or empty text
    scores the same as text with no significant n-grams. Empty input returns no rows.
    """
    scored_df = documents.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", expr(f"int(score >= {threshold})"))
