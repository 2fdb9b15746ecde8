"""Text shingling, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from dataclasses import dataclass
from hashlib import blake2b
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ironferry.llm.batches import (
    count_values,
    hash_strings,
    to_list_array,
    record,
    mix64,
    split_words,
)

SIGNATURE_SCHEMA = "struct<n_shingles bigint, fingerprint binary, buckets array<bigint>, sketch array<bigint>>"
# Samples and sketch bits use about 13 kB per text regardless of length, so a byte limit on input does not bound memory.
TEXT_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class MinHash:
    """Computes MinHash signatures. With the defaults, 2 in a million pairs with similarity 0.75 share no bucket."""

    shingle_words: int = 5
    bands: int = 48
    samples_per_band: int = 5
    sketch_words: int = 16

    @property
    def samples(self) -> int:
        return self.bands * self.samples_per_band

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.ids]
        word_counts = words.per_text()
        remaining_words = np.cumsum(word_counts)[words.rows] - np.arange(len(hashes))
        starts = np.flatnonzero(
            remaining_words >= np.minimum(word_counts[words.rows], self.shingle_words)
        )
        shingles, remaining_words = (
            np.zeros(len(starts), np.uint64),
            remaining_words[starts],
        )
        for offset in range(self.shingle_words):
            extended_shingles = mix64(
                shingles + hashes.take(starts + offset, mode="clip")
            )
            shingles = np.where(offset < remaining_words, extended_shingles, shingles)
        split_indices = np.searchsorted(words.rows[starts], np.arange(1, len(texts)))
        return [
            count_values(text_shingles)[0]
            for text_shingles in np.split(shingles, split_indices)
        ]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the 64-bit hashes of each text's distinct shingles."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self._sets(texts)],
            pa.list_(pa.int64()),
        )

    def _sample(self, shingle_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return the MinHash value for each non-empty set and hash function, rehashed with that function's seed."""
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        factors = (seeds >> 32).astype(np.uint32) | 1
        offsets = seeds.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(shingles * factor + offset, starts)
            for factor, offset in zip(factors, offsets)
        ]
        return mix64(np.column_stack(min_hashes) + seeds)

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        """Build odd sketches. Each sample flips one bit, so samples shared by two sets cancel out under XOR."""
        bit_indices = (samples % self.sketch_bits).astype(np.int64) + np.arange(
            len(samples)
        )[:, None] * self.sketch_bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(samples) * self.sketch_bits)
            & 1
        )
        return np.packbits(parities.astype(bool)).view(np.int64)

    def _sign(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        samples = self._sample(shingle_sets, sizes)
        non_empty_rows = np.flatnonzero(sizes)
        buckets = samples.reshape(-1, self.samples_per_band).sum(axis=1).view(np.int64)
        return record(
            n_shingles=sizes,
            fingerprint=pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            buckets=to_list_array(
                non_empty_rows.repeat(self.bands), pa.array(buckets), len(shingle_sets)
            ),
            sketch=to_list_array(
                non_empty_rows.repeat(self.sketch_words),
                pa.array(self._fold(samples)),
                len(shingle_sets),
            ),
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text. Equal sets share a fingerprint; empty sets have no buckets or sketch."""
        starts = range(0, max(len(texts), 1), TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [self._sign(texts[start : start + TEXT_BATCH_SIZE]) for start in starts]
        )

    def similarity(self, left_col: str, right_col: str) -> str:
        """Return a SQL expression estimating Jaccard similarity from the popcount of the XOR of two sketch columns."""
        odd_bits = " + ".join(
            f"bit_count({left_col}[{i}] ^ {right_col}[{i}])"
            for i in range(self.sketch_words)
        )
        parity_bias = f"greatest(1 - 2 * ({odd_bits}) / {self.sketch_bits}, 1e-9)"
        return f"(1 + {self.sketch_bits} * ln({parity_bias}) / {4 * self.samples})"

    def standard_error(self, similarity: float) -> float:
        """Return the estimate's standard error at a given true similarity, covering sampling and sketch bit collisions."""
        expected_flips = 2 * self.samples * (1 - similarity)
        decay = exp(-4 * expected_flips / self.sketch_bits)
        collision_variance = (
            self.sketch_bits / 4 * (1 - decay) - expected_flips * decay
        ) / (4 * self.samples**2 * decay)
        return sqrt(similarity * (1 - similarity) / self.samples + collision_variance)
