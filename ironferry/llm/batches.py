"""Vectorized helpers for processing batches of text inside Arrow UDFs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless the session already sets a limit. Called at job startup.

    By default Spark sends 10,000 rows per batch, and several copies of a batch are held outside its managed memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time to bound memory usage."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return map_slices(make_valid_utf8(column))


@dataclass(frozen=True)
class TokenizedBatch:
    """Flattened tokens of ``height`` texts, in order, with row indices in ``rows`` and vocabulary IDs in ``ids``."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    height: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-token ``weights`` for each text, or count its tokens if no weights are given."""
        return np.bincount(self.rows, weights, self.height)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of row indices, token IDs and counts, sorted by row."""
        return count_pairs(self.rows, self.ids)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize ``texts`` on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty_mask = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = pc.dictionary_encode(tokens.filter(non_empty_mask))
    row_indices = pc.list_parent_indices(token_lists).filter(non_empty_mask)
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices.to_numpy(),
        len(texts),
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def join_strings(strings: pa.Array, separator: str = "") -> str:
    """Join the strings in Arrow to avoid creating a Python object for each one."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())),
        separator,
    )[0].as_py()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Values must be below 2 ** 31."""
    pairs, counts = count_values(first.astype(np.int64) << 32 | second.astype(np.int64))
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. The values must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
