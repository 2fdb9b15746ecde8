"""Spark SQL expressions shared by the operators that run without Python UDFs."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np

from ironferry.sql import collection_literal


def ascii_lower(text: str) -> str:
    """Return an expression that lowercases A-Z in ``text`` and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def hash_features(features: str, num_buckets: int, namespace: str = "") -> str:
    """Return an expression that hashes each string in the array ``features`` to a bucket index."""
    return f"transform({features}, feature -> int(pmod(xxhash64('{namespace}', feature), {num_buckets})))"


def weight_sum(buckets: str, weights: np.ndarray) -> str:
    """Return an expression that sums ``weights`` at the indices in the array ``buckets``."""
    weights_literal = collection_literal(
        [round(weight, 4) or 0 for weight in weights.tolist()], "array<float>"
    )
    return f"aggregate({buckets}, 0D, (total, bucket) -> total + {weights_literal}[bucket])"


def logistic(logit: str) -> str:
    return f"1 / (1 + exp(-({logit})))"
