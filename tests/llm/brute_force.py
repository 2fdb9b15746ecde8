"""Brute-force reference implementations that compute exact expected results."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import regex

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings, edges = defaultdict(list), []
    for doc_id, doc_shingles in sets.items():
        overlaps = Counter(
            other for shingle in doc_shingles for other in postings[shingle]
        )
        edges += [
            (doc_id, other)
            for other, n in overlaps.items()
            if 100 * n >= 75 * (len(doc_shingles) + len(sets[other]) - n)
        ]
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(sets, edges).items()
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: all(map(_is_octet, found.split("."))),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda found: 16 <= len(_extract_digits(found)) <= 19
        and _passes_luhn(_extract_digits(found)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def _is_iban(found: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (found[4:] + found[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


EXTRA_VALIDATORS = {
    "localphone": lambda found: 9 <= len(_extract_digits(found)) <= 12,
    "shortcard": lambda found: 13 <= len(_extract_digits(found)) <= 15
    and _passes_luhn(_extract_digits(found)),
    "innercard": lambda found: 15 <= len(_extract_digits(found)) <= 19
    and _passes_luhn(_extract_digits(found)),
    "iban": _is_iban,
    "secret": lambda found: _extract_digits(found) and re.search("[A-Za-z]", found),
}


def find_extra_candidates(
    text: str, patterns: dict[str, str]
) -> list[tuple[str, int, int]]:
    """Return the valid matches for PII types that require confirmation by the classifier."""
    return [
        (pii_type, *match.span())
        for pii_type, pattern in patterns.items()
        for match in regex.finditer(pattern, text)
        if EXTRA_VALIDATORS.get(pii_type, bool)(match[0])
    ]


def find_embedded_card_numbers(text: str) -> list[str]:
    """Return the valid 16-digit card numbers within longer runs of space-separated digits."""
    runs = (run.split() for run in re.findall("[0-9]+(?: [0-9]+)+", text))
    return [
        number
        for run in runs
        for number in run
        if len(number) == 16 and _passes_luhn(_extract_digits(number))
    ]


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def min_span_edit_distance(
    passage: str, text: str, min_chars: int, max_edit_percent: int
) -> int | None:
    """Return the minimum ``substring_edit_distance`` over spans of ``passage`` that meet the length and edit limits."""
    distances = []
    for start in range(max(len(passage) - min_chars, 0) + 1):
        row = [0] * (len(text) + 1)
        for span_length, passage_char in enumerate(passage[start:], 1):
            prev_row, row = row, [span_length]
            for j, text_char in enumerate(text):
                row.append(
                    min(
                        prev_row[j] + (passage_char != text_char),
                        prev_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
            if (
                span_length >= min(min_chars, len(passage))
                and min(row) <= span_length * max_edit_percent // 100
            ):
                distances.append(min(row))
    return min(distances, default=None)


def cosine_similarity(a, b) -> float:
    a, b = np.array(a, float), np.array(b, float)
    return float(np.sum(a * b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def exact_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int = 5
) -> dict[int, list[int]]:
    def find_neighbours(query_id: int) -> list[int]:
        candidates = vectors.keys() - {query_id}
        return sorted(
            candidates,
            key=lambda other: (
                -cosine_similarity(vectors[query_id], vectors[other]),
                other,
            ),
        )[:k]

    return {query_id: find_neighbours(query_id) for query_id in query_ids}


def best_documents(documents, items, k: int) -> list[tuple]:
    """Score every document against every item with BM25 and return the top ``k`` per item."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    vectors = [
        (doc_id, Counter(tokens))
        for doc_id, text in documents
        if (tokens := tokenize(text))
    ]
    total_tokens = sum(tf.total() for _, tf in vectors)
    doc_freq = Counter(term for _, tf in vectors for term in tf)

    def score(query_terms: set[bytes], tf: Counter) -> int:
        num_docs = len(vectors)
        length_norm = 10 + 90 * tf.total() * num_docs // total_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            w * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, w in idf.items()
        )

    rows = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        ranked = sorted(
            (-score(query_terms, tf), doc_id)
            for doc_id, tf in vectors
            if doc_id is not None
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return rows


def k_means(rows, k: int, num_iterations: int, dimensions: int) -> list[tuple]:
    """Run k-means, comparing every vector with every centroid in each iteration."""
    points = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
        if vec_id is not None and len(vector or ()) == dimensions
        if all(value is not None and math.isfinite(value) for value in vector)
    ]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [
        point
        for _, point in sorted(
            (digest(f"3:{vec_id}"), point) for vec_id, point in points
        )[:k]
    ]
    for _ in range(num_iterations):
        clusters = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster_id in set(clusters):
            members = [
                point
                for (_, point), cluster in zip(points, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return [
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            digest(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, distance, cluster in assignments
    ]


def logistic_regression(
    rows: list[dict], targets: list[float], penalty: float
) -> Callable[[dict], float]:
    """Fit by Newton's method on a dense matrix with one column per feature, and return a probability predictor."""
    feature_index = {
        name: i for i, name in enumerate({name for row in rows for name in row})
    }

    def to_dense(row: dict) -> np.ndarray:
        return np.array([*(row.get(name, 0) for name in feature_index), 1], float)

    matrix, weights = np.array(list(map(to_dense, rows))), np.zeros(
        len(feature_index) + 1
    )
    for _ in range(25):
        predicted = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (matrix.T * predicted * (1 - predicted)) @ matrix + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, matrix.T @ (predicted - targets) + penalty * weights
        )
    return lambda row: float(1 / (1 + np.exp(-to_dense(row) @ weights)))


def rake_probabilities(
    rows: list[dict], targets: dict[str, dict], budget: float
) -> list[float]:
    """Scale per-document probabilities to each target marginal in turn (iterative proportional fitting)."""
    probabilities = [1.0] * len(rows)
    for _ in range(200):
        for dimension, weights in targets.items():
            sums = Counter()
            for row, probability in zip(rows, probabilities):
                sums[row[dimension]] += row["n_tokens"] * probability
            factors = {
                value: budget * weights[value] / sum(weights.values()) / sums[value]
                for value in sums
            }
            probabilities = [
                probability * factors[row[dimension]]
                for row, probability in zip(rows, probabilities)
            ]
    return probabilities
