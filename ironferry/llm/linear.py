"""Logistic regression on the sparse features of a bounded training sample."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(
        cls,
        columns: Sequence[Sequence[int]],
        values: Sequence[Sequence[float]] | None = None,
    ) -> "SparseRows":
        """Build a matrix from each row's column indices and values. Values default to 1."""
        rows = np.repeat(np.arange(len(columns)), np.fromiter(map(len, columns), int))
        flat_values = (
            np.ones(len(rows))
            if values is None
            else np.fromiter(chain.from_iterable(values), float)
        )
        return cls(
            rows,
            np.fromiter(chain.from_iterable(columns), int),
            flat_values,
            len(columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the dense matrix ``weights``, which has one row per column of this matrix."""
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], self.height)
            for column in weights.T
        ]
        return np.column_stack(sums)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise log-softmax over class 0, whose logit is fixed at 0, and the classes in ``logits``."""
    all_logits = np.column_stack([np.zeros(len(logits)), logits])
    return all_logits - np.logaddexp.reduce(all_logits, axis=1, keepdims=True)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(np.sum(step * direction) / curvature)
            direction = direction - alphas[-1] * grad_delta
        # The first iteration has no curvature estimate, so cap the step length at 1 to avoid repeated backtracking.
        scale = (
            history[-1][2] / np.sum(history[-1][1] ** 2)
            if history
            else 1 / max(np.linalg.norm(gradient), 1)
        )
        direction = direction * scale
        for step, grad_delta, curvature in history:
            direction = (
                direction
                + (alphas.pop() - np.sum(grad_delta * direction) / curvature) * step
            )
        while (trial := objective(point + direction))[0] > value + 1e-4 * np.sum(
            gradient * direction
        ):
            direction = direction / 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        point, (value, gradient) = point + direction, trial
        if improvement <= TOLERANCE * value:
            break
        history.append((direction, grad_delta, np.sum(direction * grad_delta)))
    return point


def fit_multinomial(
    features: SparseRows, targets: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (``n_features`` by classes) and biases for every class except class 0, with an L2 ``penalty``.

    ``targets`` holds each row's probabilities for all classes, so soft labels are supported. Empty input returns zeros.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    matrix = SparseRows(features.rows, columns, features.values, features.height)
    transposed = SparseRows(
        columns, features.rows, features.values, len(active_columns)
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_probabilities(matrix.times(parameters) + parameters[-1])
        errors = (np.exp(log_probs) - targets)[:, 1:]
        gradient = (
            np.vstack([transposed.times(errors), errors.sum(axis=0)])
            + penalty * parameters
        )
        return (
            penalty / 2 * np.sum(parameters**2) - np.sum(targets * log_probs),
            gradient,
        )

    parameters = minimise(
        loss_and_gradient, np.zeros((len(active_columns) + 1, targets.shape[1] - 1))
    )
    weights = np.zeros((n_features, parameters.shape[1]))
    weights[active_columns] = parameters[:-1]
    return weights, parameters[-1]


def fit_logistic(
    features: SparseRows, targets: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a binary logistic regression; ``targets`` are probabilities of class 1."""
    weights, biases = fit_multinomial(
        features, np.column_stack([1 - targets, targets]), n_features, penalty
    )
    return weights[:, 0], float(biases[0])
