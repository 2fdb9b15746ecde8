"""Weak supervision: estimate the accuracy of several labellers from their agreement alone.

Implements the Dawid and Skene (1979) model, fitted by expectation-maximisation. A labeller votes 1 or -1, or
abstains with 0, which carries no information. Rows with identical votes are equivalent, so the model is fitted to
the counts of at most 3 ** labellers vote patterns, regardless of how many rows Spark aggregates.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ironferry.llm.linear import sigmoid

# Pseudo-count for the prior accuracies, which stabilises the estimates on small datasets.
PRIOR_VOTES = 10
MAX_ITERATIONS = 500


class Accuracy(NamedTuple):
    """A labeller's accuracy on positive and negative rows, excluding abstentions."""

    sensitivity: float
    specificity: float


@dataclass(frozen=True)
class LabelModel:
    accuracies: Mapping[str, Accuracy]
    positive_share: float

    def posterior(self, votes) -> np.ndarray:
        """Return the posterior probability that each row of ``votes`` is positive."""
        votes = np.reshape(votes, (-1, len(self.accuracies)))
        sensitivity, specificity = np.array(list(self.accuracies.values())).T
        positive_log_ratio = (votes == 1) @ np.log(sensitivity / (1 - specificity))
        negative_log_ratio = (votes == -1) @ np.log((1 - sensitivity) / specificity)
        return sigmoid(
            np.log(self.positive_share / (1 - self.positive_share))
            + positive_log_ratio
            + negative_log_ratio
        )


def fit_label_model(
    votes_df: DataFrame, priors: Mapping[str, Accuracy], class_prior: float = 0.5
) -> LabelModel:
    """Fit the model to all rows of ``votes_df``, whose ``votes`` array has one entry per labeller in ``priors``.

    ``class_prior`` is the expected fraction of positive rows, weighted with a pseudo-count of two rows.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.reshape([pattern for pattern, _ in patterns], (-1, len(priors)))
    counts = np.array([count for _, count in patterns], float)
    prior_sensitivity, prior_specificity = np.array(list(priors.values())).T

    def estimate_rates(
        weights: np.ndarray, label: int, prior: np.ndarray
    ) -> list[float]:
        return (
            (weights @ (votes == label) + PRIOR_VOTES * prior)
            / (weights @ (votes != 0) + PRIOR_VOTES)
        ).tolist()

    model = LabelModel(dict(priors), 0.5)
    for _ in range(MAX_ITERATIONS):
        posterior = model.posterior(votes)
        positives = counts * posterior
        rates = estimate_rates(positives, 1, prior_sensitivity), estimate_rates(
            counts - positives, -1, prior_specificity
        )
        positive_share = float((positives.sum() + 2 * class_prior) / (counts.sum() + 2))
        model = LabelModel(dict(zip(priors, map(Accuracy, *rates))), positive_share)
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=1e-9):
            break
    return model
