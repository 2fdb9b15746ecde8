"""Sample a corpus to target token shares by source, language and topic, using iterative proportional fitting (raking).

Spark sums the tokens in each cell, i.e. each combination of the three. Raking then finds a scaling factor for every
source, language and topic so that sampling with their product, capped at 1, matches all the marginals at once.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from ironferry.llm.frames import (
    create_arrow_dataframe,
    narrow_side,
    deterministic_uniform,
)
from ironferry.sql import identifier, quote_identifiers, sql
from ironferry.workspace import collect_bounded

MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Prevents scaling factors from overflowing when a target is infeasible.
MAX_SCALING_FACTOR = 1e30
REPORT = "dimension string, value string, available double, wanted double, expected double, sampled double"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: take ``token_share`` of all tokens, split within each of ``dimensions`` by ``targets``.

    Target weights need not sum to 1, and omitted values get weight 0. A dimension without targets uses its observed
    shares raised to the power ``smoothing``, which upweights rare values. Raking collects the cells to the driver
    and fails if there are more than ``max_cells``.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[Hashable, float]] = field(default_factory=dict)
    token_share: float = 0.5
    smoothing: float = 0.5
    seed: int = 0
    max_cells: int = 1_000_000

    def marginal(
        self, dimension: str, values: Sequence[Hashable], available: np.ndarray
    ) -> np.ndarray:
        """Return the target token count for each value, given the available counts."""
        if dimension in self.targets:
            weights = np.array(
                [self.targets[dimension].get(value, 0.0) for value in values], float
            )
        else:
            weights = available**self.smoothing
        weights = weights * (available > 0)
        return self.token_share * available.sum() * weights / (weights.sum() or 1)


def rake(
    tokens: np.ndarray, marginals: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each cell's sampling probability. Each marginal is (value index per cell, target tokens per value).

    Cells are never oversampled, so a value with too few tokens is sampled in full and stays below its target.
    """
    factors = [np.ones(len(targets)) for _, targets in marginals]

    def compute_probabilities() -> np.ndarray:
        return np.minimum(
            np.prod(
                [factor[indices] for factor, (indices, _) in zip(factors, marginals)],
                axis=0,
            ),
            1,
        )

    for _ in range(MAX_ITERATIONS):
        max_change = 0
        for factor, (indices, targets) in zip(factors, marginals):
            expected = np.bincount(
                indices, tokens * compute_probabilities(), len(targets)
            )
            ratio = np.divide(
                targets, expected, out=np.ones(len(targets)), where=expected > 0
            )
            factor[:] = np.minimum(factor * ratio, MAX_SCALING_FACTOR)
            max_change = max(max_change, np.abs(ratio - 1).max(initial=0))
        if max_change < TOLERANCE:
            break
    return compute_probabilities()


def cell_probabilities(
    df: DataFrame, mixture: Mixture, tokens: str = "n_tokens"
) -> DataFrame:
    """Return one row per cell with its dimension values, ``cell_tokens`` and sampling ``probability``."""
    cell_totals = sql(
        f"""SELECT {quote_identifiers(mixture.dimensions)}, bigint(sum({identifier(tokens)})) AS cell_tokens
            FROM rows WHERE {identifier(tokens)} > 0 GROUP BY ALL""",
        rows=df,
    )
    cells = sorted(collect_bounded(cell_totals, mixture.max_cells, "cells"), key=repr)
    cell_tokens = np.array([cell.cell_tokens for cell in cells], float)
    marginals = []
    for dimension in mixture.dimensions:
        value_index = {}
        indices = np.array(
            [
                value_index.setdefault(cell[dimension], len(value_index))
                for cell in cells
            ],
            int,
        )
        marginals.append(
            (
                indices,
                mixture.marginal(
                    dimension, list(value_index), np.bincount(indices, cell_tokens)
                ),
            )
        )
    rows = [
        (*cell, probability)
        for cell, probability in zip(cells, rake(cell_tokens, marginals).tolist())
    ]
    return create_arrow_dataframe(
        df.sparkSession, rows, cell_totals.selectExpr("*", "0D AS probability").schema
    )


def sample_mixture(
    df: DataFrame, mixture: Mixture = Mixture(), tokens: str = "n_tokens"
) -> DataFrame:
    """Return each row's ``doc_id``, dimensions, ``tokens``, calibrated ``probability`` and ``sampled`` flag.

    The random draw depends only on ``doc_id`` and the seed, so it is stable across reruns and task retries. Duplicate
    rows share a draw, as do all rows with a null ID. Null is treated as a regular dimension value. Rows with a null or
    non-positive token count have probability 0. Other columns are ignored, and empty input returns no rows.
    """
    join_condition = " AND ".join(
        f"r.{name} <=> c.{name}" for name in map(identifier, mixture.dimensions)
    )
    return sql(
        f"""SELECT /*+ BROADCAST(c) */ r.*, coalesce(c.probability, 0) AS probability,
                   {deterministic_uniform(str(mixture.seed), "doc_id")} < coalesce(c.probability, 0) AS sampled
            FROM rows r LEFT JOIN cells c ON {join_condition} AND r.{identifier(tokens)} > 0""",
        rows=df.selectExpr("doc_id", *map(identifier, (*mixture.dimensions, tokens))),
        cells=cell_probabilities(df, mixture, tokens),
    )


def mixture_report(
    sampling_result: DataFrame, mixture: Mixture = Mixture(), tokens: str = "n_tokens"
) -> DataFrame:
    """Report how well ``sample_mixture`` met its targets, per ``dimension`` and ``value`` (as a string).

    The token counts are ``available``, ``wanted``, ``expected`` from the probabilities, and ``sampled``. An
    infeasible target has ``expected`` below ``wanted``. Values with no tokens are omitted.
    """
    cell_totals = sql(
        f"""SELECT struct({quote_identifiers(mixture.dimensions)}) AS cell,
                   array(sum(amount), sum(amount * probability), sum(amount * int(sampled))) AS sums
            FROM (SELECT {quote_identifiers(mixture.dimensions)}, probability, sampled, {identifier(tokens)} AS amount
                  FROM drawn)
            WHERE amount > 0 GROUP BY 1""",
        drawn=sampling_result,
    )
    cells = collect_bounded(cell_totals, mixture.max_cells, "cells")
    report_rows = []
    for dimension in mixture.dimensions:
        sums = defaultdict(lambda: np.zeros(3))
        for cell, counts in cells:
            sums[cell[dimension]] += counts
        available, expected, sampled = np.reshape(list(sums.values()), (-1, 3)).T
        metrics = np.column_stack(
            [
                available,
                mixture.marginal(dimension, list(sums), available),
                expected,
                sampled,
            ]
        )
        names = (None if value is None else str(value) for value in sums)
        report_rows += [
            (dimension, name, *counts) for name, counts in zip(names, metrics.tolist())
        ]
    return sampling_result.sparkSession.createDataFrame(report_rows, REPORT)


def filter_sampled(documents: DataFrame, sampling_result: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows whose ``doc_id`` was sampled by ``sample_mixture``, keeping all columns."""
    sampled_ids = narrow_side(sampling_result.where("sampled").select("doc_id"))
    return documents.join(
        sampled_ids, documents["doc_id"].eqNullSafe(sampled_ids["doc_id"]), "semi"
    )
