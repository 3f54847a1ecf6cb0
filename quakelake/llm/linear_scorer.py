"""Logistic regression on hashed features with soft labels, fitted by Newton's method.

Spark ML scales every feature to unit variance during training. Most hashed features are rare,
which makes the problem ill-conditioned enough to need hundreds of iterations. The training set is
a bounded sample, so it is fitted in a single task instead, and scoring is a column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm.workers import ship_package

# The fit has converged once a step's predicted decrease in mean loss falls below this.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one weight per feature index (`slot`).

    Features are sparse arrays of (`slot`, `value`) structs, in which an index may repeat.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample: DataFrame, n_features: int, l2_penalty: float = 1e-5
    ) -> "LinearScorer":
        """Fit the model on rows with a unique `row` id, `features` and a `label` in [0, 1].

        Raises if the fit does not converge. Empty input gives all-zero weights.
        """
        ship_package(sample.sparkSession)
        entries = (
            sample.select("row", "label", F.inline("features"))
            .groupBy("row", "label", "slot")
            .agg(F.sum("value").alias("value"))
        )

        def train(table: pa.Table) -> pa.Table:
            return pa.table(
                {"weights": [_minimise_loss(table, n_features, l2_penalty)]}
            )

        fitted = (
            entries.groupBy().applyInArrow(train, "weights array<double>").collect()
        )
        return cls(np.array(fitted[0].weights) if fitted else np.zeros(n_features))

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        weights_csv = ",".join(f"{weight:.6g}" for weight in self.weights)
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")
        margin = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, feature: acc + feature.value * F.get(weights, feature.slot),
        )
        return 1 / (1 + F.exp(-margin))


def _minimise_loss(entries: pa.Table, n_features: int, l2_penalty: float) -> np.ndarray:
    """Return the weights that minimise L2-regularised cross-entropy, with backtracking line search."""
    row_idx = (
        entries["row"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    feature_idx = entries["slot"].to_numpy().astype(np.intp)
    values = entries["value"].to_numpy()
    labels = np.bincount(row_idx, entries["label"].to_numpy()) / np.bincount(row_idx)

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, weights.take(feature_idx) * values)

    def mean_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_idx, row_weights.take(row_idx) * values, n_features
        ) / len(labels)

    def loss(weights: np.ndarray) -> float:
        margin = margins(weights)
        return (
            np.mean(np.logaddexp(0, margin) - labels * margin)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(n_features)
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(margins(weights) / 2)) / 2
        neg_gradient, curvature = mean_by_feature(
            labels - probs
        ) - l2_penalty * weights, probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: mean_by_feature(curvature * margins(v)) + l2_penalty * v,
            neg_gradient,
        )
        if neg_gradient @ step < _TOLERANCE:
            return weights
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    raise RuntimeError(f"The scorer did not settle in {_MAX_ITERATIONS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system to a relative residual of 0.1, which is enough for a Newton step."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_sq_norm := residual @ residual) > rhs @ rhs / 100:
        product = matvec(direction)
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_sq_norm * direction
    return solution
