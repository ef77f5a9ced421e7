"""Logistic regression on soft labels and sparse hashed features, using L-BFGS with gradients aggregated by Spark.

MLlib's implementation does not support soft labels, and it scales every feature to unit variance before optimising.
On hashed word features, most of which are rare, that takes hundreds of passes over the data instead of about twenty.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import list_lengths, lengths_to_segment_ids
from rooftally.llm.tables import limit_arrow_batch_size

# A fit has converged when the L2 norm of the loss gradient is at most this value.
GRADIENT_TOLERANCE = 1e-5

_LBFGS_HISTORY_SIZE = 10
# Capped because every task sends one gradient to the driver per pass.
_MAX_TASKS = 32


class LogisticFit(NamedTuple):
    """A fitted linear model. Passes are unlimited; ``converged`` is false only if rounding error stalled the fit."""

    weights: np.ndarray
    intercept: float
    n_passes: int = 0
    converged: bool = True


def fit_logistic(
    examples: DataFrame, n_features: int, l2_penalty: float
) -> LogisticFit:
    """Minimise the mean cross-entropy plus ``l2_penalty / 2`` times the squared L2 norm of the weights.

    ``examples`` must be non-empty, with a soft label in ``good`` and sparse features in ``indices`` and ``values``.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.coalesce(_MAX_TASKS)
    # With zero weights and labels, every residual is 0.5, so the gradient is half the feature means.
    # Centred features converge in far fewer passes.
    feature_means = (
        2
        * _loss_and_gradient(
            examples.withColumn("good", F.lit(0.0)), np.zeros(n_features), 0.0
        )[2:]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[1:]
        (loss, intercept_grad), weight_grad = np.split(
            _loss_and_gradient(examples, weights, params[0] - feature_means @ weights),
            [2],
        )
        return loss + l2_penalty / 2 * weights @ weights, np.append(
            intercept_grad,
            weight_grad - intercept_grad * feature_means + l2_penalty * weights,
        )

    params, n_passes, converged = minimise(objective, np.zeros(1 + n_features))
    return LogisticFit(
        params[1:], float(params[0] - feature_means @ params[1:]), n_passes, converged
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Minimise a convex ``objective``, which returns its loss and gradient, using L-BFGS.

    Return the solution, the number of objective evaluations and whether the optimisation converged.
    """
    (loss, gradient), n_evals, history = (
        objective(params),
        1,
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    step = -gradient
    while np.linalg.norm(gradient) > GRADIENT_TOLERANCE:
        armijo_bound = loss + 1e-4 * gradient @ step
        if not armijo_bound < loss:
            return params, n_evals, False
        (new_loss, new_gradient), n_evals = objective(params + step), n_evals + 1
        if new_loss <= armijo_bound:
            history.append((step, new_gradient - gradient))
            params = params + step
            loss = new_loss
            gradient = new_gradient
            step = _lbfgs_direction(gradient, history)
        else:
            step = step / 4
    return params, n_evals, True


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margin))


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion, estimating curvature from recent steps and gradients."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray, intercept: float
) -> np.ndarray:
    """Return one array holding the mean loss, the intercept gradient and the weight gradients, in that order."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(3 + len(weights))
        for batch in batches:
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            row_indices = lengths_to_segment_ids(list_lengths(batch["indices"]))
            labels = batch["good"].to_numpy()
            margins = intercept + np.bincount(
                row_indices, weights[indices] * values, len(batch)
            )
            residuals = sigmoid(margins) - labels
            totals[:3] += (
                len(batch),
                (np.logaddexp(0, margins) - labels * margins).sum(),
                residuals.sum(),
            )
            totals[3:] += np.bincount(
                indices, residuals[row_indices] * values, len(weights)
            )
        yield pa.record_batch({"totals": [totals.tobytes()]})

    totals = sum(
        np.frombuffer(row.totals)
        for row in examples.mapInArrow(aggregate_partition, "totals BINARY").collect()
    )
    return totals[1:] / totals[0]
