"""Deterministic logistic regression that produces identical weights on every run.

Newton's method converges in a few iterations. The examples are split into a fixed number of sorted
partitions whose sums are added in order, so floating-point rounding does not depend on task timing.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.sources.workspace import checkpoint

PARTITIONS = 8
# L2 regularisation keeps the fit well-defined when one class is absent.
L2_PENALTY = 0.25
TOLERANCE = 1e-6
MAX_ITERATIONS = 50


def fit_logistic(
    examples: DataFrame, features: Mapping[str, Column], label: str, weight: str
) -> dict[str, float]:
    """Fit a coefficient per feature to examples with a boolean ``label`` and a sample ``weight``."""
    partitioned = examples.repartition(PARTITIONS, *examples.columns)
    train_df = checkpoint(
        partitioned.sortWithinPartitions(*examples.columns).select(
            F.array(*(value.cast("double") for value in features.values())).alias("x"),
            F.col(label).cast("double").alias("y"),
            F.col(weight).cast("double").alias("weight"),
        )
    )
    num_features = len(features)
    weights = np.zeros(num_features)
    for _ in range(MAX_ITERATIONS):
        partition_sums = train_df.mapInArrow(
            partial(_compute_hessian_and_gradient, weights), "sums array<double>"
        ).collect()
        system = L2_PENALTY * np.column_stack([np.eye(num_features), weights])
        for row in partition_sums:
            system += np.reshape(row.sums, system.shape)
        step = np.linalg.solve(system[:, :-1], system[:, -1])
        # Cap the step: far from the optimum, a full step can overshoot and saturate the sigmoid.
        weights = weights - step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() <= TOLERANCE:
            return dict(zip(features, weights.tolist(), strict=True))
    raise RuntimeError(f"The regression did not converge in {MAX_ITERATIONS} steps.")


def chance(features: Mapping[str, Column], weights: Mapping[str, float]) -> Column:
    """Return the predicted probability that a row's label is true."""
    logit = sum(
        weights[name] * value.cast("double") for name, value in features.items()
    )
    return 1 / (1 + F.exp(-logit))


def _compute_hessian_and_gradient(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the Hessian of one partition's loss, with the gradient appended as the last column."""
    sums = np.zeros((len(weights), len(weights) + 1))
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(len(batch), len(weights))
        y = batch["y"].to_numpy()
        sample_weights = batch["weight"].to_numpy()
        probabilities = np.exp(-np.logaddexp(0, -x @ weights))
        weighted_x = (sample_weights * probabilities * (1 - probabilities))[:, None] * x
        sums += x.T @ np.column_stack(
            [weighted_x, sample_weights * (probabilities - y)]
        )
    yield pa.record_batch({"sums": [sums.ravel()]})
