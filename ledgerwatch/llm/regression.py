"""Distributed logistic regression with bound-constrained weights on sparse examples.

In each pass, tasks aggregate the loss, gradient and Hessian, and the driver takes a damped Newton
step from those sums (Lee, Sun and Saunders, "Proximal Newton-type methods for minimizing composite
functions", 2014). The Hessian is exact for the weights furthest from their optimum and bounded by
a diagonal for the rest. Every weight can therefore be updated, while the size of the aggregates
depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from ledgerwatch.llm.tasks import release_memory
from ledgerwatch.sources.scratch import snapshot

_MAX_PASSES, _MODEL_STEPS = 100, 1000

_TOLERANCE = 1e-4
"""Stop when the predicted loss reduction falls below this fraction of the loss."""

# Per-example overhead when sizing blocks, measured in feature entries.
_ENTRIES_PER_EXAMPLE = 32
_MAX_TASKS = 64

# Multiples of this value sum exactly, so results are deterministic however blocks are partitioned.
_FIXED_POINT_SCALE = 2.0**-24


class Prior(NamedTuple):
    """Per-weight lower bound `lowest` and regularisation penalty `cost * w + ridge * w**2 / 2`."""

    lowest: np.ndarray
    cost: np.ndarray
    ridge: np.ndarray


class _QuadraticModel(NamedTuple):
    """Quadratic approximation of the loss around `weights`.

    The gradient is `slopes`. The Hessian is `diagonal` plus the dense block `matrix` over the
    `coupled` weights.
    """

    weights: np.ndarray
    loss: float
    slopes: np.ndarray
    diagonal: np.ndarray
    matrix: np.ndarray
    coupled: np.ndarray
    is_free: np.ndarray


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    examples: DataFrame,
    prior: Prior,
    initial_weights: np.ndarray,
    *,
    coupled_count: int = 256,
    block_entries: int = 1 << 17,
) -> np.ndarray:
    """Return the weights that minimise the regularised logistic loss.

    Weights affected by neither the examples nor the prior keep their initial values.

    Args:
        examples: Rows with a boolean `label`, feature indices `numbers` and feature `values`,
            all non-null.
        coupled_count: Number of weights with an exact Hessian. Lower values need more passes.
        block_entries: Approximate number of feature values a task processes at a time.
    """
    total_entries = (
        examples.agg(F.sum(F.size("numbers") + _ENTRIES_PER_EXAMPLE)).first()[0] or 0
    )
    counts_df = examples.groupBy("label", "numbers", "values").count()
    block_id = pmod(
        xxhash64("numbers", "values"), lit(1 + total_entries // block_entries)
    )
    members = sort_array(collect_list(struct(*counts_df.columns))).alias("members")
    blocks = snapshot(counts_df.groupBy(block_id).agg(members).select("members"))
    return _minimise(
        partial(_aggregate_loss_terms, blocks.coalesce(_MAX_TASKS)),
        prior,
        initial_weights,
        coupled_count,
    )


def _minimise(
    aggregate_terms: Callable,
    prior: Prior,
    initial_weights: np.ndarray,
    coupled_count: int,
) -> np.ndarray:
    def build_quadratic_model(
        weights: np.ndarray, prev_gradient: np.ndarray
    ) -> _QuadraticModel:
        is_free = (weights > prior.lowest) | (prev_gradient < 0)
        priority = np.where(np.isinf(prior.lowest), np.inf, np.abs(prev_gradient))
        order = np.argsort(-priority, kind="stable")
        coupled = order[is_free[order]][:coupled_count]
        split_indices = 1 + len(weights) * np.arange(3)
        (loss,), gradient, diagonal, hessian = np.split(
            aggregate_terms(weights, is_free, coupled), split_indices
        )
        loss += weights @ (prior.cost + prior.ridge * weights / 2)
        gradient += prior.cost + prior.ridge * weights
        hessian = hessian.reshape(len(coupled), len(coupled))
        return _QuadraticModel(
            weights, loss, gradient, diagonal + prior.ridge, hessian, coupled, is_free
        )

    best = build_quadratic_model(initial_weights, np.full(len(initial_weights), -1.0))
    damping = 1 + np.abs(best.slopes).max()
    for _ in range(_MAX_PASSES):
        weights, predicted_reduction = _solve_projected_step(
            best, prior.lowest, damping
        )
        if (
            predicted_reduction <= _TOLERANCE * max(best.loss, 1)
            and best.is_free[best.slopes < 0].all()
        ):
            break
        candidate = build_quadratic_model(weights, best.slopes)
        if candidate.loss <= best.loss:
            best, damping = candidate, max(damping / 4, 1e-3)
        else:
            damping *= 8
    return best.weights


def _solve_projected_step(
    model: _QuadraticModel, lower_bounds: np.ndarray, damping: float
) -> tuple[np.ndarray, float]:
    """Minimise the quadratic model within the bounds by accelerated projected gradient descent.

    Returns the new weights and the predicted loss reduction.
    """

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        product = (model.diagonal + damping) * vector
        product[model.coupled] += model.matrix @ vector[model.coupled]
        return product

    curvature_bounds = model.diagonal + damping
    curvature_bounds[model.coupled] += np.abs(model.matrix).sum(axis=1)
    step_sizes = model.is_free / curvature_bounds
    min_delta = lower_bounds - model.weights
    delta = lookahead = np.zeros(len(lower_bounds))
    for step in range(_MODEL_STEPS):
        prev_delta = delta
        delta = np.maximum(
            lookahead - step_sizes * (model.slopes + apply_hessian(lookahead)),
            min_delta,
        )
        lookahead = delta + step / (step + 3) * (delta - prev_delta)
    return model.weights + delta, -delta @ (model.slopes + apply_hessian(delta) / 2)


def _aggregate_loss_terms(
    blocks: DataFrame, weights: np.ndarray, is_free: np.ndarray, coupled: np.ndarray
) -> np.ndarray:
    size = 1 + 2 * len(weights) + len(coupled) ** 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for members in (members for batch in batches for members in batch["members"]):
            sums += np.rint(
                _compute_block_loss_terms(members.values, weights, is_free, coupled)
                / _FIXED_POINT_SCALE
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})
        release_memory()

    partition_sums = blocks.mapInArrow(sum_partition, "sums binary").collect()
    return _FIXED_POINT_SCALE * sum(
        (np.frombuffer(row.sums) for row in partition_sums), np.zeros(size)
    )


def _compute_block_loss_terms(
    examples: pa.StructArray,
    weights: np.ndarray,
    is_free: np.ndarray,
    coupled: np.ndarray,
) -> np.ndarray:
    """Return a block's loss, gradient, diagonal Hessian bound and dense Hessian as one flat array."""
    labels, feature_indices, values, counts = examples.flatten()
    labels = labels.to_numpy(zero_copy_only=False)
    counts = counts.to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(feature_indices).to_numpy()
    )
    columns = feature_indices.flatten().to_numpy()
    values = values.flatten().to_numpy()

    log_odds = np.bincount(rows, weights[columns] * values, len(labels))
    probs = sigmoid(log_odds)
    loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
    gradient = np.bincount(
        columns, (counts * (probs - labels))[rows] * values, len(weights)
    )

    variances = counts * probs * (1 - probs)
    dense_indices = np.full(len(weights), -1)
    dense_indices[coupled] = np.arange(len(coupled))
    is_coupled = dense_indices[columns] >= 0
    dense = np.zeros((len(labels), len(coupled)))
    dense[rows[is_coupled], dense_indices[columns[is_coupled]]] = values[is_coupled]
    # Bound each free-feature cross term omitted from the dense block by adding its magnitude to
    # both diagonal entries.
    magnitudes = np.abs(values) * is_free[columns]
    omitted_sums = np.bincount(rows, magnitudes)[rows]
    omitted_sums -= is_coupled * np.bincount(rows, magnitudes * is_coupled)[rows]
    diagonal = np.bincount(
        columns, variances[rows] * magnitudes * omitted_sums, len(weights)
    )
    return np.concatenate(
        [[loss], gradient, diagonal, ((dense.T * variances) @ dense).ravel()]
    )
