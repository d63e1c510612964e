"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Executors aggregate the vector sum and then the centred scatter matrix. Only these aggregates,
whose size depends solely on the embedding dimension, are collected to the driver for
eigendecomposition. Executors then project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    posexplode,
    when,
)

from ledgerwatch.llm.jacobi import compute_eigenpairs
from ledgerwatch.llm.tasks import release_memory
from ledgerwatch.sources.scratch import snapshot

_MAX_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Whitening parameters fitted on `count` vectors.

    Attributes:
        components: Unit eigenvectors of the population covariance matrix, as columns.
        variances: The eigenvalue of each component, in descending order.
        total_variance: The trace of the covariance matrix, including discarded components.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column | str = "embedding") -> Column:
    """Check that a vector is non-null and has only finite entries."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Materialise the distinct valid `embedding` values, so duplicates cannot bias a fit."""
    return snapshot(df.select("embedding").filter(is_valid_vector()).distinct())


def fit_whitening(df: DataFrame, max_components: int | None = None) -> WhiteningModel:
    """Fit principal components to all valid `embedding` values.

    Duplicate rows are each counted; see `deduplicate_vectors`. Shorter vectors, including empty
    ones, are zero-padded. Only directions with non-zero variance become components, so empty or
    constant input yields none. Components of equal variance have arbitrary orientation.

    Raises:
        OverflowError: If the squared entries overflow double precision.
    """
    vectors_df = _select_valid_vectors(df)
    count, mean = _compute_count_and_mean(vectors_df)
    scatter = _compute_scatter_matrix(vectors_df, mean)
    if not np.isfinite(scatter).all():
        raise OverflowError("The vectors are too large to be squared")
    eigenvalues, components = compute_eigenpairs(scatter)
    top_k = slice(max_components)
    divisor = max(count, 1)
    return WhiteningModel(
        count,
        mean,
        components[:, top_k],
        eigenvalues[top_k] / divisor,
        float(scatter.trace() / divisor),
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened`: the centred `embedding` projected onto the components, at unit variance.

    All rows are preserved, including duplicates, and an existing `whitened` column is replaced.
    Invalid vectors yield null. Shorter vectors are zero-padded and longer ones are truncated to
    the fitted dimension.
    """
    mean = model.mean
    weights = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for matrix in _iter_matrix_chunks(batch, len(mean)):
                offsets = np.arange(len(matrix) + 1, dtype=np.int32) * weights.shape[1]
                yield pa.ListArray.from_arrays(
                    offsets, ((matrix - mean) @ weights).ravel()
                )
        release_memory()

    vector = F.slice(col("embedding").cast("array<double>"), 1, len(mean))
    projected = arrow_udf(project, "array<double>")(when(is_valid_vector(), vector))
    return df.withColumn("whitened", when(is_valid_vector(), projected))


def identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The error is measured on the projected rows, and is 0 for a model without components.
    """
    whitened_df = whiten(df.select("embedding"), model).selectExpr(
        "whitened AS embedding"
    )
    vectors_df = _select_valid_vectors(snapshot(whitened_df))
    count, mean = _compute_count_and_mean(vectors_df)
    covariance = _compute_scatter_matrix(vectors_df, mean) / count if count else 0
    return float(np.abs(covariance - np.eye(len(model.variances))).max(initial=0))


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_vector()).select(
        col("embedding").cast("array<double>").alias("vector")
    )


def _compute_count_and_mean(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Compute the vector count and mean in one pass, counting via a 1 prepended to each vector."""
    entries_df = vectors_df.select(posexplode(array_prepend("vector", 1.0)))
    sums = [
        total for _, total in sorted(entries_df.groupBy("pos").sum("col").collect())
    ]
    return (int(sums[0]), np.array(sums[1:]) / sums[0]) if sums else (0, np.zeros(0))


def _compute_scatter_matrix(vectors_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute the sum of the outer products of the centred vectors."""
    dim = len(mean)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for matrix in _iter_matrix_chunks(batch["vector"], dim):
                centred = np.column_stack([matrix - mean, np.ones(len(matrix))])
                sums += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            [flat_indices, sums.ravel()[flat_indices]], ["cell", "value"]
        )
        release_memory()

    partial_sums_df = vectors_df.mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros((dim + 1, dim + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    sums += np.triu(sums, 1).T
    # The last column holds the residual from rounding error in the mean. Without this correction
    # a constant dimension would appear to have non-zero variance.
    raw_scatter = sums[:-1, :-1]
    residual = sums[:-1, -1]
    count = max(sums[-1, -1], 1)
    scatter = raw_scatter - np.outer(residual, residual) / count
    has_variance = ~(scatter.diagonal() <= 1e-9 * raw_scatter.diagonal()) | np.isinf(
        raw_scatter.diagonal()
    )
    return np.where(np.outer(has_variance, has_variance), scatter, 0)


def _iter_matrix_chunks(vectors: pa.Array, dim: int) -> Iterator[np.ndarray]:
    """Yield vectors of length at most `dim` as bounded-size matrices, zero-filling short or null rows."""
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(1, dim))
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors.slice(start, chunk_size)
        lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
        matrix = np.zeros((len(chunk), dim))
        matrix[np.arange(dim) < lengths[:, None]] = chunk.flatten().to_numpy()
        yield matrix
