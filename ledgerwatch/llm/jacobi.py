"""Eigendecomposition of a scatter matrix with high relative accuracy, even for small eigenvalues.

The matrix is factored as L Lᵀ. Rotating pairs of L's columns preserves that product, so once
all columns are orthogonal, their squared norms are the eigenvalues and their directions are the
eigenvectors (Veselić and Hari, "A note on a one-sided Jacobi algorithm", 1989).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60

RESIDUAL_TOLERANCE = 1e-12
"""A dimension is linearly dependent if its residual falls below this fraction of its scatter."""


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[:, order] / norms[order]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T]
    return norms[order] ** 2, vectors * signs


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor L of a positive semidefinite matrix, truncated to its rank.

    Each step pivots on the dimension with the largest residual. L's rows keep the input order;
    L is lower triangular when they are permuted into pivot order.
    """
    diagonal = scatter.diagonal()
    factor = np.zeros_like(scatter)
    residual = diagonal.copy()
    for rank in range(len(scatter)):
        is_active = residual > RESIDUAL_TOLERANCE * diagonal
        if not is_active.any():
            return factor[:, :rank]
        pivot = np.where(is_active, residual, 0).argmax()
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_active, rank] = column[is_active] / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        residual[pivot] = 0
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Return a copy of `factor` with its columns made pairwise orthogonal by Jacobi rotations."""
    columns = factor.T.copy()

    def sweep(tolerance: float) -> int:
        return sum(
            _rotate(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        )

    for _ in range(_MAX_SWEEPS):
        if not sweep(tolerance=4 * _EPSILON * np.sqrt(len(factor))):
            # Angles below the tolerance still matter when dimensions differ greatly in scale.
            sweep(tolerance=0)
            return columns.T
    raise ArithmeticError(f"The rotations did not settle in {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all column index pairs, in rounds of disjoint pairs that can be rotated in parallel."""
    columns = np.arange(num_columns)
    for round_index in range(num_columns):
        partners = (round_index - columns) % num_columns
        yield columns[columns < partners], partners[columns < partners]


def _rotate(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise column pairs in place using the smaller angle; return the rotation count."""
    a, b = columns[left], columns[right]
    aa, bb, ab = (np.einsum("ij,ij->i", *pair) for pair in [(a, a), (b, b), (a, b)])
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    diag_diff = (bb - aa)[needs_rotation]
    cross_term = 2 * ab[needs_rotation]
    tangent = cross_term / (
        diag_diff + np.copysign(np.hypot(diag_diff, cross_term), diag_diff)
    )
    cosine = 1 / np.hypot(1, tangent)[:, None]
    sine = cosine * tangent[:, None]
    columns[left[needs_rotation]] = (
        cosine * a[needs_rotation] - sine * b[needs_rotation]
    )
    columns[right[needs_rotation]] = (
        sine * a[needs_rotation] + cosine * b[needs_rotation]
    )
    return int(needs_rotation.sum())
