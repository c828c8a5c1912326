"""Eigendecomposition of a positive semi-definite matrix via its Cholesky factor (Veselic and Hari, 1989).

If A = G G^T and plane rotations make the columns of G orthogonal, then their squared norms are the eigenvalues of A
and their directions its eigenvectors. Working on the factor keeps small eigenvalues accurate alongside large ones.
"""

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60

_EPSILON = np.finfo(float).eps


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalize(pivoted_cholesky(matrix))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[:, order] / norms[order]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T]
    return norms[order] ** 2, vectors * signs


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return a factor G of shape (n, rank) such that G G^T = `matrix`. G is triangular in pivot order.

    Each pivot is the largest residual diagonal entry. An entry within its own rounding error is treated as zero.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    residual = np.diag(matrix).astype(float)
    tolerance = 16 * size * _EPSILON * residual
    is_unpivoted = np.ones(size, bool)
    for rank in range(size):
        candidates = np.flatnonzero(is_unpivoted & (residual > tolerance))
        if not len(candidates):
            return factor[:, :rank]
        pivot = candidates[residual[candidates].argmax()]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual[pivot]
        )
        factor[is_unpivoted, rank] = column[is_unpivoted]
        residual, is_unpivoted[pivot] = residual - factor[:, rank] ** 2, False
    return factor


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns with one-sided Jacobi rotations, vectorized over disjoint column pairs."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(MAX_SWEEPS):
        converged = True
        for left_idx, right_idx in _iter_disjoint_pairs(len(columns)):
            left = columns[left_idx]
            right = columns[right_idx]
            alpha = (left * left).sum(axis=1)
            beta = (right * right).sum(axis=1)
            gamma = (left * right).sum(axis=1)
            needs_rotation = np.abs(gamma) > tolerance * np.sqrt(alpha) * np.sqrt(beta)
            converged &= not needs_rotation.any()
            zeta = (beta - alpha)[needs_rotation, None] / (
                2 * gamma[needs_rotation, None]
            )
            tangent = np.copysign(1, zeta) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = 1 / np.hypot(1, tangent)
            columns[left_idx[needs_rotation]] = cosine * (
                left[needs_rotation] - tangent * right[needs_rotation]
            )
            columns[right_idx[needs_rotation]] = cosine * (
                right[needs_rotation] + tangent * left[needs_rotation]
            )
        if converged:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _iter_disjoint_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in batches of disjoint pairs that have the same sum modulo `count`."""
    indices = np.arange(count)
    for index_sum in range(count):
        partners = (index_sum - indices) % count
        yield indices[indices < partners], partners[indices < partners]
