"""Shifted CholeskyQR (Fukaya et al., 2020): compute the R factor of a tall matrix using only Gram matrices.

Forming a Gram matrix squares the condition number, which loses the small singular values. However, its Cholesky
factor, shifted to guarantee that it exists, still nearly orthogonalises the input, and the Gram matrix of the result
is well conditioned. The product of the factors from two or three such passes is as accurate as R from Householder QR.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np

EPSILON = np.finfo(np.float64).eps

# A Gram matrix with a condition number below this is factorised without a shift, which ends the iteration.
_MAX_CONDITION_NUMBER = 4.0


def compute_r_factor(
    compute_gram: Callable[[Sequence[np.ndarray]], np.ndarray], n_rows: int
) -> np.ndarray:
    """Compute R in ``A = Q R``.

    ``compute_gram(factors)`` makes one pass over the data and returns the Gram matrix of ``orthogonalise(A, factors)``.

    If A is rank deficient, no pass is well conditioned. Each shift then shrinks the component of R in the null
    space, and the iteration stops once that residual is below the rounding error.
    """
    factors, residual = [], 1.0
    while residual > EPSILON:
        gram = compute_gram(tuple(factors))
        if not gram.any():
            return gram
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        is_last_pass = bool(factors) and max_eigval < _MAX_CONDITION_NUMBER * min_eigval
        shift = (
            0.0
            if is_last_pass
            else _relative_shift(n_rows, len(gram))
            + 2 * max(-min_eigval, 0.0) / max_eigval
        )
        factors.append(
            np.linalg.cholesky(
                gram + shift * max_eigval * np.eye(len(gram)), upper=True
            )
        )
        residual *= np.sqrt(shift)
    return reduce(np.matmul, reversed(factors))


def orthogonalise(rows: np.ndarray, factors: Sequence[np.ndarray]) -> np.ndarray:
    """Apply the inverse of each factor to ``rows`` in turn. Their product is too ill conditioned for a single solve."""
    return reduce(solve_triangular, factors, rows)


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``X @ factor == rows`` for an upper triangular factor, using recursive block forward substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _relative_shift(n_rows: int, width: int) -> float:
    """Return an upper bound on the rounding error of forming and factorising a Gram matrix, relative to its norm."""
    return 11 * width * (np.sqrt(n_rows) + width + 1) * EPSILON
