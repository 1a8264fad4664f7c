"""Truncated SVD of a sparse matrix using block Krylov iteration (Musco and Musco, 2015)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, xxhash64

from termloom.models.algebra import SparseMatrix, gram, multiplied
from termloom.workspace import IterationTables, materialize

_OVERSAMPLING_COLUMNS = 6
# Directions whose squared norm is below this fraction of the block's total are treated as rounding noise.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Decomposition:
    """Singular ``values`` in descending order, and the left singular ``vectors`` as a tall-and-skinny matrix."""

    values: np.ndarray
    vectors: DataFrame


def truncated_svd(
    matrix: SparseMatrix, k: int, tolerance: float, seed: int = 0
) -> Decomposition:
    """Compute the top ``k`` singular values and left singular vectors of ``A``, or fewer if its rank is lower.

    Starting from a random block, each iteration multiplies the latest block of an orthonormal basis by
    ``A A'``, orthogonalizes the product against the basis and appends it. Stops when every vector ``u``
    with singular value ``s`` satisfies ``|A A' u - s^2 u| <= tolerance * s^2``.
    """
    basis, width = _random_initial_block(matrix, k + _OVERSAMPLING_COLUMNS, seed)
    if width == 0:
        return Decomposition(np.zeros(0), basis.limit(0))
    projected, tables = np.zeros((0, 0)), IterationTables()
    while True:
        offset = len(projected)
        basis_size = offset + width
        latest_block = basis.withColumn("vector", F.slice("vector", offset + 1, width))
        image = matrix.times(matrix.transposed_times(latest_block, width), width).toDF(
            matrix.row, "image"
        )
        concatenated = basis.join(image, matrix.row).withColumn(
            "vector", concat("vector", "image")
        )
        augmented = tables.materialize(concatenated.drop("image"))
        tables.advance()

        gram_matrix = gram(augmented, basis_size + width)
        overlap = gram_matrix[:basis_size, basis_size:]
        image_gram = gram_matrix[basis_size:, basis_size:]
        residual_gram = image_gram - overlap.T @ overlap
        projected = np.block([[projected, overlap[:offset]], [overlap.T]])
        eigenvalues, eigenvectors = (
            array[..., ::-1][..., :k] for array in np.linalg.eigh(projected)
        )
        residuals = np.sqrt(
            np.abs(
                np.diag(eigenvectors[offset:].T @ residual_gram @ eigenvectors[offset:])
            )
        )

        whitening = _whitening_matrix(residual_gram, np.trace(image_gram))
        if np.all(residuals <= tolerance * eigenvalues) or whitening.size == 0:
            vectors = multiplied("vector", np.pad(eigenvectors, ((0, width), (0, 0))))
            return Decomposition(
                np.sqrt(np.abs(eigenvalues)),
                materialize(augmented.withColumn("vector", vectors)),
            )
        extension = np.block(
            [
                [np.eye(basis_size), -overlap @ whitening],
                [np.zeros((width, basis_size)), whitening],
            ]
        )
        basis = tables.materialize(
            augmented.withColumn("vector", multiplied("vector", extension))
        )
        width = whitening.shape[1]


def _random_initial_block(
    matrix: SparseMatrix, width: int, seed: int
) -> tuple[DataFrame, int]:
    """Return an orthonormal block of random linear combinations of the matrix's columns, and its width.

    The coefficients are derived from hashes, so the result is reproducible.
    """
    random_vector = F.array(
        *(xxhash64(matrix.column, lit(seed), lit(i)) / 2.0**63 for i in range(width))
    )
    sketch = materialize(
        matrix.times(
            matrix.keys(matrix.column).withColumn("vector", random_vector), width
        )
    )
    gram_matrix = gram(sketch, width)
    whitening = _whitening_matrix(gram_matrix, np.trace(gram_matrix))
    return (
        materialize(sketch.withColumn("vector", multiplied("vector", whitening))),
        whitening.shape[1],
    )


def _whitening_matrix(gram_matrix: np.ndarray, scale: float) -> np.ndarray:
    """Return the transform that orthonormalizes columns with this Gram matrix, dropping linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_significant = eigenvalues > _RANK_TOLERANCE * scale
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
