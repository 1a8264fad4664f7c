"""PCA whitening for embeddings: center the vectors and project them onto principal components scaled to unit variance.

The components come from the SVD of R, where QR is the factorization of the centered data. R is computed with shifted
CholeskyQR, which scans the data once per pass. Each task computes a partial Gram matrix and Spark sums these
element-wise, so the input rows are never shuffled and only a single width x width matrix is collected at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    every,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from termloom.llm.cholesky_qr import EPSILON, orthogonalise, compute_r_factor
from termloom.llm.vectors import is_finite, vectors_to_matrix

# Singular values up to this factor * width * EPSILON, relative to the largest one, are treated as zero.
_NOISE_FLOOR_FACTOR = 16


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``n_rows`` vectors.

    ``components`` holds one unit vector per row, and ``variances`` holds their variances in descending order.

    The mean is ``origin + offset``. The origin is one of the input vectors, so subtracting it first preserves
    precision even when the data lies far from zero.
    """

    n_rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten a matrix with one vector per row."""
        return (
            (vectors - self.origin - self.offset)
            @ self.components.T
            / np.sqrt(self.variances)
        )


class _Moments(NamedTuple):
    n_rows: float
    sums: np.ndarray
    gram: np.ndarray


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "vector"
) -> Whitening:
    """Fit the top ``n_components`` principal components of ``column``, using the population covariance (divisor n).

    Vectors that are null or contain a null or non-finite element are ignored. Rows are not deduplicated, and
    shorter vectors are zero-padded. Zero-variance directions can't be whitened and are dropped, so the result may
    have fewer components than requested, and has none if the input is empty or all vectors are identical. Each
    component's largest-magnitude element is positive; components with equal variance form an arbitrary orthonormal
    basis of their subspace.

    ``df`` is scanned four to six times, so persist it first if it is expensive to compute.
    """
    vectors = _select_finite_vectors(df, column)
    n_rows, width, min_vector = vectors.agg(
        count("*"), F.max(size("vector")), F.min("vector")
    ).first()
    if not width:
        return Whitening(
            n_rows, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    origin = np.pad(min_vector, (0, width - len(min_vector)))
    offset = (
        _compute_moments(vectors, width, lambda block: block - origin).sums / n_rows
    )

    def compute_gram(factors: Sequence[np.ndarray]) -> np.ndarray:
        return _compute_moments(
            vectors,
            width,
            lambda block: orthogonalise(block - origin - offset, factors),
        ).gram

    _, singular_values, axes = np.linalg.svd(compute_r_factor(compute_gram, n_rows))
    selected = np.flatnonzero(
        singular_values > _NOISE_FLOOR_FACTOR * width * EPSILON * singular_values[0]
    )[:n_components]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    variances = singular_values**2 / n_rows
    return Whitening(
        n_rows,
        origin,
        offset,
        (axes * signs)[selected],
        variances[selected],
        variances.sum(),
    )


def whiten(df: DataFrame, whitening: Whitening, column: str = "vector") -> DataFrame:
    """Add or replace the array column ``whitened``, which has one value per component.

    The result is null for vectors that ``fit_whitening`` would ignore. Elements beyond the fitted width are ignored.
    Rows are transformed independently, without a shuffle.
    """

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        values = whitening.apply(vectors_to_matrix(vectors, len(whitening.origin)))
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=vectors.is_null())

    return df.withColumn(
        "whitened",
        whiten_udf(when(is_finite(column), col(column).cast("array<double>"))),
    )


def identity_error(
    df: DataFrame, whitening: Whitening, column: str = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures rounding error on the training data and drift on other data. Returns 0 if there are no rows or
    no components.
    """
    whitened = whiten(_select_finite_vectors(df, column), whitening).select("whitened")
    n_rows, sums, gram = _compute_moments(
        whitened, len(whitening.variances), lambda block: block
    )
    if not n_rows:
        return 0.0
    covariance = (gram - np.outer(sums, sums) / n_rows) / n_rows
    return float(np.abs(covariance - np.eye(len(sums))).max(initial=0.0))


def scaled_squared_distance(df: DataFrame, column: str = "vector") -> Column:
    """Return the exact sum of ``(n * x - S) ** 2`` for each finite, integer-valued vector x.

    Here n is the row count of ``df`` and S is the sum of its vectors, so this is the squared distance from the mean
    times n squared. The result is null if it, or an element of any vector, overflows 64 bits.
    """
    long_vector = F.transform(column, lambda value: value.try_cast("long"))
    entries = df.select(posexplode(long_vector).alias("dimension", "value"))
    value = col("value").cast("decimal(28)")
    sums = entries.groupBy("dimension").agg(
        when(every(value.isNotNull()), F.sum(value))
    )
    sums, n_rows = [total for _, total in sorted(sums.collect())], df.count()
    if None in sums:
        return lit(None).cast("long")
    integer_means = lit(np.array([int(total) // n_rows for total in sums], np.int64))
    remainders = lit(np.array([int(total) % n_rows for total in sums], np.int64))

    def scale_and_square(deviation: Column, remainder: Column) -> Column:
        scaled = try_subtract(try_multiply(deviation, lit(n_rows)), remainder)
        return try_multiply(scaled, scaled)

    deviations = zip_with(
        long_vector,
        integer_means,
        lambda x, mean: try_subtract(coalesce(x, lit(0)), mean),
    )
    return aggregate(
        zip_with(deviations, remainders, scale_and_square), lit(0).cast("long"), try_add
    )


def _select_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(column)).select(
        col(column).cast("array<double>").alias("vector")
    )


def _compute_moments(
    vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> _Moments:
    """Compute the count, sums and Gram matrix of the transformed vectors in a single pass.

    A constant 1 is appended to each vector so that the Gram matrix also yields the count and sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            block = np.column_stack(
                [transform(vectors_to_matrix(batch[0], width)), np.ones(len(batch))]
            )
            gram += block.T @ block
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})

    partial_sums = vectors.mapInArrow(sum_partition, "cell long, value double")
    cells, values = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow()
    gram = np.zeros((width + 1, width + 1))
    gram.flat[cells.to_numpy()] = values.to_numpy()
    if not np.isfinite(gram).all():
        raise OverflowError(
            "The vectors are too long for their squares to fit a double; scale them down"
        )
    gram += np.triu(gram, 1).T
    return _Moments(gram[-1, -1], gram[-1, :-1], gram[:-1, :-1])
