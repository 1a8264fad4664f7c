import numpy as np
import pytest

from termloom.llm.cholesky_qr import orthogonalise, solve_triangular, compute_r_factor
from termloom.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table

RNG = np.random.default_rng(0)
INVALID_VECTORS = [None, [1.0, None], [float("nan"), 0.0], [0.0, float("-inf")]]


def vectors(spark, records):
    return table(spark, "vec_id long, vector array<double>", enumerate(records))


def make_matrix_with_singular_values(
    singular_values: np.ndarray, n_rows: int = 400
) -> np.ndarray:
    """Return a mean-centred random matrix with the given singular values."""
    noise = RNG.normal(size=(n_rows, len(singular_values)))
    left, right = (
        np.linalg.qr(matrix)[0]
        for matrix in (noise - noise.mean(axis=0), noise[: len(singular_values)])
    )
    return left * singular_values @ right


def factorise_and_count_passes(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    passes = []

    def compute_gram_matrix(factors):
        passes.append(orthogonalise(matrix, factors))
        return passes[-1].T @ passes[-1]

    return compute_r_factor(compute_gram_matrix, len(matrix)), len(passes)


def test_solve_triangular_recovers_solution():
    factor = np.triu(RNG.normal(size=(13, 13))) + 5 * np.eye(13)
    expected = RNG.normal(size=(9, 13))
    np.testing.assert_allclose(solve_triangular(expected @ factor, factor), expected)


@pytest.mark.parametrize("decades, most_passes", [(1, 2), (7, 3), (12, 4)])
def test_preserves_small_singular_values_lost_by_single_gram_pass(decades, most_passes):
    singular_values = np.logspace(0, -decades, 12)
    factor, n_passes = factorise_and_count_passes(
        make_matrix_with_singular_values(singular_values)
    )
    assert np.array_equal(factor, np.triu(factor))
    np.testing.assert_allclose(
        np.linalg.svdvals(factor), singular_values, rtol=1e-9, atol=1e-15
    )
    assert n_passes <= most_passes


def test_whitens_ill_conditioned_vectors_with_large_mean(spark):
    singular_values = np.logspace(6, -2, 8)
    input_df = vectors(
        spark, (make_matrix_with_singular_values(singular_values) + 1e6).tolist()
    ).repartition(5)
    whitening = fit_whitening(input_df)
    np.testing.assert_allclose(whitening.variances, singular_values**2 / 400, rtol=1e-6)
    whitened = np.array(
        [vector for (vector,) in rows(whiten(input_df, whitening).select("whitened"))]
    )
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max()
    assert error < 1e-6
    assert identity_error(input_df, whitening) == pytest.approx(error, abs=1e-12)
    assert identity_error(input_df.limit(20), whitening) > 0.1


@pytest.mark.parametrize(
    "points, rank",
    [
        (RNG.integers(-9, 9, (5, 40)), 4),
        (RNG.integers(-9, 9, (300, 3)) @ RNG.integers(-9, 9, (3, 10)), 3),
        (np.column_stack([np.arange(7), np.full(7, 3)]), 1),
        (np.ones((6, 3), int), 0),
        (np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)]), 4),
    ],
    ids=[
        "fewer rows than dimensions",
        "dependent dimensions",
        "a constant dimension",
        "copies",
        "equal variances",
    ],
)
def test_drops_zero_variance_components(spark, points, rank):
    input_df = vectors(spark, (points + 10.0**6).tolist())
    whitening = fit_whitening(input_df, 32)
    assert len(whitening.variances) == rank
    assert whitening.explained.sum() == pytest.approx(min(rank, 1))
    assert identity_error(input_df, whitening) < 1e-9


def test_handles_edge_case_rows(spark):
    input_df = add_conflicting_columns(
        vectors(
            spark, [[2.0, 1.0], [2.0, 1.0], [-2.0, 1.0], [-2.0, 1.0], *INVALID_VECTORS]
        ),
        "whitened",
    )
    whitening = fit_whitening(input_df)
    whitened = whiten(input_df, whitening)
    assert whitening.n_rows == 4
    assert [
        vector and round(vector[0], 9)
        for (vector,) in rows(whitened.select("whitened"))
    ] == [1, 1, -1, -1, *[None] * 4]
    assert "Exchange" not in get_physical_plan(whitened)
    assert_conflicting_columns_preserved(whitened)
    assert fit_whitening(vectors(spark, [[], [0.0, 4.0]])).variances == pytest.approx(
        [4]
    )


@pytest.mark.parametrize("records", [[], INVALID_VECTORS, [[]]])
def test_empty_or_invalid_input_yields_no_components(spark, records):
    input_df = vectors(spark, records)
    whitening = fit_whitening(input_df)
    assert not any(
        vector for (vector,) in rows(whiten(input_df, whitening).select("whitened"))
    )
    assert identity_error(input_df, whitening) == 0


def test_distances_are_exact_beyond_double_precision_and_null_on_long_overflow(spark):
    def compute_distances(points: list[list[int]]) -> list[int | None]:
        input_df = vectors(spark, [list(map(float, point)) for point in points])
        return [
            distance
            for (distance,) in rows(input_df.select(scaled_squared_distance(input_df)))
        ]

    points = [[2**62, 10**9 + 1, -3], [2**62, 0, 5], [2**62, 7, 0]]
    expected = [
        sum(
            (3 * value - sum(column)) ** 2 for value, column in zip(point, zip(*points))
        )
        for point in points
    ]
    assert compute_distances([*points[:2], points[2][:2]]) == expected
    assert compute_distances([[0], [0], [2 * 10**9]]) == [4 * 10**18, 4 * 10**18, None]
    assert compute_distances([[0], [10**30]]) == [None, None]
