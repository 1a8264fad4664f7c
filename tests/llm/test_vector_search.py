import numpy as np
import pytest

from termloom.llm.ball_tree import NO_SCORE, BallTree, TopKMatches
from termloom.llm.vector_search import VectorIndex, top_k_search
from termloom.llm.vectors import is_finite, quantise
from tests.llm.support import add_conflicting_columns
from tests.support import rows, sorted_rows, table

RNG = np.random.default_rng(0)


def vectors(spark, records):
    return table(spark, "vec_id long, vector array<long>", records)


def run_tree_search(
    points: np.ndarray, queries: np.ndarray, floor: int = NO_SCORE
) -> tuple[int, TopKMatches]:
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(len(points)), points, leaf_size=16).to_bytes()
    )
    top_k = TopKMatches(np.full(len(queries), floor), np.zeros(len(queries), int), 5)
    return tree.search(queries, top_k), top_k


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    """Return the top-k neighbours of every 20th point, computed by brute force."""
    return [
        (query, rank, neighbour, points[query] @ points[neighbour])
        for query in range(0, len(points), 20)
        for rank, neighbour in enumerate(
            [
                candidate
                for candidate in np.argsort(-points @ points[query], kind="stable")
                if candidate != query
            ][:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    "points, most_scored",
    [
        (RNG.integers(-2, 3, (2000, 4)), 1),
        (
            RNG.integers(-500, 500, (20, 8))[RNG.integers(0, 20, 2000)]
            + RNG.integers(-9, 9, (2000, 8)),
            0.3,
        ),
        (np.full((2000, 3), 7), 0.05),
        (2**29 + RNG.integers(0, 3, (500, 6)), 1),
    ],
    ids=["ties", "clusters", "copies", "beyond doubles"],
)
def test_tree_search_is_exact_and_prunes_candidates(points, most_scored):
    n_scored, top_k = run_tree_search(points, points[::10])
    scores = points[::10] @ points.T
    assert np.array_equal(top_k.ids, np.argsort(-scores, axis=1, kind="stable")[:, :5])
    assert np.array_equal(top_k.scores, np.take_along_axis(scores, top_k.ids, axis=1))
    assert n_scored <= most_scored * scores.size


def test_shared_kth_score_prunes_all_but_first_leaf():
    points = RNG.integers(-9, 9, (1024, 16))
    n_scored, top_k = run_tree_search(points, points[:10], floor=10**4)
    assert n_scored == 10 * 16
    assert not len(top_k.found()[0])


def test_multi_round_sharded_search_matches_brute_force(spark, as_if_large):
    points = RNG.integers(-4, 5, (300, 5))
    points[::3] = points[0]
    candidates = add_conflicting_columns(
        vectors(spark, enumerate(points.tolist())), "score", "shard"
    )
    matches = top_k_search(
        candidates.filter("vec_id % 20 = 0"),
        candidates,
        7,
        exclude_self=True,
        shard_values=130,
    )
    assert sorted_rows(matches) == brute_force_neighbours(points, 7)


def test_prunes_shards_when_regions_span_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr("termloom.models.regions._SAMPLE_VALUES", 16 * 64 * 4)
    angles = np.arange(1600) // 100 * np.pi / 8
    points = RNG.normal(
        1000 * np.column_stack([np.cos(angles), np.sin(angles)] * 2), 4
    ).astype(int)
    candidates = vectors(spark, enumerate(points.tolist()))
    original_visits = VectorIndex.visits
    visit_counts = []

    def spy_visits(*args):
        visit_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(VectorIndex, "visits", spy_visits)
    index = VectorIndex(candidates, shard_values=140)
    matches = index.search(candidates.filter("vec_id % 20 = 0"), 5, exclude_self=True)
    assert sorted_rows(matches) == brute_force_neighbours(points, 5)
    assert index.n_shards == 48
    assert sum(visit_counts) < 0.5 * 80 * index.n_shards


def test_handles_edge_case_vectors(spark):
    valid_records = [(1, [2, 1]), (1, [2, 1]), (1, [0, 9]), (2, [3]), (3, [])]
    candidates = vectors(
        spark,
        [*valid_records, (None, [1, 1]), (4, None), (5, [1, None]), (6, [2**31, 0])],
    )
    matches = top_k_search(vectors(spark, [(1, [1, 1, 5]), (9, None)]), candidates, 10)
    assert sorted_rows(matches) == [
        (1, 1, 6, 2**31),
        (1, 2, 1, 3),
        (1, 3, 2, 3),
        (1, 4, 3, 0),
    ]
    assert rows(top_k_search(candidates, candidates.limit(0), 3)) == []


def test_supports_any_magnitude_and_raises_only_when_returned_score_overflows(spark):
    embeddings = [
        [1.0, 0, 0],
        [4e7, 0, 0],
        [0.5, 0, 0],
        [2.0, 1e30, 0],
        [-1e30, 0, 0],
        [2.0**50, 0, 1 / 64],
    ]
    input_df = table(
        spark, "vec_id long, embedding array<float>", enumerate(embeddings)
    )
    input_df = input_df.select("vec_id", quantise("embedding", 64).alias("vector"))
    index = VectorIndex(input_df)
    query = vectors(spark, [(0, [64, 0, 1])])
    expected = [
        (0, 1, 5, 2**62 + 1),
        (0, 2, 1, 163_840_000_000),
        (0, 3, 3, 8192),
        (0, 4, 2, 2048),
    ]
    assert sorted_rows(index.search(query, 4, exclude_self=True)) == expected
    with pytest.raises(Exception, match="The score of 0 and 4 doesn't fit"):
        index.search(query, 5, exclude_self=True).collect()


def test_quantisation_floors_values_and_rejects_only_null_or_non_finite(spark):
    embeddings = [
        [0.51, -0.001],
        [],
        [2.0**100],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantised_df = table(spark, "embedding array<float>", zip(embeddings)).select(
        quantise("embedding", 64).alias("steps")
    )
    assert rows(quantised_df.filter(is_finite("steps"))) == [
        ([32, -1],),
        ([],),
        ([2**106],),
    ]
