"""A ball tree over integer vectors for branch-and-bound maximum inner product search.

The score of any vector in a ball is at most ``query . centre + |query| * radius``. Queries are searched in
batches, so that bounds and leaf scores are computed as matrix products.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

from termloom.llm.tasks import flag_run_starts
from termloom.llm.vectors import MAX_EXACT_DOUBLE
from termloom.models.regions import find_split_axis

NO_SCORE = np.iinfo(np.int64).min
# Scores that overflow int64 are clamped to plus or minus this value, so they rank correctly against in-range scores.
OUT_OF_RANGE = np.iinfo(np.int64).max

# Bounds are computed in floating point, so they are widened by a tolerance well above the rounding error.
_BOUND_TOLERANCE = 1e-9


def upper_bounds(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product, with one row per point and one column per ball."""
    padded_radii = radii + _BOUND_TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
    bounds = points @ centres.T + np.outer(np.linalg.norm(points, axis=1), padded_radii)
    return np.where(
        np.isfinite(bounds), np.floor(np.maximum(bounds, NO_SCORE / 2)), np.inf
    )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products of integer rows, falling back to Python ints where doubles could lose precision."""
    left_points = left.astype(np.float64)
    right_points = right.astype(np.float64)
    norm_products = (
        np.linalg.norm(left_points, axis=1) * np.linalg.norm(right_points, axis=1).max()
    )
    needs_bigint = ~(norm_products < MAX_EXACT_DOUBLE)
    to_python_ints = np.frompyfunc(int, 1, 1)
    left_points[needs_bigint] = 0
    scores = (left_points @ right_points.T).astype(np.int64)
    if needs_bigint.any():
        scores[needs_bigint] = np.clip(
            to_python_ints(left[needs_bigint]) @ to_python_ints(right).T,
            -OUT_OF_RANGE,
            OUT_OF_RANGE,
        )
    return scores


class TopKMatches:
    """The running top ``k`` scores and ids for each query, best first. Ties go to the smaller id.

    All slots are initialized to the query's floor: an already known kth-best match that serves as a lower bound.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(floor[:, None], k, axis=1) for floor in (floor_scores, floor_ids)
        )
        self._floor = floor_scores[:, None], floor_ids[:, None]

    def would_enter(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``scores`` (one row per query, one column per id) that beat their query's kth best."""
        kth_scores = self.scores[queries, -1:]
        kth_ids = self.ids[queries, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def enter(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge matches, given as three parallel arrays, into the top-k lists."""
        updated_queries = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.append(np.repeat(updated_queries, k), queries)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort((ids, ~scores, queries))
        top_indices = order[
            np.flatnonzero(flag_run_starts(queries[order]))[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, scores and ids of the matches that beat their floor."""
        is_new = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        return np.nonzero(is_new)[0], self.scores[is_new], self.ids[is_new]


@dataclass(frozen=True)
class BallTree:
    """The ball tree for one shard. Node ``i`` has children ``2i+1, 2i+2``, and all leaves are at the same depth.

    ``leaf_starts`` holds each leaf's offset into ``ids`` and ``vectors``. Each node stores the bounding ball of its
    vectors and their minimum id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    leaf_starts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> "BallTree":
        """Build the tree by repeatedly splitting each node at the median of the axis between two distant vectors."""
        points, level, balls = vectors.astype(np.float64), [np.argsort(ids)], []
        while True:
            for rows in level:
                centre = points[rows].mean(axis=0)
                balls.append(
                    (
                        centre,
                        np.linalg.norm(points[rows] - centre, axis=1).max(),
                        ids[rows].min(),
                    )
                )
            if len(level[0]) <= max(leaf_size, 2):
                break
            sorted_rows = (
                rows[
                    np.argsort(
                        points[rows] @ find_split_axis(points[rows]), kind="stable"
                    )
                ]
                for rows in level
            )
            level = [half for rows in sorted_rows for half in np.array_split(rows, 2)]
        order = np.concatenate(level)
        max_abs = np.abs(points).max()
        storage_dtype = (
            np.min_scalar_type(-int(max_abs) - 1)
            if max_abs < MAX_EXACT_DOUBLE
            else vectors.dtype
        )
        starts = np.cumsum([0, *map(len, level)])
        return cls(
            ids[order],
            vectors[order].astype(storage_dtype),
            starts,
            *map(np.array, zip(*balls)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(
        self,
        vectors: np.ndarray,
        top_k: TopKMatches,
        exclude_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` with every vector that beats a query's kth score, skipping its id in ``exclude_ids``.

        Each query first descends greedily to its most promising leaf to get a good kth score early. Nodes are then
        visited in descending order of upper bound, pruning the queries whose kth score a node cannot beat.
        Returns the number of pairs scored.
        """
        points = vectors.astype(np.float64)
        all_queries = np.arange(len(vectors))
        n_inner = len(self.radii) // 2

        def compute_bounds(nodes: list[int], queries: np.ndarray) -> np.ndarray:
            return upper_bounds(
                points[queries], self.centres[nodes], self.radii[nodes]
            ).T

        def score_leaf(node: int, queries: np.ndarray) -> int:
            rows = slice(*self.leaf_starts[node - n_inner : node - n_inner + 2])
            scores = exact_inner_products(vectors[queries], self.vectors[rows])
            ids = self.ids[rows]
            beats_kth = top_k.would_enter(queries, scores, ids)
            hit_rows, hit_cols = np.nonzero(
                beats_kth
                if exclude_ids is None
                else beats_kth & (ids != exclude_ids[queries, None])
            )
            top_k.enter(queries[hit_rows], scores[hit_rows, hit_cols], ids[hit_cols])
            return scores.size

        n_scored = 0
        first_leaf = np.zeros(len(points), np.intp)
        stack = [(0, all_queries)]
        while stack:
            node, queries = stack.pop()
            if node < n_inner:
                children = [2 * node + 1, 2 * node + 2]
                goes_left = np.greater_equal(*compute_bounds(children, queries))
                stack += [
                    branch
                    for branch in zip(
                        children, (queries[goes_left], queries[~goes_left])
                    )
                    if len(branch[1])
                ]
            else:
                first_leaf[queries] = node
                n_scored += score_leaf(node, queries)

        heap = [(0.0, 0, all_queries, compute_bounds([0], all_queries)[0])]
        while heap:
            _, node, queries, bounds = heapq.heappop(heap)
            queries = queries[
                top_k.would_enter(queries, bounds[:, None], self.least_ids[node])[:, 0]
            ]
            if not len(queries := queries[first_leaf[queries] != node]):
                continue
            if node >= n_inner:
                n_scored += score_leaf(node, queries)
                continue
            children = [2 * node + 1, 2 * node + 2]
            for child, bounds in zip(children, compute_bounds(children, queries)):
                heapq.heappush(heap, (-bounds.max(), child, queries, bounds))
        return n_scored
