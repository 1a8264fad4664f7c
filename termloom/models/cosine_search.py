"""Exact k-nearest-neighbor search by cosine similarity, over unit vectors that fit in a single task."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Similarities are ranked as integer multiples of this step (``grade``), so rounding noise doesn't break ties.
_SCORE_PRECISION = 1e-9
# Slack subtracted from lower bounds. It exceeds one quantization step plus the rounding error of any bound.
_BOUND_TOLERANCE = 1e-6
_NO_MATCH = np.iinfo(np.int64).min

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Shard:
    """An in-memory index of ``word, vector`` rows, sorted by word and grouped into blocks of similar vectors."""

    def __init__(self, pdf: pd.DataFrame, block_size: int):
        self.rows = pdf.sort_values("word")
        self.words, self.vectors = self.rows["word"].to_numpy(), np.stack(
            self.rows["vector"]
        )
        self.blocks = list(_blocks(self.vectors, np.arange(len(pdf)), block_size))
        self._centres, self._radii = map(
            np.array,
            zip(*(_bounding_ball(self.vectors[block]) for block in self.blocks)),
        )

    def with_floors(self, k: int) -> pd.DataFrame:
        """Return the rows with ``floor``, a lower bound on each word's ``k``-th highest similarity.

        The bound is the ``k``-th highest similarity within the word's block, or ``-inf`` if the block is too small.
        """
        lower_bounds = np.full(len(self.words), -np.inf)
        for block in self.blocks:
            if len(block) > k:
                cosines = self.vectors[block] @ self.vectors[block].T
                np.fill_diagonal(cosines, -np.inf)
                lower_bounds[block] = np.partition(cosines, -k, axis=1)[:, -k]
        return self.rows.assign(floor=lower_bounds)

    def offers_to(self, queries: "Shard", k: int) -> pd.DataFrame:
        """Return each query's ``k`` nearest neighbors in this shard as ``word, neighbour, similarity, grade``.

        Neighbors below the query's lower bound (``floor``) are omitted.
        """
        lower_bounds = queries.rows["floor"].to_numpy() - _BOUND_TOLERANCE
        self_indices = pd.Index(self.words).get_indexer(queries.words)
        top_keys = np.empty((len(lower_bounds), k), dtype=np.int64)
        for block in queries.blocks:
            top_keys[block] = self._best_keys(
                queries.vectors[block], lower_bounds[block], self_indices[block], k
            )
        scores, reverse_idx = np.divmod(top_keys, len(self.words))
        is_match = (top_keys != _NO_MATCH) & (
            scores * _SCORE_PRECISION >= lower_bounds[:, None]
        )
        query_idx = is_match.nonzero()[0]
        match_idx = len(self.words) - 1 - reverse_idx[is_match]
        cosines = sum(
            x[query_idx] * y[match_idx]
            for x, y in zip(queries.vectors.T, self.vectors.T)
        )
        pairs = pd.DataFrame(
            {"word": queries.words[query_idx], "neighbour": self.words[match_idx]}
        )
        return pairs.assign(similarity=np.minimum(cosines, 1.0), grade=scores[is_match])

    def _best_keys(
        self,
        vectors: np.ndarray,
        lower_bounds: np.ndarray,
        self_indices: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return each vector's top ``k`` matches as integer sort keys; higher scores, then earlier words, rank higher.

        The nearest blocks are searched first to tighten the lower bounds. A block is pruned for a vector only if
        the block's entire bounding ball falls below that vector's lower bound.
        """
        min_angles = np.maximum(
            _cosines_to_angles(vectors @ self._centres.T) - self._radii, 0
        )
        upper_bounds = np.cos(min_angles)
        n_words = len(self.words)
        top_keys = np.full((len(vectors), k), _NO_MATCH)
        lower_bounds = lower_bounds.copy()
        for block_idx in np.argsort(-self._centres @ vectors.sum(axis=0)):
            block = self.blocks[block_idx]
            active = np.flatnonzero(upper_bounds[:, block_idx] >= lower_bounds)
            cosines = vectors[active] @ self.vectors[block].T
            meets_bound = cosines.max(axis=1) >= lower_bounds[active]
            to_update = active[meets_bound]
            keys = np.rint(cosines[meets_bound] / _SCORE_PRECISION).astype(
                np.int64
            ) * n_words + (n_words - 1 - block)
            keys[self_indices[to_update, None] == block] = _NO_MATCH
            top_keys[to_update] = np.partition(
                np.hstack([top_keys[to_update], keys]), -k, axis=1
            )[:, -k:]
            filled = to_update[top_keys[to_update, 0] != _NO_MATCH]
            lower_bounds[filled] = np.maximum(
                lower_bounds[filled],
                top_keys[filled, 0] // n_words * _SCORE_PRECISION - _BOUND_TOLERANCE,
            )
        return top_keys


def find_candidate_balls(
    vectors: np.ndarray,
    lower_bounds: np.ndarray,
    centers: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return a vector-by-ball mask of the balls that may contain a unit vector meeting each similarity lower bound."""
    distances = np.sqrt(
        np.maximum(1 - 2 * vectors @ centers.T + (centers**2).sum(axis=1), 0)
    )
    return (
        1 - np.maximum(distances - radii, 0) ** 2 / 2
        >= lower_bounds[:, None] - _BOUND_TOLERANCE
    )


def _blocks(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the principal axis until each block has at most ``block_size`` vectors."""
    if len(indices) <= block_size:
        yield indices
        return
    centered = vectors[indices] - vectors[indices].mean(axis=0)
    principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
    for half in np.array_split(indices[np.argsort(centered @ principal_axis)], 2):
        yield from _blocks(vectors, half, block_size)


def _bounding_ball(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the mean direction of the unit vectors and the maximum angle between it and any of them."""
    vector_sum = vectors.sum(axis=0)
    norm = np.linalg.norm(vector_sum)
    center = vector_sum / norm if norm > _BOUND_TOLERANCE else vectors[0]
    return center, _cosines_to_angles(vectors @ center).max()


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
