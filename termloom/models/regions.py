"""Partition a vector space into balanced regions, so that a search can prune entire regions."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Number of vectors sampled per region for fitting, and the cap on the total number of elements in the sample.
SAMPLE_PER_REGION = 64
_SAMPLE_VALUES = 4 * 1024 * 1024

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Regions:
    """A complete binary space-partitioning tree, with split thresholds along ``axes`` and the ``centres`` of its leaves.

    Each vector has a random tiebreaker, so even duplicate vectors are distributed evenly.
    """

    axes: np.ndarray
    cuts: np.ndarray
    cut_draws: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, tiebreakers: np.ndarray, n_regions: int
    ) -> "Regions":
        """Repeatedly bisect a non-empty sample into ``n_regions`` regions, or fewer if there are too few points."""
        leaves, axes, thresholds, split_tiebreakers = (
            [np.arange(len(points))],
            [],
            [],
            [],
        )
        while 2 * len(leaves) <= min(n_regions, len(points)):
            children = []
            for leaf in leaves:
                axes.append(find_split_axis(points[leaf]))
                lower, upper = np.array_split(
                    leaf[
                        np.lexsort(
                            (
                                tiebreakers[leaf],
                                _project_onto_axes(points[leaf], axes[-1]),
                            )
                        )
                    ],
                    2,
                )
                thresholds.append(_project_onto_axes(points[lower[-1:]], axes[-1])[0])
                split_tiebreakers.append(tiebreakers[lower[-1]])
                children += [lower, upper]
            leaves = children
        return cls(
            *map(
                np.array,
                (
                    axes,
                    thresholds,
                    split_tiebreakers,
                    [points[leaf].mean(axis=0) for leaf in leaves],
                ),
            )
        )

    def locate(
        self, points: np.ndarray, tiebreakers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's region and its distance from that region's center."""
        nodes = np.zeros(len(points), np.int32)
        for _ in range(len(self.cuts).bit_length()):
            projections = _project_onto_axes(points, self.axes[nodes])
            thresholds = self.cuts[nodes]
            nodes = (
                2 * nodes
                + 1
                + (
                    (projections > thresholds)
                    | (
                        (projections == thresholds)
                        & (tiebreakers > self.cut_draws[nodes])
                    )
                )
            )
        regions = nodes - len(self.cuts)
        return regions, np.linalg.norm(points - self.centres[regions], axis=1)


def region_count(n_shards: int, width: int) -> int:
    """Return ``n_shards`` rounded up to a power of two, capped by the sample size limit."""
    max_regions = max(_SAMPLE_VALUES // (SAMPLE_PER_REGION * width), 1)
    return 1 << min((n_shards - 1).bit_length(), max_regions.bit_length() - 1)


def find_split_axis(points: np.ndarray) -> np.ndarray:
    """Return the vector from the point farthest from the mean to the point farthest from that one."""
    pivot = points[np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()]
    return points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot


def _project_onto_axes(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike with matmul, equal rows round identically regardless of position."""
    return (points * axes).sum(axis=1)
