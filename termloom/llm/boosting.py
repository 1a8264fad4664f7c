"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters for model size and regularisation."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_leaf_rows: int = 2
    # Fraction of features sampled per tree, so that the model doesn't rely on a single feature.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, with one array row per tree. Node ``i`` has children ``2i+1, 2i+2``.

    A sample goes right if its feature value exceeds the threshold. Nodes with no useful split have an infinite
    threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, one level per step."""
        n_trees, n_inner = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_inner.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_inner].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Minimise the logistic loss with one Newton step per tree. With no samples, the model always predicts 0.5."""
    if not len(samples):
        return BoostedTrees(
            0.0, np.zeros((0, 0), np.intp), np.zeros((0, 0)), np.zeros((0, 1))
        )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = np.quantile(
        samples,
        np.arange(1, options.n_bins) / options.n_bins,
        axis=0,
        method="midpoint",
    ).T
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    edges = np.column_stack([edges, np.full(len(edges), np.inf)])

    rng = np.random.default_rng(options.seed)
    margins = np.full(len(samples), base_margin)
    trees = []
    for _ in range(options.n_trees):
        sampled_features = rng.permutation(len(bins))[
            : max(round(options.feature_share * len(bins)), 1)
        ]
        probs = _sigmoid(margins)
        features, split_bins, leaves, leaf_indices = _grow_tree(
            bins[sampled_features], probs - labels, probs * (1 - probs), options
        )
        margins += leaves[leaf_indices]
        trees.append(
            (
                sampled_features[features],
                edges[sampled_features[features], split_bins],
                leaves,
            )
        )
    return BoostedTrees(base_margin, *map(np.array, zip(*trees)))


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins, leaf values and each sample's leaf index."""
    nodes, splits = np.zeros(len(gradients), np.intp), []
    for level in range(options.depth):
        n_cells, cells = options.n_bins << level, nodes * options.n_bins + bins
        histograms = [
            [np.bincount(feature_cells, weights, n_cells) for feature_cells in cells]
            for weights in (gradients, hessians, None)
        ]
        histograms = np.reshape(histograms, (3, len(bins), -1, options.n_bins))
        level_splits = [
            _find_best_split(histograms[:, :, node], options)
            for node in range(1 << level)
        ]
        features, split_bins = np.transpose(level_splits)
        nodes = 2 * nodes + (
            bins[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
        )
        splits += level_splits
    gradient, hessian = (
        np.bincount(nodes, weights, 1 << options.depth)
        for weights in (gradients, hessians)
    )
    return (
        *np.transpose(splits),
        -options.learning_rate * gradient / (hessian + options.l2_penalty),
        nodes,
    )


def _find_best_split(
    histogram: np.ndarray, options: BoostingOptions
) -> tuple[int, int]:
    """Return the feature and split bin with the highest gain, given per-bin gradient sums, hessian sums and counts.

    The split bin is the last bin assigned to the left child.
    """
    left = np.cumsum(histogram, axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + options.l2_penalty) for sums in (left, right, parent)
    )
    gains = (left_score + right_score - parent_score) * (
        np.minimum(left[2], right[2]) >= options.min_leaf_rows
    )
    feature = int(gains.max(axis=1).argmax())
    if gains.max() <= 0:
        return feature, options.n_bins - 1
    # Empty bins cause ties between splits; pick the middle one for the widest margin.
    best_bins = np.flatnonzero(gains[feature] == gains.max())
    return feature, int(best_bins[len(best_bins) // 2])
