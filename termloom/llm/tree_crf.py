"""A tree-structured conditional random field, with exact inference by sum-product message passing."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


class Forest:
    """A batch of trees in flat arrays. A root is its own parent, and edges to leaves use separate potentials."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray, is_leaf: np.ndarray):
        self.parent = parent
        self.edge_kind = is_leaf.astype(np.intp)
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``node_weights[feature, state]`` and ``edge_weights[kind, parent state, child state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the pairwise parent-child marginals, and the log partition function.

        Messages are passed for all trees at once, one level at a time: up to the roots, then back down.
        """
        log_beliefs = features @ self.node_weights
        potentials = np.exp(self.edge_weights)
        joint = np.zeros((len(log_beliefs), *potentials.shape[1:]))
        for level in reversed(forest.levels):
            beliefs, log_scale = _scaled_exp(log_beliefs[level])
            products = potentials[forest.edge_kind[level]] * beliefs[:, None, :]
            message = np.einsum("npc->np", products)
            joint[level] = products / message[:, :, None]
            np.add.at(log_beliefs, forest.parent[level], np.log(message) + log_scale)

        marginals = np.zeros_like(log_beliefs)
        beliefs, log_scale = _scaled_exp(log_beliefs[forest.roots])
        partition = beliefs.sum(axis=1, keepdims=True)
        marginals[forest.roots] = beliefs / partition
        for level in forest.levels:
            joint[level] = edge_marginals = (
                joint[level] * marginals[forest.parent[level], :, None]
            )
            marginals[level] = np.einsum("npc->nc", edge_marginals)
        return marginals, joint, float((np.log(partition) + log_scale).sum())


def _scaled_exp(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    log_scale = log_values.max(axis=1, keepdims=True)
    return np.exp(log_values - log_scale), log_scale


def fit_tree_model(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    n_states: int,
    l2_penalty: float = 1.0,
) -> TreeModel:
    """Fit the weights by maximising the L2-regularised log-likelihood of the nodes' true ``states``."""
    children = np.flatnonzero(forest.parent != np.arange(len(states)))
    node_counts = features.T @ np.eye(n_states)[states]
    edge_counts = np.zeros((2, n_states, n_states))
    np.add.at(
        edge_counts,
        (forest.edge_kind[children], states[forest.parent[children]], states[children]),
        1,
    )
    observed = np.append(node_counts, edge_counts)
    edge_one_hot = np.eye(2)[forest.edge_kind]

    def build_model(weights: np.ndarray) -> TreeModel:
        node_weights, edge_weights = np.split(weights, [node_counts.size])
        return TreeModel(
            node_weights.reshape(node_counts.shape),
            edge_weights.reshape(edge_counts.shape),
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, joint, log_partition = build_model(weights).infer(forest, features)
        expected = np.append(
            features.T @ marginals, edge_one_hot.T @ joint.reshape(len(joint), -1)
        )
        loss = log_partition - observed @ weights + l2_penalty * (weights @ weights) / 2
        return loss, expected - observed + l2_penalty * weights

    return build_model(_minimise_lbfgs(loss_and_gradient, np.zeros(len(observed))))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Minimise a positive convex loss with L-BFGS until the relative gain over ten steps is at most ``tolerance``."""
    loss, gradient = objective(params)
    history = deque(maxlen=40)
    losses = deque([np.inf], maxlen=10)
    while losses[0] - loss > tolerance * loss:
        direction = _lbfgs_direction(gradient, history)
        step = 1.0
        while not (trial := objective(params + step * direction))[
            0
        ] <= loss + 1e-4 * step * (gradient @ direction):
            step /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((step * direction, trial[1] - gradient))
        losses.append(loss)
        params, (loss, gradient) = params + step * direction, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from recent parameter and gradient deltas with the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction = direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction
