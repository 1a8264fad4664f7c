"""Noisy-OR multiple-instance learning: instances have logistic scores, and a bag is positive if any instance is.

Only bags are labelled. Training attributes each positive bag to the instances whose scores can increase without
increasing the scores in negative bags, so the model learns to score individual instances.

Probabilities are represented as hazards, ``-log(1 - p)``, which turns the noisy-OR of instances into a sum.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Logit of an instance with no features. Its hazard is subtracted from every instance's hazard, so
# featureless instances contribute zero regardless of how many a bag contains.
_BASE_LOGIT = -5.0

_L1_PENALTY = 0.3
_L2_PENALTY = 0.1
_LEAK_PENALTY = 0.05
_STEPS = 300
_STEP_SIZE = 0.3
_MOMENTUM = 0.9
_MEMORY = 0.95


class Bags(NamedTuple):
    """The bag index of each instance, and the active binary features as sparse (instance, feature) pairs."""

    n_bags: int
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class NoisyOr:
    """Non-negative feature ``weights``, and ``leak``, the logit that a bag is positive with no positive instance."""

    weights: np.ndarray
    leak: float

    def probabilities(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the instance probabilities and the bag probabilities."""
        instance_hazards, bag_hazards = self._hazards(bags, self._logits(bags))
        return -np.expm1(-instance_hazards), -np.expm1(-bag_hazards)

    def gradient(self, bags: Bags, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the bag-level cross-entropy with respect to each weight, followed by the leak."""
        logits = self._logits(bags)
        bag_grad = 1 + labels / np.expm1(-self._hazards(bags, logits)[1])
        instance_grad = bag_grad[bags.bag_of] * _sigmoid(logits)
        weight_grad = np.bincount(
            bags.features, instance_grad[bags.instances], len(self.weights)
        )
        return np.append(weight_grad, bag_grad.sum() * _sigmoid(self.leak))

    def _logits(self, bags: Bags) -> np.ndarray:
        return _BASE_LOGIT + np.bincount(
            bags.instances, self.weights[bags.features], len(bags.bag_of)
        )

    def _hazards(self, bags: Bags, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hazards = np.logaddexp(0, logits) - np.logaddexp(0, _BASE_LOGIT)
        return hazards, np.logaddexp(0, self.leak) + np.bincount(
            bags.bag_of, hazards, bags.n_bags
        )


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, feature_support: np.ndarray
) -> NoisyOr:
    """Fit a model to the bag ``labels`` (0 to 1) by maximum likelihood, using Adam with learning rate decay.

    Each weight is regularised in inverse proportion to its ``feature_support``, so when two features could
    explain a bag, the one observed in more bags is preferred.
    """
    params = np.append(np.zeros(len(feature_support)), _BASE_LOGIT)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        weights, leak = params[:-1], params[-1]
        gradient = NoisyOr(weights, leak).gradient(bags, labels)
        gradient += np.append(
            (_L1_PENALTY + _L2_PENALTY * weights) / feature_support,
            _LEAK_PENALTY * (leak - _BASE_LOGIT),
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-8)
        )
        params -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return NoisyOr(params[:-1], params[-1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
