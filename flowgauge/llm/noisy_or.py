"""Multiple-instance logistic regression with noisy-OR pooling, trained on bag-level labels.

An instance with logit z is positive with probability 1 - exp(-softplus(z)). Its hazard is
softplus(z) minus the bias-only baseline, so featureless instances never add up to a positive bag.
A bag is positive with probability 1 - exp(-(leak + sum of instance hazards)), where the leak term
accounts for positive bags that no instance explains (Viola et al., 2005; Henrion, 1987).
"""

from typing import NamedTuple

import numpy as np

_BIAS = -3.0
_BASELINE_HAZARD = np.logaddexp(0, _BIAS)
_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.25
_INITIAL_WEIGHT = 2.0
_INITIAL_LEAK = 0.01
_L2_PENALTY = 1.0
# Adam decay rates, beta1 and beta2 (Kingma and Ba, 2014).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Bags(NamedTuple):
    """Labelled bags of instances with sparse features.

    Instance `instances[i]` has feature `features[i]`, and instance j belongs to bag `bags[j]`.
    """

    labels: np.ndarray
    bags: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def compute_hazards(
    instances: np.ndarray, weights: np.ndarray, num_instances: int
) -> np.ndarray:
    """Compute each instance's hazard, where `weights[i]` adds to the logit of `instances[i]`."""
    return (
        np.logaddexp(0, _BIAS + np.bincount(instances, weights, num_instances))
        - _BASELINE_HAZARD
    )


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard to a probability: 1 - exp(-hazard)."""
    return -np.expm1(-hazard)


def fit_noisy_or(data: Bags, num_features: int) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak term by maximising the likelihood of the bag labels.

    Weights are non-negative. L2 regularisation shrinks the weights of rare features and spreads
    weight across features that explain the same bags, so each remains predictive on its own.
    """
    params = np.append(np.full(num_features, _INITIAL_WEIGHT), np.log(_INITIAL_LEAK))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _compute_gradient(data, params[:-1], np.exp(params[-1]))
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        params -= (
            _LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (1 - _MEAN_DECAY**step)
            / scale
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1]))


def _compute_gradient(data: Bags, weights: np.ndarray, leak: float) -> np.ndarray:
    """Compute the gradient of the penalised negative log-likelihood w.r.t. weights and log(leak)."""
    hazards = compute_hazards(data.instances, weights[data.features], len(data.bags))
    bag_grad = 1 - data.labels / hazard_to_probability(
        leak + np.bincount(data.bags, hazards, len(data.labels))
    )
    logit_grad = bag_grad[data.bags] * hazard_to_probability(hazards + _BASELINE_HAZARD)
    weight_grad = np.bincount(data.features, logit_grad[data.instances], len(weights))
    return np.append(weight_grad + _L2_PENALTY * weights, leak * bag_grad.sum())
