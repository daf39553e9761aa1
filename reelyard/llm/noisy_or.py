"""Fit a noisy-OR classifier, in which any single feature can make an example positive.

An example is negative with probability exp(-(base + the sum of its feature weights)). Weights are
non-negative, so adding a feature never lowers the positive probability. The log-likelihood is
concave, and an L1 penalty drives most weights to exactly zero.
"""

import numpy as np

from reelyard.llm.arrays import lengths_to_offsets

_SWEEPS, _NEWTON_STEPS, _TOLERANCE = 60, 30, 1e-3

# Keeps the gradient finite for a positive example whose feature weights are all still zero.
_EPSILON = 1e-9


def fit_weights(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit penalized maximum-likelihood weights by coordinate ascent with exact line search.

    `example_ids` and `feature_ids` are parallel arrays listing the features of positive examples,
    which are weighted by `sample_weights`. Negative examples contribute linearly to the
    log-likelihood, like an L1 penalty. Each entry of `penalties` is therefore a feature's L1
    penalty plus the total sample weight of the negative examples that contain it.
    """
    examples_by_feature = example_ids[np.argsort(feature_ids, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(feature_ids, minlength=len(penalties)))
    weights = np.zeros(len(penalties))
    scores = np.full(len(sample_weights), _EPSILON)
    for _ in range(_SWEEPS):
        gradients = np.bincount(
            feature_ids,
            (sample_weights * _odds_against(scores))[example_ids],
            len(penalties),
        )
        prev_weights = weights.copy()
        for feature in np.flatnonzero((weights > 0) | (gradients > penalties)):
            examples = examples_by_feature[offsets[feature] : offsets[feature + 1]]
            partial_scores = np.maximum(scores[examples] - weights[feature], _EPSILON)
            weights[feature] = _solve_weight(
                partial_scores, sample_weights[examples], penalties[feature]
            )
            scores[examples] = partial_scores + weights[feature]
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return weights


def _odds_against(scores: np.ndarray) -> np.ndarray:
    return np.exp(-scores) / -np.expm1(-scores)


def _solve_weight(
    partial_scores: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> float:
    """Find the weight at which the gradient drops to the penalty, using Newton's method.

    The log of the gradient is convex, so the steps never overshoot.
    """
    weight = 0.0
    for _ in range(_NEWTON_STEPS):
        odds = _odds_against(partial_scores + weight)
        gradient = sample_weights @ odds
        if gradient <= penalty * (1 + _TOLERANCE):
            break
        weight += (
            np.log(gradient / penalty)
            * gradient
            / (sample_weights @ (odds * (1 + odds)))
        )
    return weight
