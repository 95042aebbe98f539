"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two tags, outside and inside."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.models.numerics.adam import AdamState, adam_step

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3
_REGULARISATION = 0.1
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class LinearChainCrf:
    """A two-tag CRF. Each inside token scores `bias` plus its feature `weights`, and each inside-to-inside transition
    scores `bond`. With two tags and an implicit outside tag before the start, this parameterises all transitions.

    The last weight is always zero, so that feature id -1 represents a missing feature.
    """

    weights: np.ndarray
    bias: float
    bond: float

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get, per token, P(token is inside) and P(token and its predecessor are both inside).

        `features` has one row of feature ids per token; `offsets` marks the sequence boundaries.
        """
        odds = np.exp(
            np.clip(
                self.bias + self.weights[features].sum(axis=1), -_MAX_SCORE, _MAX_SCORE
            )
        )
        # A transition factor of 1 makes adjacent tokens independent, so all sequences can be processed as one chain.
        transitions = np.full(len(odds) + 1, np.exp(self.bond))
        transitions[offsets] = 1.0
        forward = _forward_odds(odds, transitions[:-1])
        backward = _forward_odds(odds[::-1], transitions[:0:-1])[::-1]
        inside_probs = forward * backward / (odds + forward * backward)
        prev_inside_odds = np.roll(forward, 1) * transitions[:-1]
        pair_probs = np.append(
            inside_probs * prev_inside_odds / (1 + prev_inside_odds), 0.0
        )
        pair_probs[offsets] = 0.0
        return inside_probs, pair_probs[:-1]


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    sequence_weights: np.ndarray,
    size: int,
) -> LinearChainCrf:
    """Fit a CRF with `size` features by maximising the weighted, L2-regularised log-likelihood of `tags`."""
    token_weights = np.repeat(sequence_weights, np.diff(offsets))
    pair_tags = np.append(tags & np.roll(tags, 1), False)
    pair_tags[offsets] = False
    token_indices, template_indices = np.nonzero(features >= 0)
    feature_ids = features[token_indices, template_indices]

    def build_crf(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(np.append(params[2:], 0.0), params[0], params[1])

    initial_params = np.zeros(size + 2)
    initial_params[0] = np.log(
        (token_weights[tags].sum() + 1e-3) / (token_weights.sum() + 1)
    )
    state = AdamState(
        initial_params, np.zeros_like(initial_params), np.zeros_like(initial_params)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        inside_probs, pair_probs = build_crf(state.weights).marginals(features, offsets)
        errors = token_weights * (inside_probs - tags)
        shared_grads = [
            errors.sum(),
            (token_weights * (pair_probs - pair_tags[:-1])).sum(),
        ]
        gradient = np.append(
            shared_grads, np.bincount(feature_ids, errors[token_indices], size)
        ) + _REGULARISATION * (state.weights - initial_params)
        state = adam_step(state, gradient, step, _LEARNING_RATE)
    return build_crf(state.weights)


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence r[t] = odds[t] * (transitions[t] * r[t - 1] + 1) / (r[t - 1] + 1), from r = 0."""
    ones = np.ones(len(odds))
    return _prefix_scan(odds * transitions, odds, ones)


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute a prefix scan of the maps r -> (a r + b) / (c r + 1). Composing adjacent pairs halves the problem, so a
    sequence of length n takes O(log n) array operations."""
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    result = np.empty(len(a))
    result[odd] = _prefix_scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = result[1:-1:2]
    result[0], result[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (
        c[2::2] * previous + 1
    )
    return result
