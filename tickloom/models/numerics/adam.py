"""The Adam optimiser (Kingma and Ba, 2015) and the random weight initialisation shared by the trained models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Defaults from the paper: decay rates of the two moment estimates, and the term that prevents division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8


class AdamState(NamedTuple):
    """Weights with the first (`momentum`) and second (`energy`) moment estimates of their gradient."""

    weights: np.ndarray
    momentum: np.ndarray
    energy: np.ndarray


def init_adam_state(
    seed: int, shape: int | tuple[int, ...], fan_in: int, dtype: type = np.float64
) -> AdamState:
    """Initialise weights uniformly in +/- 1/sqrt(fan_in), with zero moments. `seed` is any signed 64-bit integer."""
    bound = fan_in**-0.5
    weights = (
        np.random.default_rng(seed % 2**64).uniform(-bound, bound, shape).astype(dtype)
    )
    return AdamState(weights, np.zeros_like(weights), np.zeros_like(weights))


def adam_step(
    state: AdamState, gradient: np.ndarray, epoch: int, lr: float
) -> AdamState:
    """Apply one Adam update and return the new state. `epoch` is the 1-based update number."""
    first_moment = BETA_1 * state.momentum + (1 - BETA_1) * gradient
    second_moment = BETA_2 * state.energy + (1 - BETA_2) * gradient * gradient
    update = (
        first_moment
        * (lr / (1 - BETA_1**epoch))
        / (np.sqrt(second_moment / (1 - BETA_2**epoch)) + EPSILON)
    )
    return AdamState(state.weights - update, first_moment, second_moment)
