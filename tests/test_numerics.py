"""The arithmetic inside tasks, against textbook formulas and finite differences."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tickloom.models.numerics.adam import adam_step, init_adam_state
from tickloom.models.numerics.cells import LAYERS
from tickloom.models.numerics.network import WINDOWS_PER_MICROBATCH, Network

NETWORK_SHAPES = [("lstm", 1, 1), ("gru", 1, 1), ("lstm", 2, 3), ("gru", 2, 3)]


def sample(cell: str, layers: int, outputs: int, count: int = 5, ctx: int = 29):
    network = Network(cell, 3, layers, outputs)
    random = np.random.default_rng(1)
    weights = random.uniform(-1, 1, network.in_use.shape) * network.in_use
    return (
        network,
        weights,
        random.normal(size=(count, ctx)),
        random.normal(size=(count, outputs)),
    )


def test_adam_takes_the_published_steps():
    state = start = init_adam_state(-7, 4, fan_in=4)
    for epoch in range(1, 31):
        state = adam_step(state, np.sin(state.weights) - 0.3, epoch, 0.05)
    assert state.weights == pytest.approx(
        brute_force.adam_optimize(lambda w: np.sin(w) - 0.3, start.weights, 30, 0.05)
    )


@pytest.mark.parametrize("shape", NETWORK_SHAPES)
def test_networks_follow_the_published_equations(shape):
    network, weights, x, _ = sample(*shape)
    expected = np.array(
        [brute_force.network_forward(network, weights, window) for window in x]
    )
    assert network.predict(weights, x) == pytest.approx(expected)


@pytest.mark.parametrize("shape", NETWORK_SHAPES)
def test_gradients_match_finite_differences(shape):
    network, weights, x, y = sample(*shape)

    def loss(nudge: np.ndarray) -> float:
        return ((network.predict(weights + nudge * network.in_use, x) - y) ** 2).sum()

    slopes = [
        (loss(nudge) - loss(-nudge)) / 2e-6 for nudge in 1e-6 * np.eye(len(weights))
    ]
    gradient, total = network.gradient(weights, x, y)
    assert gradient == pytest.approx(slopes, abs=1e-6)
    assert total == pytest.approx(loss(np.zeros_like(weights)))


@pytest.mark.parametrize("shape", NETWORK_SHAPES)
def test_single_precision_gives_the_same_gradient_over_a_long_context(shape):
    network, weights, x, y = sample(*shape, count=20, ctx=96)
    exact, _ = network.gradient(weights, x, y)
    single, _ = sample(*shape)[0].gradient(weights.astype(np.float32), x, y)
    assert np.linalg.norm(single - exact) < 1e-4 * np.linalg.norm(exact)


@pytest.mark.parametrize("shape", NETWORK_SHAPES)
def test_every_layer_walks_back_through_the_whole_context(shape, monkeypatch):
    network, weights, x, y = sample(*shape, ctx=96)
    layer, walked = LAYERS[shape[0]], Counter()
    run_back = layer._run_back

    def counting(self, matrix, slots, *rest):
        walked[self] += len(slots)
        return run_back(self, matrix, slots, *rest)

    monkeypatch.setattr(layer, "_run_back", counting)
    network.gradient((0.1 * weights).astype(np.float32), x, y)
    assert list(walked.values()) == [96] * shape[1]


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_a_quickly_fading_gradient_stays_clear_of_subnormal_numbers(cell, monkeypatch):
    network, weights, x, y = sample(cell, 1, 1, ctx=96)
    weights = (0.1 * weights).astype(np.float32)
    smallest = []
    run_back = LAYERS[cell]._run_back
    keeping_gate = slice(6, 9) if cell == "lstm" else slice(3, 6)
    network.matrices(weights)[0][keeping_gate, -1] = -1

    def watching(*arguments):
        d_gates = run_back(*arguments)
        smallest.append(np.abs(d_gates).max(axis=1).min())
        return d_gates

    monkeypatch.setattr(LAYERS[cell], "_run_back", watching)
    network.gradient(weights, x, y)
    assert min(smallest) > np.finfo(np.float32).smallest_normal


@pytest.mark.parametrize("shape", NETWORK_SHAPES)
def test_a_gradient_too_large_for_the_loss_scale_is_still_right(shape):
    network, weights, x, y = sample(*shape)
    exact, _ = network.gradient(weights, x, 1e15 * y)
    single, _ = sample(*shape)[0].gradient(weights.astype(np.float32), x, 1e15 * y)
    assert np.linalg.norm(single - exact) < 1e-4 * np.linalg.norm(exact)


def test_passes_add_up_to_the_whole_batch():
    network, weights, x, y = sample(
        "gru", 1, 1, count=2 * WINDOWS_PER_MICROBATCH + 1, ctx=4
    )
    one_by_one = sum(
        network.gradient(weights, x[[i]], y[[i]])[0] for i in range(len(x))
    )
    assert network.gradient(weights, x, y)[0] == pytest.approx(one_by_one)


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_huge_inputs_saturate_instead_of_overflowing(cell):
    network, weights, x, _ = sample(cell, 1, 1)
    assert np.isfinite(network.predict(weights.astype(np.float32), 1e14 * x)).all()
