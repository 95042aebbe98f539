"""Tests that network training avoids unnecessary computation and memory allocation. All inputs are synthetic."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest

from tickloom.models.numerics.cells import LAYERS, BATCHED_LAYERS, BufferPool
from tickloom.models.numerics.network import Network
from tickloom.models.recurrent import STACKED_SIZE
from tickloom.models.recurrent_fit import _train


@pytest.mark.parametrize("units", [5, 40, 64])
@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_tiled_gradient_matches_reference_for_active_weights(cell, units):
    network = Network(cell, units, 2, 1)
    rng = np.random.default_rng(1)
    for mask in network.matrices(network.in_use)[:-1]:
        d_gates, inputs = (rng.normal(size=(7, size, 9)) for size in mask.shape)
        gradient = LAYERS[cell](mask * 1.0, 7, 9)._weight_gradient(d_gates, inputs)
        np.testing.assert_allclose(
            gradient[mask], np.einsum("trw,tcw->rc", d_gates, inputs)[mask], atol=1e-12
        )


def test_wide_gru_layer_uses_small_matmuls_and_skips_zero_weights():
    layer = LAYERS["gru"](np.zeros((256, 130), np.float32), 12, 40)
    with patch.object(np, "matmul", side_effect=np.matmul) as mock_matmul:
        layer._weight_gradient(
            np.ones((12, 256, 40), np.float32), np.ones((12, 130, 40), np.float32)
        )
    outputs = [call.args[2] for call in mock_matmul.call_args_list]
    assert max(output.nbytes for output in outputs) < 2**19
    assert sum(output.size for output in outputs) < 0.9 * 12 * 256 * 130


def trained_weights(z: np.ndarray, cell: str, buffers: BufferPool) -> np.ndarray:
    ((_, _, weights),) = _train(
        z, cell, 96, 7, 2, 0.005, 1, size=STACKED_SIZE, every=None, buffers=buffers
    )
    return weights


def test_buffer_reuse_reduces_allocations_in_later_fits():
    buffers, peak_bytes = BufferPool(), []
    for length in (200, 190):
        tracemalloc.start()
        trained_weights(np.sin(np.arange(length)), "lstm", buffers)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < peak_bytes[0] / 5


@pytest.mark.parametrize(
    ("before", "cell"), [("lstm", "lstm"), ("lstm", "gru"), ("gru", "lstm")]
)
def test_stale_buffer_contents_do_not_affect_weights(before, cell):
    buffers, z = BufferPool(), np.sin(np.arange(235))
    trained_weights(np.full(200, np.nan), before, buffers)
    assert np.array_equal(
        trained_weights(z, cell, buffers), trained_weights(z, cell, BufferPool())
    )


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_forward_matmuls_avoid_strided_writes_to_history_buffer(cell):
    weights = np.full((3, 128, 35), 0.01, np.float32)
    layer = BATCHED_LAYERS[cell](weights, 96, 3 * 20)
    with patch.object(np, "matmul", side_effect=np.matmul) as mock_matmul:
        layer.forward(weights, np.ones((96, 1, 3 * 20)))
    outputs = [
        call.kwargs.get("out", call.args[-1]) for call in mock_matmul.call_args_list
    ]
    assert len(outputs) >= 96 and not any(
        np.may_share_memory(output, layer.slots) for output in outputs
    )
