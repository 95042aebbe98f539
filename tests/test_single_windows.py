"""Tests comparing batched and individual training of single-window LSTMs. All prices are synthetic."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from tickloom.models.numerics.cells import LstmLayer
from tickloom.models.recurrent_fit import (
    NetworkSize,
    _train,
    _train_single_window_batch,
)


def make_fit_specs(
    *price_levels: float, ctx: int = 29, epochs: int = 8
) -> list[SimpleNamespace]:
    wave = 1 + 0.01 * np.sin(np.arange(ctx + 1))
    return [
        SimpleNamespace(
            z=level * wave, ctx=ctx, epochs=epochs, lr=0.01, seed=int(level)
        )
        for level in price_levels
    ]


def test_batched_training_matches_individual_training():
    batch = (
        make_fit_specs(0, 0.03, 1.2, 1400, 1e14)
        + make_fit_specs(2, ctx=5)
        + make_fit_specs(3, epochs=2)
    )
    results = list(_train_single_window_batch(batch, units=32))
    assert [index for index, *_ in results] == list(range(len(batch)))
    for spec, (_, *actual) in zip(batch, results):
        (expected,) = _train(
            **vars(spec), base="lstm", h=1, size=NetworkSize(), every=None
        )
        assert actual == [
            pytest.approx(value, rel=1e-4, abs=1e-6) for value in expected
        ]


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_weights_are_identical_when_other_networks_in_batch_overflow():
    (expected,) = _train_single_window_batch(make_fit_specs(1.2), units=32)
    _, actual, _ = _train_single_window_batch(
        make_fit_specs(1e300, 1.2, 1400), units=32
    )
    assert np.array_equal(expected[-1], actual[-1])


def test_runs_one_pass_per_epoch_regardless_of_batch_size():
    with patch.object(
        LstmLayer, "_run", autospec=True, side_effect=LstmLayer._run
    ) as mock_run:
        list(_train_single_window_batch(make_fit_specs(*range(20), epochs=3), units=4))
    assert mock_run.call_count == 3
