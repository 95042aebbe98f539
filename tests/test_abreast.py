"""Tests that batched networks match the same networks run individually. All series are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_daily_series_df, make_df, random_walk, collect_sorted
from tickloom.models import recurrent, recurrent_fit
from tickloom.models.numerics.cells import LAYERS, BufferPool
from tickloom.models.numerics.network import Network
from tickloom.models.recurrent_fit import NetworkSize, _train, _train_fit_group
from tickloom.models.training import Training, with_fit_settings
from tickloom.operators.series import load_series, standardise

FITS_SCHEMA = "pair int, z array<double>, base string, ctx int, h int, epochs int, lr double, seed long"


def random_walks(count: int, length: int) -> np.ndarray:
    return np.random.default_rng(length).normal(0, 0.2, (count, length)).cumsum(axis=1)


def random_weights(count: int, network: Network) -> np.ndarray:
    return (
        np.random.default_rng(1)
        .uniform(-0.2, 0.2, (count, len(network.in_use)))
        .astype(np.float32)
        * network.in_use
    )


def spy_on_layer_runs(cell: str):
    return patch.object(
        LAYERS[cell], "_run", autospec=True, side_effect=LAYERS[cell]._run
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("windows", [1, 2, 35, 48, 131])
@pytest.mark.parametrize(("size", "h"), [(NetworkSize(), 1), (NetworkSize(8, 2), 3)])
@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_batched_training_matches_unbatched_even_when_other_fits_overflow(
    cell, size, h, windows
):
    z = random_walks(4, windows + 28 + h) * [[1], [1e14], [np.nan], [1]]
    batched = list(
        _train_fit_group(z, cell, 29, h, 3, 0.01, np.arange(4), size=size, every=None)
    )
    assert [index for index, *_ in batched] == [0, 1, 2, 3]
    for index, *actual in batched:
        (expected,) = _train(
            z[index], cell, 29, h, 3, 0.01, index, size=size, every=None
        )
        np.testing.assert_equal(actual, expected)


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_equal_length_fits_share_forward_passes_with_bounded_batch_size(cell):
    with spy_on_layer_runs(cell) as layer_spy:
        list(
            _train_fit_group(
                random_walks(42, 54),
                cell,
                4,
                1,
                1,
                0.01,
                np.arange(42),
                size=NetworkSize(),
                every=None,
            )
        )
    assert [call.args[0].feeds.shape[-1] for call in layer_spy.call_args_list] == [
        7 * 50
    ] * 6


def test_long_contexts_reduce_batch_size_to_bound_memory():
    with spy_on_layer_runs("gru") as layer_spy:
        list(
            _train_fit_group(
                random_walks(6, 1050),
                "gru",
                1000,
                1,
                1,
                0.01,
                np.arange(6),
                size=NetworkSize(),
                every=None,
            )
        )
    assert max(call.args[0].slots.nbytes for call in layer_spy.call_args_list) < 100e6


def test_fits_with_mixed_lengths_and_settings_match_unbatched_training(spark):
    defaults = {"base": "gru", "ctx": 4, "h": 1, "epochs": 2, "lr": 0.1}
    overrides = [{}, {"base": "lstm"}, {"ctx": 5}, {"h": 2}, {"epochs": 3}, {"lr": 0.2}]
    fits = [
        (z, *(defaults | override).values())
        for override in overrides
        for length in (9, 10)
        for z in random_walks(30, length)
    ]
    fits_df = make_df(
        spark, [(seed, *fit, seed) for seed, fit in enumerate(fits)], FITS_SCHEMA
    )
    expected_weights = [
        next(_train(*fit, seed, size=NetworkSize(4), every=None))[-1].tolist()
        for seed, fit in enumerate(fits)
    ]
    assert collect_sorted(
        recurrent_fit.fit(fits_df, NetworkSize(4)), "pair", "weights"
    ) == list(enumerate(expected_weights))


def test_partitioning_colocates_equal_length_fits_for_batching(spark):
    num_fits = 100 * spark.sparkContext.defaultParallelism
    fits_df = make_df(
        spark,
        [
            (pair, [0.0] * (140 + pair % 16), "gru", 96, 1, 200, 0.1, 0)
            for pair in range(num_fits)
        ],
        FITS_SCHEMA,
    )
    fit_groups_df = (
        recurrent_fit._partition_by_cost(fits_df)
        .select(F.spark_partition_id(), F.size("z"))
        .distinct()
    )
    assert fit_groups_df.count() < num_fits / 4


@pytest.mark.parametrize("size", [NetworkSize(), NetworkSize(64, 2)])
@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_recursive_prediction_uses_one_pass_per_step_and_matches_unbatched(cell, size):
    network = Network(cell, *size, 1)
    x = random_walks(9, 20)
    weights = random_weights(9, network)
    with spy_on_layer_runs(cell) as layer_spy:
        predictions = dict(
            recurrent._predict_recursive(
                x, weights, cell, 1, 3, size=size, buffers=BufferPool()
            )
        )
    assert layer_spy.call_count == 3 * size.layers
    for index, series in enumerate(x):
        for _ in range(3):
            series = np.append(
                series, network.predict(weights[index], series[None, -20:])
            )
        assert np.array_equal(predictions[index], series[20:])


def test_training_curve_matches_stored_states_without_materialising_weights(spark):
    series_df = load_series(
        make_daily_series_df(
            spark,
            **{f"P{seed}": random_walk(30 + seed % 3, seed) for seed in range(90)},
        )
    )
    config = Training(ctx=6, epochs=5, lr=0.02)
    with patch.object(
        recurrent_fit, "materialise", side_effect=recurrent_fit.materialise
    ) as materialise_spy:
        curve_df = recurrent.training_curve(series_df, ["gru"], config, every=2)
    assert materialise_spy.called and not any(
        "weights" in call.args[0].columns for call in materialise_spy.call_args_list
    )
    states = recurrent.train(
        with_fit_settings(standardise(series_df, "train"), "gru", config), every=2
    )
    expected = collect_sorted(
        states.curve(), "pair", "base", "epoch", "mse", "train_mse", "z_pred"
    )
    assert collect_sorted(curve_df) == expected and len(expected) == 90 * 3


@pytest.mark.parametrize(
    ("windows", "h", "expected_passes"), [(1, 1, 1), (14, 1, 1), (100, 3, 4)]
)
@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_equal_length_backtests_share_forward_passes_and_match_unbatched(
    cell, windows, h, expected_passes
):
    network = Network(cell, *NetworkSize(), h)
    z = random_walks(12, windows + 19 + h)
    weights = random_weights(12, network)
    with spy_on_layer_runs(cell) as layer_spy:
        batched = list(
            recurrent_fit.predict_alike(
                z, weights, cell, 20, h, size=NetworkSize(), buffers=BufferPool()
            )
        )
    assert layer_spy.call_count == expected_passes
    assert [result[:2] for result in batched] == [
        (index, step) for index in range(12) for step in range(1, h + 1)
    ]
    for index, step, predicted in batched:
        inputs, _ = recurrent_fit.make_sliding_windows(z[index], 20, h)
        assert np.array_equal(
            predicted, network.predict(weights[index], inputs)[:, step - 1]
        )
