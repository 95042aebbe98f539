"""Tests that distributed training matches a single-machine reference regardless of how series are partitioned."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.builders import NAN, make_daily_series_df, random_walk, collect_sorted
from tickloom.models import linear, recurrent, recurrent_fit
from tickloom.models.numerics.adam import init_adam_state
from tickloom.models.numerics.network import Network
from tickloom.models.training import (
    Training,
    build_training_blocks,
    group_by_fit,
    with_fit_settings,
)
from tickloom.operators.series import load_series, standardise

PRICES = random_walk(70, seed=1)
FAST_TRAINING = Training(ctx=6, epochs=3, lr=0.02)
SMALL_NETWORK = recurrent_fit.NetworkSize(units=4, layers=2)


@pytest.fixture(scope="module")
def series(spark):
    prices_with_missing = [None, *PRICES[:30], NAN, *PRICES[30:]]
    return load_series(
        make_daily_series_df(spark, A=prices_with_missing, SHORT=PRICES[:7])
    )


def standardised_prices(scaler_kind: str) -> np.ndarray:
    mu, sigma = brute_force.scaler(PRICES, scaler_kind)
    return (PRICES - mu) / sigma


@pytest.mark.parametrize("size", [3, 20, 1000])
def test_blocks_contain_each_training_window_exactly_once(series, size):
    observations_df = with_fit_settings(
        standardise(series, "train"), "gru", FAST_TRAINING, outputs=[2]
    )
    x, y, n_train = brute_force.windows(
        standardised_prices("train"), FAST_TRAINING.ctx, 2
    )
    segments = [
        np.array(z)
        for _, z in collect_sorted(
            build_training_blocks(observations_df, size), "block", "z"
        )
    ]
    blocks = [
        recurrent_fit.make_sliding_windows(z, FAST_TRAINING.ctx, 2) for z in segments
    ]
    assert max(len(inputs) for inputs, _ in blocks) == min(size, n_train)
    assert np.vstack([np.hstack(block) for block in blocks]) == pytest.approx(
        np.hstack([x, y])[:n_train]
    )


@pytest.mark.parametrize(
    ("cell", "length"), [("lstm", 70), ("gru", 70), ("gru", 11_000)]
)
def test_training_uses_full_batch_steps_regardless_of_series_length(
    spark, cell, length
):
    prices = random_walk(length, seed=1)
    scaled_df = standardise(load_series(make_daily_series_df(spark, A=prices)), "train")
    (model,) = recurrent_fit.fit(
        group_by_fit(with_fit_settings(scaled_df, cell, FAST_TRAINING, outputs=[2])),
        SMALL_NETWORK,
    ).collect()

    network, (mu, sigma) = Network(cell, *SMALL_NETWORK, 2), brute_force.scaler(
        prices, "train"
    )
    x, y, n_train = brute_force.windows((prices - mu) / sigma, FAST_TRAINING.ctx, 2)
    x, y = x[:n_train], y[:n_train]
    initial_weights = (
        init_adam_state(model.seed, network.in_use.shape, SMALL_NETWORK.units).weights
        * network.in_use
    )
    expected = brute_force.adam_optimize(
        lambda weights: network.gradient(weights, x, y)[0] / y.size,
        initial_weights,
        3,
        FAST_TRAINING.lr,
    )
    assert model.weights == pytest.approx(expected, abs=1e-4)
    assert len(model.losses) == FAST_TRAINING.epochs
    assert model.losses[0] == pytest.approx(
        network.gradient(initial_weights, x, y)[1] / y.size, rel=1e-5
    )


def test_network_forecasts_and_backtests_from_stored_weights(series):
    networks = recurrent.train_recursive(
        series, "lstm", steps=8, training=FAST_TRAINING, size=SMALL_NETWORK
    )
    network = Network("lstm", *SMALL_NETWORK, 1)
    weights = np.array(networks.models.first().weights)
    mu, sigma = brute_force.scaler(PRICES, "train")

    z = standardised_prices("train")
    x, _, n_train = brute_force.windows(z, FAST_TRAINING.ctx, 1)
    one_step_preds = [
        brute_force.network_forward(network, weights, window)[0] * sigma + mu
        for window in x
    ]
    for _ in range(8):
        z = np.append(
            z, brute_force.network_forward(network, weights, z[-FAST_TRAINING.ctx :])
        )

    assert networks.fitted().first().fitted == pytest.approx(one_step_preds[:n_train])
    assert [
        y for _, y in collect_sorted(networks.backtest(), "kst_date", "y_pred")
    ] == pytest.approx(one_step_preds[n_train:])
    assert [
        y for _, y in collect_sorted(networks.forecast(), "step", "y_pred")
    ] == pytest.approx(z[-8:] * sigma + mu)
    assert collect_sorted(networks.training_losses(every=2), "pair", "epoch") == [
        ("A", 2)
    ]


def test_recursive_rollout_uses_given_weights(spark):
    linear_series_df = load_series(
        make_daily_series_df(spark, A=range(1, 11), SHORT=[1, 2])
    )
    forecast_df = linear.recursive_rollout(
        linear_series_df, weights=[0, -1, 2], bias=0, steps=2
    )
    assert collect_sorted(forecast_df, "pair", "y_pred") == [
        ("A", pytest.approx(11)),
        ("A", pytest.approx(12)),
    ]


@pytest.mark.parametrize("settings", [{"ctx": 0}, {"epochs": -1}, {"lr": NAN}])
def test_rejects_invalid_training_config(settings):
    with pytest.raises(ValueError, match="positive and finite"):
        Training(**settings)
