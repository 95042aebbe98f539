"""Test models trained on a snapshot with default settings. Recompute outputs where possible, else check fit quality."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pytest

from tests import brute_force
from tests.compare import run_sql, run_concurrently
from tickloom.models import linear
from tickloom.operators.series import load_series
from tickloom.queries import models
from tickloom.sources.inputs import read_table

RECURSIVE_FORECASTERS = [models.forecast_lstm, models.forecast_gru]
DIRECT_FORECASTERS = [models.forecast_lstm_direct, models.forecast_gru_direct]


class Series(NamedTuple):
    dates: list
    prices: np.ndarray

    def moves(self) -> bool:
        return np.ptp(self.prices) > 0


@pytest.fixture(scope="module")
def series(snapshot) -> dict[str, Series]:
    return read_series(snapshot)


def read_series(snapshot: str) -> dict[str, Series]:
    sql = """
        SELECT pair, list(kst_date ORDER BY kst_date) AS dates, list(price ORDER BY kst_date) AS prices
        FROM daily_series WHERE isfinite(price) GROUP BY pair"""
    return {
        row["pair"]: Series(row["dates"], np.array(row["prices"]))
        for row in run_sql(snapshot, sql).to_pylist()
    }


@pytest.fixture(scope="module")
def networks(spark, snapshot) -> dict:
    """Collect the neural network queries concurrently, since each one's runtime is dominated by its longest series."""
    queries = [
        models.holdout_predictions,
        *RECURSIVE_FORECASTERS,
        *DIRECT_FORECASTERS,
        models.forecast_lstm_single_window,
    ]
    return run_concurrently(
        lambda query: query(spark, snapshot).collect(),
        [models.recurrent_training_curve, *queries],
    )


def group_rows_by_pair(
    rows: list, series: dict[str, Series], min_length: int, order_by: str = "step"
) -> list[tuple[Series, list]]:
    """Return each series with its sorted rows, asserting that only and all series of at least `min_length` have rows."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row.pair].append(row)
    assert set(groups) == {
        pair for pair, history in series.items() if len(history.prices) >= min_length
    }
    return [(series[pair], group) for pair, group in groups.items()]


def column_values(rows: list, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def assert_forecast_dates(history: Series, rows: list, h: int = 7) -> None:
    expected = [
        (step, history.dates[-1] + timedelta(days=step), history.prices[-1])
        for step in range(1, h + 1)
    ]
    assert [(row.step, row.kst_date, row.y_true) for row in rows] == expected
    assert np.isfinite(column_values(rows, "y_pred")).all()


def relative_squared_error(predicted: np.ndarray, actual: np.ndarray) -> float:
    """Return the squared error relative to a baseline that always predicts zero."""
    return ((predicted - actual) ** 2).sum() / (actual**2).sum()


def test_direct_linear_forecast(spark, snapshot, series):
    result = models.forecast_linear_direct(spark, snapshot).collect()
    good_fits = []
    for h in (1, 5, 7):
        for history, rows in group_rows_by_pair(
            [row for row in result if row.h == h], series, 126 + h
        ):
            assert_forecast_dates(history, rows, h)
            mu, sigma = brute_force.scaler(history.prices, "full")
            z = (history.prices - mu) / sigma
            weights = column_values(rows, "weights")
            bias = column_values(rows, "bias")
            assert column_values(rows, "y_pred") == pytest.approx(
                (weights @ z[-96:] + bias) * sigma + mu, rel=1e-9
            )
            x, y, n_train = brute_force.windows(z, 96, h)
            if history.moves():
                good_fits.append(
                    relative_squared_error(x[:n_train] @ weights.T + bias, y[:n_train])
                    < 0.5
                )
            else:
                assert column_values(rows, "y_pred") == pytest.approx(mu, abs=1e-8)
    assert np.mean(good_fits) >= 0.9


def test_recursive_linear_forecast(spark, snapshot, series):
    good_fits = []
    for history, rows in group_rows_by_pair(
        models.forecast_linear_recursive(spark, snapshot).collect(), series, 98
    ):
        assert_forecast_dates(history, rows)
        mu, sigma = brute_force.scaler(history.prices, "train")
        z_extended = z = (history.prices - mu) / sigma
        for row in rows:
            z_extended = np.append(
                z_extended, z_extended[-96:] @ row.weights + row.bias
            )
        assert column_values(rows, "y_pred") == pytest.approx(
            z_extended[-7:] * sigma + mu, rel=1e-9
        )
        x, y, n_train = brute_force.windows(z, 96, 1)
        if history.moves():
            good_fits.append(
                relative_squared_error(
                    x[:n_train] @ rows[0].weights + rows[0].bias, y[:n_train, 0]
                )
                < 0.5
            )
    assert np.mean(good_fits) >= 0.9


def test_training_curve(spark, snapshot, series):
    improved = []
    for history, rows in group_rows_by_pair(
        models.training_curve(spark, snapshot).collect(), series, 127, "epoch"
    ):
        assert [row.epoch for row in rows] == list(range(20, 201, 20))
        mu, sigma = brute_force.scaler(history.prices, "full")
        x, y, n_train = brute_force.windows((history.prices - mu) / sigma, 96, 1)
        actual = history.prices[96 + n_train :]
        for row in rows:
            error = (x[n_train:] @ row.weights + row.bias - y[n_train:, 0]) * sigma
            metrics = (
                np.mean((error / sigma) ** 2),
                np.mean(abs(error)),
                100 * np.mean(abs(error / (actual + 1e-8))),
            )
            assert (row.mse, row.mae, row.mape) == pytest.approx(metrics, rel=1e-7)
        if history.moves():
            first, *_, last = (
                relative_squared_error(
                    x[:n_train] @ row.weights + row.bias, y[:n_train, 0]
                )
                for row in rows
            )
            improved.append(last < min(first, 0.5))
    assert np.mean(improved) >= 0.9


@pytest.mark.parametrize("query", RECURSIVE_FORECASTERS)
def test_recursive_network_forecast(networks, series, query):
    good_fits, errors, baseline_errors = [], [], []
    for history, rows in group_rows_by_pair(networks[query].result(), series, 98):
        assert_forecast_dates(history, rows)
        mu, sigma = brute_force.scaler(history.prices, "train")
        _, y, n_train = brute_force.windows(history.prices, 96, 1)
        assert column_values(rows, "fitted").shape == (7, n_train)
        if history.moves():
            good_fits.append(
                relative_squared_error(
                    np.array(rows[0].fitted) - mu, y[:n_train, 0] - mu
                )
                < 0.5
            )
            errors.append(abs(rows[0].y_pred - history.prices[-1]) / sigma)
            baseline_errors.append(abs(mu - history.prices[-1]) / sigma)
    assert np.mean(good_fits) >= 0.9
    assert np.median(errors) < 0.9 * np.median(baseline_errors)


@pytest.mark.parametrize("query", DIRECT_FORECASTERS)
def test_stacked_network_forecast(networks, series, query):
    good_fits, errors = [], []
    for history, rows in group_rows_by_pair(networks[query].result(), series, 104):
        assert_forecast_dates(history, rows)
        mu, sigma = brute_force.scaler(history.prices, "train")
        _, y, n_train = brute_force.windows(history.prices, 96, 7)
        assert column_values(rows, "fitted").shape == (7, n_train)
        if history.moves():
            good_fits.append(
                relative_squared_error(
                    column_values(rows, "fitted").T - mu, y[:n_train] - mu
                )
                < 0.5
            )
            errors.append(abs(rows[0].y_pred - history.prices[-1]) / sigma)
    assert np.mean(good_fits) >= 0.7
    assert np.median(errors) < 1.5


def test_single_window_lstm_forecast(networks, series):
    converged = []
    for history, rows in group_rows_by_pair(
        networks[models.forecast_lstm_single_window].result(), series, 96
    ):
        assert_forecast_dates(history, rows)
        assert {row.target for row in rows} == {history.prices[-7]}
        if 0.01 <= rows[0].target <= 2:
            converged.append(abs(rows[0].y_pred / rows[0].target - 1) <= 0.01)
    assert np.mean(converged) >= 0.9


def test_holdout_predictions_beat_mean_baseline(networks, series):
    result = networks[models.holdout_predictions].result()
    for model in ("dlinear", "lstm", "gru"):
        beats_baseline = []
        for history, rows in group_rows_by_pair(
            [row for row in result if row.model == model], series, 98, "kst_date"
        ):
            split_idx = 96 + (len(history.prices) - 96) * 4 // 5
            assert [(row.kst_date, row.spot) for row in rows] == list(
                zip(history.dates[split_idx:], history.prices[split_idx:])
            )
            mu, _ = brute_force.scaler(history.prices, "train")
            if history.moves():
                beats_baseline.append(
                    relative_squared_error(
                        column_values(rows, "y_pred") - mu,
                        history.prices[split_idx:] - mu,
                    )
                    < 1
                )
        assert np.mean(beats_baseline) > 0.5, model


def test_linear_backtest_beats_mean_baseline_for_most_pairs_in_large_snapshot(
    spark, data_root
):
    large_snapshot = str(data_root / "sf0.1")
    result = linear.backtest(
        load_series(read_table(spark, large_snapshot, "daily_series"))
    ).collect()
    beats_baseline = []
    for history, rows in group_rows_by_pair(
        result, read_series(large_snapshot), 98, "kst_date"
    ):
        mu, _ = brute_force.scaler(history.prices, "train")
        if history.moves():
            beats_baseline.append(
                relative_squared_error(
                    column_values(rows, "y_pred") - mu, column_values(rows, "spot") - mu
                )
                < 1
            )
    assert len(beats_baseline) >= 30 and np.mean(beats_baseline) > 0.5


@pytest.mark.parametrize("model", ["lstm", "gru"])
def test_recurrent_training_loss_decreases_and_final_epoch_matches_backtest(
    networks, series, model
):
    curves, backtests = (
        [row for row in networks[query].result() if row.model == model]
        for query in (models.recurrent_training_curve, models.holdout_predictions)
    )
    backtest_preds = {
        rows[0].pair: column_values(rows, "y_pred")
        for _, rows in group_rows_by_pair(backtests, series, 98, "kst_date")
    }
    improved = []
    for history, rows in group_rows_by_pair(curves, series, 98, "epoch"):
        mu, sigma = brute_force.scaler(history.prices, "train")
        _, y, n_train = brute_force.windows((history.prices - mu) / sigma, 96, 1)
        assert [row.epoch for row in rows] == list(range(20, 201, 20))
        assert column_values(rows, "mse") == pytest.approx(
            ((column_values(rows, "z_pred") - y[n_train:, 0]) ** 2).mean(axis=1)
        )
        assert np.array(rows[-1].z_pred) * sigma + mu == pytest.approx(
            backtest_preds[rows[0].pair], rel=1e-9
        )
        if history.moves():
            improved.append(
                rows[-1].train_mse
                < min(rows[0].train_mse, 0.5 * np.mean(y[:n_train] ** 2))
            )
    assert np.mean(improved) >= 0.9


def is_max_likelihood(diffs: np.ndarray, phi: float, theta: float) -> bool:
    grid = np.linspace(-0.95, 0.95, 9)
    grid_scores = [
        brute_force.arma_log_likelihood(diffs, grid_phi, grid_theta)
        for grid_phi in grid
        for grid_theta in grid
    ]
    return brute_force.arma_log_likelihood(diffs, phi, theta) >= max(grid_scores) - 0.05


def test_arima_forecast(spark, snapshot, series):
    for history, rows in group_rows_by_pair(
        models.forecast_arima(spark, snapshot).collect(), series, 10
    ):
        assert_forecast_dates(history, rows)
        diffs = np.diff(history.prices)
        phi = rows[0].phi
        theta = rows[0].theta
        expected = history.prices[-1] + np.cumsum(
            brute_force.arma_conditional_mean(diffs, phi, theta, 7)
        )
        assert column_values(rows, "y_pred") == pytest.approx(expected, rel=1e-9)
        assert not history.moves() or is_max_likelihood(diffs, phi, theta)


def test_arima_backtest_has_no_lookahead(spark, snapshot, series):
    for history, rows in group_rows_by_pair(
        models.backtest_arima(spark, snapshot).collect(), series, 13, "kst_date"
    ):
        split_idx, phi, theta = len(history.prices) * 4 // 5, rows[0].phi, rows[0].theta
        assert [(row.kst_date, row.spot) for row in rows] == list(
            zip(history.dates[split_idx:], history.prices[split_idx:])
        )
        expanding_windows = [
            history.prices[:end] for end in range(split_idx, len(history.prices))
        ]
        expected = [
            window[-1]
            + brute_force.arma_conditional_mean(np.diff(window), phi, theta, 1)[0]
            for window in expanding_windows
        ]
        assert column_values(rows, "y_pred") == pytest.approx(expected, rel=1e-9)
        assert np.ptp(expanding_windows[0]) == 0 or is_max_likelihood(
            np.diff(expanding_windows[0]), phi, theta
        )


def test_autoregression_matches_least_squares_fit(spark, snapshot, series):
    for history, rows in group_rows_by_pair(
        models.forecast_ar_diff(spark, snapshot).collect(), series, 96
    ):
        assert_forecast_dates(history, rows)
        diffs = np.diff(history.prices[-96:])
        x, y, _ = brute_force.windows(diffs, 5, 1)
        coefs = np.linalg.lstsq(x[:, ::-1], y[:, 0])[0]
        assert rows[0].coefs == pytest.approx(coefs, abs=1e-8)
        for _ in rows:
            diffs = np.append(diffs, diffs[:-6:-1] @ coefs)
        assert column_values(rows, "y_pred") == pytest.approx(
            history.prices[-1] + np.cumsum(diffs[-7:]), rel=1e-8
        )
