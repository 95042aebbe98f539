"""Naive reference implementations of the model numerics, used to verify the production code."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tickloom.models.numerics.network import Network


def scaler(prices: np.ndarray, kind: str) -> tuple[float, float]:
    fit_prices = prices if kind == "full" else prices[: len(prices) * 4 // 5]
    return fit_prices.mean(), fit_prices.std(ddof=0 if kind == "full" else 1) + 1e-8


def windows(
    values: np.ndarray, context_length: int, horizon: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sliding-window inputs, their targets and the number of training windows."""
    starts = range(len(values) - context_length - horizon + 1)
    x = [values[i : i + context_length] for i in starts]
    y = [values[i + context_length : i + context_length + horizon] for i in starts]
    return np.array(x), np.array(y), len(starts) * 4 // 5


def adam_optimize(
    gradient_fn: Callable, weights: np.ndarray, epochs: int, lr: float
) -> np.ndarray:
    m = v = 0
    for t in range(1, epochs + 1):
        gradient = gradient_fn(weights)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights = weights - lr * (m / (1 - 0.9**t)) / (
            np.sqrt(v / (1 - 0.999**t)) + 1e-8
        )
    return weights


def arma_covariance(size: int, phi: float, theta: float) -> np.ndarray:
    lags = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    lag_one_term = (1 + phi * theta) * (phi + theta)
    return np.where(
        lags == 0,
        1 + 2 * phi * theta + theta**2,
        lag_one_term * phi ** np.abs(lags - 1),
    ) / (1 - phi**2)


def arma_log_likelihood(diffs: np.ndarray, phi: float, theta: float) -> float:
    covariance = arma_covariance(len(diffs), phi, theta)
    quadratic_form = diffs @ np.linalg.solve(covariance, diffs)
    return -0.5 * (
        len(diffs) * np.log(quadratic_form) + np.linalg.slogdet(covariance)[1]
    )


def arma_conditional_mean(
    diffs: np.ndarray, phi: float, theta: float, steps: int
) -> np.ndarray:
    """Forecast the next `steps` differences by conditioning the joint Gaussian on the observed ones."""
    n = len(diffs)
    covariance = arma_covariance(n + steps, phi, theta)
    return covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], diffs)


def network_forward(
    network: Network, weights: np.ndarray, window: np.ndarray
) -> np.ndarray:
    """Run a forward pass on one window using the standard LSTM or GRU equations."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    *layers, head = network.matrices(weights)
    inputs = window[:, None]
    for layer in layers:
        hidden = np.zeros(network.units)
        cell_state = np.zeros(network.units)
        outputs = []
        for x_t in inputs:
            z1, z2, z3, z4 = np.split(
                layer @ np.concatenate([hidden, [1], x_t, [1]]), 4
            )
            if network.cell == "lstm":
                cell_state = sigmoid(z3) * cell_state + sigmoid(z2) * np.tanh(z4)
                hidden = sigmoid(z1) * np.tanh(cell_state)
            else:
                hidden = sigmoid(z2) * hidden + (1 - sigmoid(z2)) * np.tanh(
                    z4 + sigmoid(z1) * z3
                )
            outputs.append(hidden)
        inputs = outputs
    return head @ np.append(inputs[-1], 1)
