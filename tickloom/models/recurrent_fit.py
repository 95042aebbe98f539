"""Full-batch training of LSTM and GRU networks, one per fit.

Each fit trains within a single task, so the cluster processes many pairs in parallel. Series length is bounded by the
calendar, and windows are processed in memory-bounded microbatches, so the same trainer handles any length. Fits with
the same settings and series length are colocated and trained together as a vectorised batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models.numerics.adam import AdamState, adam_step, init_adam_state
from tickloom.models.numerics.cells import BufferPool
from tickloom.models.numerics.network import (
    WINDOWS_PER_MICROBATCH,
    Network,
    SingleWindowLstms,
)
from tickloom.models.tasks import repartition_by_cost, map_batches, map_blocks, spread
from tickloom.models.training import FIT_KEY
from tickloom.session import materialise

ERRORS = "mse double, train_mse double, z_pred array<double>"
_TRAINED = "epoch int, losses array<double>, weights array<float>"

# NumPy call overhead per time step, expressed as the number of windows with about the same compute cost.
_OVERHEAD_WINDOWS = 18

# Maximum hidden activations and weights per time step for a batch of fits. Larger batches would not fit in cache.
_TEAM_VALUES = 12_288
_TEAM_WEIGHTS = 50_000
# Maximum hidden activations across all time steps. Caps a batch at about 120 MB regardless of context length.
_TEAM_HISTORY = 2**22

# Cost (windows * time steps * epochs) of about two full batches. Smaller tasks would mostly run partial batches.
_TASK_COST = 2e7


class NetworkSize(NamedTuple):
    """Hidden units per layer, and the number of stacked layers."""

    units: int = 32
    layers: int = 1


def fit(fits_df: DataFrame, size: NetworkSize, every: int | None = None) -> DataFrame:
    """Train a network of cell type `base` on all windows of each row's `z`.

    Returns each row with its `weights` at the final `epoch` and the training `losses` up to that point. If `every` is
    set, a checkpoint row is also emitted at that epoch interval. The result is materialised to the shared folder, so
    reusing it or losing an executor does not trigger retraining.
    """
    train_fn = partial(_train_fit_group, size=size, every=every, buffers=BufferPool())
    return materialise(
        map_blocks(
            _partition_by_cost(fits_df),
            train_fn,
            _TRAINED,
            fits_df.columns,
            ["z", "seed"],
        )
    )


def fit_and_score(fits_df: DataFrame, size: NetworkSize, every: int) -> DataFrame:
    """Train like `fit`, but score each checkpoint with `errors` inside the task, so weights are never transferred."""
    score_fn = partial(
        _score_fit_group,
        size=size,
        every=every,
        buffers=BufferPool(),
        scoring=BufferPool(),
    )
    partitioned_df = _partition_by_cost(fits_df, F.size("held_out"))
    return materialise(
        map_blocks(
            partitioned_df,
            score_fn,
            f"epoch int, {ERRORS}",
            FIT_KEY,
            ["z", "held_out", "seed"],
        )
    )


def fit_single_windows(fits_df: DataFrame, units: int) -> DataFrame:
    """Train one-layer LSTMs in batches. Like `fit`, but each `z` is a single window followed by its target."""
    input_columns = ["z", "ctx", "epochs", "lr", "seed"]
    train_fn = partial(_train_single_window_batch, units=units)
    return materialise(
        map_batches(
            spread(fits_df, FIT_KEY), train_fn, input_columns, _TRAINED, fits_df.columns
        )
    )


def make_sliding_windows(
    z: np.ndarray, ctx: int, h: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input and target windows of `z` as zero-copy views."""
    windows = np.lib.stride_tricks.sliding_window_view(z, ctx + h, axis=-1)
    return windows[..., :ctx], windows[..., ctx:]


def errors(
    network: Network,
    weights: np.ndarray,
    z: np.ndarray,
    held_out: np.ndarray,
    ctx: int,
    h: int,
) -> Iterator[tuple]:
    """Yield the held-out MSE, training MSE and held-out predictions for one network or each network in a batch."""
    (x, y), (x_train, y_train) = make_sliding_windows(
        held_out, ctx, h
    ), make_sliding_windows(z, ctx, h)
    predictions = network.predict(weights, x).astype(np.float64)
    sq_errors = (predictions - y) ** 2
    train_sq_errors = (network.predict(weights, x_train) - y_train) ** 2
    for fit_idx in np.ndindex(weights.shape[:-1]):
        yield np.mean(sq_errors[fit_idx]), np.mean(
            train_sq_errors[fit_idx]
        ), predictions[fit_idx].ravel()


def predict_alike(
    z: np.ndarray,
    weights: np.ndarray,
    base: str,
    ctx: int,
    h: int,
    *,
    size: NetworkSize,
    buffers: BufferPool,
) -> Iterator[tuple]:
    """Yield (network index, 1-based output number, predictions for all windows of `z`) per network and output."""
    for indices in _split_fit_batches(z, ctx, h, size):
        inputs, _ = make_sliding_windows(z[indices], ctx, h)
        predictions = (
            Network(base, *size, h, buffers)
            .predict(weights[indices], inputs)
            .astype(np.float64)
        )
        for fit_idx, outputs in zip(
            indices.flat, predictions.reshape(indices.size, -1, h).mT
        ):
            yield from ((fit_idx, *output) for output in enumerate(outputs, 1))


def _partition_by_cost(fits_df: DataFrame, *extra_sort_keys: Column) -> DataFrame:
    """Repartition into tasks of similar cost, sorted so that fits that can be batched together are adjacent."""
    cost = (
        (F.size("z") - F.col("ctx") + _OVERHEAD_WINDOWS).cast("double")
        * F.col("ctx")
        * F.col("epochs")
    )
    partitioned_df = repartition_by_cost(
        materialise(fits_df), cost, FIT_KEY, _TASK_COST
    )
    return partitioned_df.sortWithinPartitions(
        F.size("z"), "base", "ctx", "h", "epochs", "lr", *extra_sort_keys
    )


def _split_fit_batches(
    z: np.ndarray, ctx: int, h: int, size: NetworkSize
) -> list[np.ndarray]:
    """Split the fit indices into batches of similar size. A single-fit batch is returned as a scalar index."""
    (n_fits, length), n_hidden = z.shape, size.units * size.layers
    n_values = n_hidden * min(length - ctx - h + 1, WINDOWS_PER_MICROBATCH)
    max_fits = min(
        _TEAM_VALUES // n_values,
        _TEAM_HISTORY // (n_values * ctx),
        _TEAM_WEIGHTS // (4 * n_hidden * n_hidden),
    )
    return [
        indices.squeeze()
        for indices in np.array_split(np.arange(n_fits), -(-n_fits // max(max_fits, 1)))
    ]


def _train_fit_group(
    z: np.ndarray,
    base: str,
    ctx: int,
    h: int,
    epochs: int,
    lr: float,
    seed: np.ndarray,
    *,
    size: NetworkSize,
    **options,
) -> Iterator[tuple]:
    for indices in _split_fit_batches(z, ctx, h, size):
        for epoch, *checkpoint in _train(
            z[indices], base, ctx, h, epochs, lr, seed[indices], size=size, **options
        ):
            for fit_idx, losses, weights in zip(
                indices.flat, *np.atleast_2d(*checkpoint)
            ):
                yield fit_idx, epoch, losses, weights


def _score_fit_group(
    z: np.ndarray,
    held_out: np.ndarray,
    base: str,
    ctx: int,
    h: int,
    epochs: int,
    lr: float,
    seed: np.ndarray,
    *,
    size: NetworkSize,
    scoring: BufferPool,
    **options,
) -> Iterator[tuple]:
    for indices in _split_fit_batches(z, ctx, h, size):
        network = Network(base, *size, h, scoring)
        for epoch, _, weights in _train(
            z[indices], base, ctx, h, epochs, lr, seed[indices], size=size, **options
        ):
            for fit_idx, scores in zip(
                indices.flat,
                errors(network, weights, z[indices], held_out[indices], ctx, h),
            ):
                yield fit_idx, epoch, *scores


def _train(
    z: np.ndarray,
    base: str,
    ctx: int,
    h: int,
    epochs: int,
    lr: float,
    seed: int | np.ndarray,
    *,
    size: NetworkSize,
    every: int | None,
    buffers: BufferPool | None = None,
) -> Iterator[tuple]:
    network, (x, y) = Network(base, *size, h, buffers), make_sliding_windows(z, ctx, h)
    init_states = [
        init_adam_state(int(fit_seed), network.in_use.shape, network.units, np.float32)
        for fit_seed in np.ravel(seed)
    ]
    state = AdamState(*np.stack(init_states, axis=1).reshape(3, *np.shape(seed), -1))
    state = state._replace(weights=state.weights * network.in_use)
    losses = []
    n_targets = y.shape[-2] * h
    for epoch in range(1, epochs + 1):
        gradient, loss = network.gradient(state.weights, x, y)
        state = adam_step(state, gradient / n_targets, epoch, lr)
        losses.append(loss / n_targets)
        if epoch == epochs or every and epoch % every == 0:
            yield epoch, np.stack(losses, axis=-1), state.weights


def _train_single_window_batch(
    batch: list[SimpleNamespace], *, units: int
) -> Iterator[tuple]:
    for (_, epochs, lr), group in groupby(
        enumerate(batch), lambda entry: (entry[1].ctx, entry[1].epochs, entry[1].lr)
    ):
        indices, rows = zip(*group)
        networks, z = SingleWindowLstms(units), np.stack([row.z for row in rows])
        init_states = [
            init_adam_state(row.seed, networks.in_use.shape, units, np.float32)
            for row in rows
        ]
        state, losses = AdamState(*map(np.stack, zip(*init_states))), np.empty(
            (len(rows), epochs)
        )
        for epoch in range(1, epochs + 1):
            gradient, losses[:, epoch - 1] = networks.gradient(
                state.weights, z[:, :-1], z[:, -1:]
            )
            state = adam_step(state, gradient, epoch, lr)
        yield from (
            (fit_idx, epochs, *checkpoint)
            for fit_idx, *checkpoint in zip(indices, losses, state.weights)
        )
