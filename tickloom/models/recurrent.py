"""LSTM and GRU forecasters. `cell` is 'lstm' or 'gru' throughout."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models import lengths
from tickloom.models.numerics.cells import BufferPool
from tickloom.models.numerics.network import Network
from tickloom.models.recurrent_fit import (
    ERRORS,
    NetworkSize,
    errors,
    fit,
    fit_and_score,
    fit_single_windows,
    predict_alike,
)
from tickloom.models.tasks import map_blocks
from tickloom.models.training import (
    DEFAULT_TRAINING,
    FIT_KEY,
    REPORT_EVERY,
    Training,
    as_price,
    group_by_fit,
    with_fit_settings,
)
from tickloom.operators.common import union_all
from tickloom.operators.forecast_rows import explode_forecast_steps
from tickloom.operators.series import standardise
from tickloom.operators.windows import get_latest_observations

CELL_TYPES = ("lstm", "gru")
SINGLE_LAYER_SIZE = NetworkSize(units=32, layers=1)
STACKED_SIZE = NetworkSize(units=64, layers=2)

# The stacked network has eleven times as many weights, and converges in far fewer epochs at a higher learning rate.
STACKED_TRAINING = Training(epochs=25, lr=0.005)


@dataclass(frozen=True)
class TrainedNetworks:
    """A table of trained networks. Each row includes its series, so inference needs no join or shuffle."""

    models: DataFrame
    size: NetworkSize

    def forecast(self) -> DataFrame:
        """Forecast recursively: apply each network `steps` times from its latest context, feeding predictions back."""
        last_day = F.element_at("days", -1)
        ctx = F.col("ctx")
        origin_cols = {"last_date": last_day.kst_date, "last_true": last_day.price}
        inputs = self.models.withColumns(
            {"x": F.slice("days.z", -ctx, ctx), **origin_cols}
        )
        passthrough_cols = [*FIT_KEY, "mu", "sigma", *origin_cols]
        predict_fn = partial(_predict_recursive, size=self.size, buffers=BufferPool())
        forecasts = map_blocks(
            inputs,
            predict_fn,
            "y_pred array<double>",
            passthrough_cols,
            ["x", "weights"],
        )
        return explode_forecast_steps(forecasts).withColumn(
            "y_pred", as_price(F.col("y_pred"))
        )

    def fitted(self) -> DataFrame:
        """Return the in-sample price predictions for each fit and output `step`, in training window order."""
        return self._predict(self.models).select(
            *FIT_KEY, "step", F.col("y_pred").alias("fitted")
        )

    def backtest(self) -> DataFrame:
        """Predict the holdout windows from actual prices, and return each prediction with the actual `spot` price."""
        holdout = self.models.withColumns(
            {"days": _holdout_days(), "z": _holdout_days().z}
        )
        targets = F.slice("days", F.col("ctx") + F.col("step"), F.size("y_pred")).alias(
            "day"
        )
        predictions = self._predict(holdout, "days")
        exploded = predictions.select(
            "pair", "step", "sigma", F.inline(F.arrays_zip(targets, "y_pred"))
        )
        return exploded.select(
            "pair",
            "step",
            "sigma",
            "day.kst_date",
            F.col("day.price").alias("spot"),
            "y_pred",
        )

    def curve(self) -> DataFrame:
        """Return the holdout `mse` and predictions and the `train_mse` per fit and checkpoint, in standardised units."""
        inputs = self.models.withColumn("held_out", _holdout_days().z)
        return map_blocks(
            inputs,
            partial(_evaluate_network, size=self.size, buffers=BufferPool()),
            ERRORS,
            [*FIT_KEY, "epoch"],
        )

    def training_losses(self, every: int = REPORT_EVERY) -> DataFrame:
        """Return the training MSE at the start of each epoch that is a multiple of `every`."""
        losses = self.models.select(
            *FIT_KEY, F.posexplode("losses").alias("epoch", "loss")
        )
        return losses.withColumn("epoch", F.col("epoch") + 1).filter(
            F.col("epoch") % every == 0
        )

    def _predict(self, models: DataFrame, *extra_cols: str) -> DataFrame:
        passthrough_cols = [*FIT_KEY, "mu", "sigma", *extra_cols]
        predict_fn = partial(predict_alike, size=self.size, buffers=BufferPool())
        predictions = map_blocks(
            models,
            predict_fn,
            "step int, y_pred array<double>",
            passthrough_cols,
            ["z", "weights"],
        )
        return predictions.withColumn("y_pred", F.transform("y_pred", as_price))


def train(
    observations: DataFrame,
    size: NetworkSize = SINGLE_LAYER_SIZE,
    every: int | None = None,
) -> TrainedNetworks:
    """Train one network per fit on the oldest 80% of its windows. Set `every` to also keep periodic checkpoints."""
    return TrainedNetworks(fit(group_by_fit(observations), size, every), size)


def train_recursive(
    series: DataFrame,
    cell: str,
    steps: int = 7,
    training: Training = DEFAULT_TRAINING,
    size: NetworkSize = SINGLE_LAYER_SIZE,
) -> TrainedNetworks:
    """Train a one-step-ahead network per pair, to be applied recursively for `steps` days."""
    return train(_build_one_step_observations(series, cell, training, steps), size)


def training_curve(
    series: DataFrame,
    cells: Sequence[str] = CELL_TYPES,
    training: Training = DEFAULT_TRAINING,
    every: int = REPORT_EVERY,
) -> DataFrame:
    """Compute the one-step networks' training and holdout errors at intervals of `every` epochs to detect overfitting."""
    observations = union_all(
        _build_one_step_observations(series, cell, training) for cell in cells
    )
    fits = group_by_fit(observations).select(
        *FIT_KEY, "z", _holdout_days().z.alias("held_out")
    )
    curve = fit_and_score(fits, SINGLE_LAYER_SIZE, every)
    return curve.select(
        "pair", F.col("base").alias("model"), "epoch", "mse", "train_mse", "z_pred"
    )


def train_direct(
    series: DataFrame,
    cell: str,
    h: int = 7,
    training: Training = STACKED_TRAINING,
    size: NetworkSize = STACKED_SIZE,
) -> TrainedNetworks:
    """Train a stacked network per pair whose output head predicts all `h` days at once."""
    scaled = standardise(
        series.filter(F.col("n") >= lengths.min_training_length(training.ctx, h)),
        "train",
    )
    return train(with_fit_settings(scaled, cell, training, outputs=[h]), size)


def train_single_window(
    series: DataFrame, steps: int = 7, training: Training = DEFAULT_TRAINING
) -> TrainedNetworks:
    """Train an LSTM per pair on only the latest context window, using a price inside that window as the `target`.

    The target is the `steps`-th most recent price, or the latest if the context is shorter than `steps`. Prices are
    not scaled, so the network cannot predict large values. Use this model only as a last-resort fallback.
    """
    unscaled = series.filter(F.col("n") >= training.ctx).withColumns(
        {"mu": F.lit(0.0), "sigma": F.lit(1.0), "z": F.col("price")}
    )
    fits = group_by_fit(
        with_fit_settings(
            get_latest_observations(unscaled, training.ctx),
            "lstm",
            training,
            steps=steps,
        )
    )
    target = F.element_at("days.z", -steps if steps <= training.ctx else -1)
    samples = fits.withColumns(
        {"target": target, "z": F.array_append("days.z", target)}
    )
    return TrainedNetworks(
        fit_single_windows(samples, SINGLE_LAYER_SIZE.units), SINGLE_LAYER_SIZE
    )


def _build_one_step_observations(
    series: DataFrame, cell: str, training: Training, steps: int = 1
) -> DataFrame:
    scaled = standardise(
        series.filter(F.col("n") >= lengths.min_training_length(training.ctx)), "train"
    )
    return with_fit_settings(scaled, cell, training, steps=steps)


def _holdout_days() -> Column:
    """Return the slice of `days` covered by the holdout windows, which follow the training split `z`."""
    return F.slice("days", F.size("z") - F.col("ctx") - F.col("h") + 2, F.size("days"))


def _evaluate_network(
    z: np.ndarray,
    held_out: np.ndarray,
    weights: np.ndarray,
    base: str,
    ctx: int,
    h: int,
    *,
    size: NetworkSize,
    buffers: BufferPool,
) -> Iterator[tuple]:
    return errors(Network(base, *size, h, buffers), weights, z, held_out, ctx, h)


def _predict_recursive(
    x: np.ndarray,
    weights: np.ndarray,
    base: str,
    h: int,
    steps: int,
    *,
    size: NetworkSize,
    buffers: BufferPool,
) -> Iterator[tuple]:
    network = Network(base, *size, h, buffers)
    sequences = x
    ctx = x.shape[1]
    for _ in range(steps):
        sequences = np.hstack(
            [sequences, network.predict(weights, sequences[:, None, -ctx:])[:, 0]]
        )
    yield from enumerate(sequences[:, ctx:])
