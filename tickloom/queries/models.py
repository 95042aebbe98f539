"""Queries that fit each model to every series. Series that are too short for a model are written to a report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import HORIZONS
from tickloom.models import arima, lengths, linear, naive, recurrent
from tickloom.models.recurrent_fit import NetworkSize
from tickloom.models.training import (
    DEFAULT_TRAINING,
    FIT_KEY,
    FORECAST_COLUMNS,
    Training,
)
from tickloom.operators.common import union_all
from tickloom.operators.windows import CONTEXT_LENGTH
from tickloom.queries.snapshot import create_warehouse, read_series
from tickloom.session import concurrently
from tickloom.sources.inputs import read_table

WEEK = 7

# Moving average weights that increase linearly from the oldest value to the newest and sum to 1.
RISING_WEIGHTS = tuple(
    position / sum(range(CONTEXT_LENGTH + 1))
    for position in range(1, CONTEXT_LENGTH + 1)
)


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 1, 5 and 7 days ahead by repeating each pair's last price."""
    return naive.forecast(read_table(spark, data_dir, "daily_series"))


def forecast_linear_direct(
    spark: SparkSession, data_dir: str, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Fit a direct multi-step linear model per pair and horizon, and return its forecasts and weights."""
    _report_short_series(
        spark,
        data_dir,
        {
            (linear.MODEL_FAMILY, h): lengths.min_direct_linear_length(training.ctx, h)
            for h in HORIZONS
        },
    )
    return linear.forecast_direct(read_series(spark, data_dir), HORIZONS, training)


def forecast_linear_recursive(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Fit a one-step linear model per pair, and return its recursive `h`-day forecast and weights."""
    _report_short_series(
        spark,
        data_dir,
        {(linear.MODEL_FAMILY, h): lengths.min_training_length(training.ctx)},
    )
    return linear.forecast_recursive(read_series(spark, data_dir), h, training)


def recursive_rollout(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = RISING_WEIGHTS,
    bias: float = 0.01,
    h: int = WEEK,
) -> DataFrame:
    """Forecast every series recursively using a one-step linear model with the given weights and bias."""
    return linear.recursive_rollout(
        read_series(spark, data_dir), weights, bias, h
    ).drop("y_true")


def forecast_lstm(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train a one-step LSTM per pair, and return its recursive `h`-day forecast and in-sample fitted values."""
    return _forecast_recursive_network(spark, data_dir, "lstm", h, training)


def forecast_gru(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Train a one-step GRU per pair, and return its recursive `h`-day forecast and in-sample fitted values."""
    return _forecast_recursive_network(spark, data_dir, "gru", h, training)


def forecast_lstm_direct(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = recurrent.STACKED_TRAINING,
    size: NetworkSize = recurrent.STACKED_SIZE,
) -> DataFrame:
    """Train a stacked LSTM per pair, and return its direct `h`-day forecast and in-sample fitted values."""
    return _forecast_direct_network(spark, data_dir, "lstm", h, training, size)


def forecast_gru_direct(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = recurrent.STACKED_TRAINING,
    size: NetworkSize = recurrent.STACKED_SIZE,
) -> DataFrame:
    """Train a stacked GRU per pair, and return its direct `h`-day forecast and in-sample fitted values."""
    return _forecast_direct_network(spark, data_dir, "gru", h, training, size)


def forecast_lstm_single_window(
    spark: SparkSession,
    data_dir: str,
    h: int = WEEK,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Forecast with the fallback LSTM, trained on each pair's latest unscaled window, and report its training loss."""
    networks = recurrent.train_single_window(read_series(spark, data_dir), h, training)
    create_warehouse(spark, data_dir).report(
        "training_losses", networks.training_losses()
    )
    targets_df = networks.models.select("pair", "target")
    return (
        networks.forecast()
        .join(targets_df, "pair")
        .select("pair", "step", "kst_date", "y_true", "target", "y_pred")
    )


def forecast_arima(spark: SparkSession, data_dir: str, h: int = WEEK) -> DataFrame:
    """Fit ARIMA(1,1,1) per pair, and return its `h`-day forecast and its two parameters."""
    _report_short_series(spark, data_dir, {("arima", h): lengths.ARIMA_MIN_LENGTH})
    return arima.forecast(read_series(spark, data_dir), h)


def forecast_ar_diff(spark: SparkSession, data_dir: str, h: int = WEEK) -> DataFrame:
    """Fit the fallback ARIMA(5,1,0) to each pair's latest 96 prices, and return its forecast and coefficients."""
    return arima.forecast_ar_diff(read_series(spark, data_dir), h)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout errors of the naive last-price baseline, which a trained model should beat."""
    return naive.compute_holdout_errors(read_series(spark, data_dir))


def training_curve(
    spark: SparkSession, data_dir: str, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Return the one-day direct linear model's holdout errors and weights every 20 epochs."""
    return linear.compute_training_curve(
        read_series(spark, data_dir), 1, training
    ).drop("step")


def recurrent_training_curve(
    spark: SparkSession, data_dir: str, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Return the one-step LSTM's and GRU's training and holdout errors every 20 epochs, with holdout predictions."""
    _report_short_series(
        spark,
        data_dir,
        {
            (cell, 1): lengths.min_training_length(training.ctx)
            for cell in recurrent.CELL_TYPES
        },
    )
    return recurrent.training_curve(read_series(spark, data_dir), training=training)


def holdout_predictions(
    spark: SparkSession, data_dir: str, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Return one-step predictions of the linear, LSTM and GRU models on the holdout windows."""
    series_df = read_series(spark, data_dir)

    def run_backtest(model: str) -> DataFrame:
        if model == linear.MODEL_FAMILY:
            predictions_df = linear.backtest(series_df, training)
        else:
            predictions_df = recurrent.train_recursive(
                series_df, model, 1, training
            ).backtest()
        return predictions_df.select(
            "pair", F.lit(model).alias("model"), "kst_date", "spot", "y_pred"
        )

    return union_all(
        concurrently(
            spark,
            [
                partial(run_backtest, model)
                for model in (linear.MODEL_FAMILY, "lstm", "gru")
            ],
        )
    )


def backtest_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,1,1) to the first 80% of each series, and return one-day predictions for the last 20%."""
    return arima.backtest(read_series(spark, data_dir))


def _forecast_recursive_network(
    spark: SparkSession, data_dir: str, cell: str, h: int, training: Training
) -> DataFrame:
    _report_short_series(
        spark, data_dir, {(cell, h): lengths.min_training_length(training.ctx)}
    )
    networks = recurrent.train_recursive(
        read_series(spark, data_dir), cell, h, training
    )
    return (
        networks.forecast()
        .join(networks.fitted().drop("step"), FIT_KEY)
        .select(*FORECAST_COLUMNS, "fitted")
    )


def _forecast_direct_network(
    spark: SparkSession,
    data_dir: str,
    cell: str,
    h: int,
    training: Training,
    size: NetworkSize,
) -> DataFrame:
    _report_short_series(
        spark, data_dir, {(cell, h): lengths.min_training_length(training.ctx, h)}
    )
    networks = recurrent.train_direct(
        read_series(spark, data_dir), cell, h, training, size
    )
    return (
        networks.forecast()
        .join(networks.fitted(), [*FIT_KEY, "step"])
        .select(*FORECAST_COLUMNS, "fitted")
    )


def _report_short_series(
    spark: SparkSession, data_dir: str, needed: Mapping[tuple[str, int], int]
) -> None:
    skipped_df = lengths.too_short(read_table(spark, data_dir, "daily_series"), needed)
    create_warehouse(spark, data_dir).report("skipped_runs", skipped_df)
