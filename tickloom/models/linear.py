"""Linear forecasters: affine maps from a standardised context window to the values that follow it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import HORIZONS
from tickloom.functions.vectors import affine, rollout
from tickloom.models import lengths
from tickloom.models.linear_fit import fit
from tickloom.models.training import (
    DEFAULT_TRAINING,
    FIT_KEY,
    FORECAST_COLUMNS,
    REPORT_EVERY,
    Training,
    as_price,
    get_latest_contexts,
    with_fit_settings,
)
from tickloom.operators.accuracy import validation_metrics
from tickloom.operators.forecast_rows import explode_forecast_steps
from tickloom.operators.series import standardise
from tickloom.operators.windows import build_validation_windows
from tickloom.session import materialise

MODEL_FAMILY = "dlinear"


def build_direct_observations(
    series: DataFrame,
    horizons: Sequence[int],
    training: Training = DEFAULT_TRAINING,
    scaler: str = "full",
) -> DataFrame:
    """Build the observations for one direct fit per pair and horizon, skipping series that are too short."""
    observations = with_fit_settings(
        standardise(series, scaler), MODEL_FAMILY, training, horizons
    )
    return observations.filter(
        F.col("n") >= lengths.min_direct_linear_length(training.ctx, F.col("h"))
    )


def predict_direct(models: DataFrame, observations: DataFrame) -> DataFrame:
    """Apply each step's final-epoch weights and bias to the latest context window."""
    final_models = models.filter(F.col("epoch") == F.col("epochs")).join(
        get_latest_contexts(observations), FIT_KEY
    )
    return final_models.select(
        "pair",
        "h",
        "step",
        F.date_add("last_date", F.col("step")).alias("kst_date"),
        F.col("last_true").alias("y_true"),
        as_price(affine(F.col("x"), F.col("weights"), F.col("bias"))).alias("y_pred"),
        "weights",
        "bias",
    )


def forecast_direct(
    series: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    training: Training = DEFAULT_TRAINING,
    scaler: str = "full",
) -> DataFrame:
    """Train one model per pair and horizon, and predict every day of the horizon at once.

    The default scaler is also fitted on the holdout prices; pass 'train' to validate without this data leakage.
    """
    observations = build_direct_observations(series, horizons, training, scaler)
    return predict_direct(fit(observations), observations)


def build_recursive_observations(
    series: DataFrame,
    steps: int = 1,
    training: Training = DEFAULT_TRAINING,
    scaler: str = "train",
) -> DataFrame:
    """Build the observations for a one-step-ahead fit of each pair that has at least one training window."""
    eligible = series.filter(F.col("n") >= lengths.min_training_length(training.ctx))
    return with_fit_settings(
        standardise(eligible, scaler), MODEL_FAMILY, training, steps=steps
    )


def fit_and_predict_recursive(observations: DataFrame) -> DataFrame:
    """Train one-step-ahead models and forecast recursively for each one's `steps`."""
    return _predict_recursive(
        fit(observations).drop("step").join(get_latest_contexts(observations), FIT_KEY)
    )


def forecast_recursive(
    series: DataFrame,
    steps: int = 7,
    training: Training = DEFAULT_TRAINING,
    scaler: str = "train",
) -> DataFrame:
    """Train one next-day model per pair, and forecast by feeding its predictions back as inputs."""
    forecasts = fit_and_predict_recursive(
        build_recursive_observations(series, steps, training, scaler)
    )
    return forecasts.select(*FORECAST_COLUMNS, "weights", "bias")


def recursive_rollout(
    series: DataFrame, weights: Sequence[float], bias: float, steps: int
) -> DataFrame:
    """Forecast each series with a full context window recursively, using `weights` and `bias` in standardised units."""
    training = Training(ctx=len(weights))
    scaled = standardise(series.filter(F.col("n") >= training.ctx), "train")
    params = {
        "weights": F.lit([float(weight) for weight in weights]),
        "bias": F.lit(float(bias)),
    }
    contexts = get_latest_contexts(
        with_fit_settings(scaled, MODEL_FAMILY, training, steps=steps)
    ).withColumns(params)
    return _predict_recursive(contexts).select(*FORECAST_COLUMNS)


def predict_holdout(
    models: DataFrame, scaled: DataFrame, ctx: int, horizons: Sequence[int] = (1,)
) -> DataFrame:
    """Return each model row's prediction for every holdout window of its series, alongside the actual price."""
    windows = build_validation_windows(scaled, ctx, horizons).join(
        models, ["pair", "h"]
    )
    spot = F.element_at("y", F.col("step"))
    z = affine(F.col("x"), F.col("weights"), F.col("bias"))
    return windows.select(
        *FIT_KEY,
        "epoch",
        "step",
        "target_date",
        "sigma",
        spot.alias("spot"),
        as_price(z).alias("y_pred"),
        # Use mean-centred values: a pegged pair's error is so small that adding it to the price loses it to rounding.
        (z * F.col("sigma") - (spot - F.col("mu"))).alias("error"),
    )


def backtest(series: DataFrame, training: Training = DEFAULT_TRAINING) -> DataFrame:
    """Return one-step-ahead predictions for the holdout windows, always using actual prices as inputs."""
    models = fit(build_recursive_observations(series, training=training))
    predictions = predict_holdout(models, standardise(series, "train"), training.ctx)
    return predictions.select(
        "pair", F.col("target_date").alias("kst_date"), "spot", "y_pred"
    )


def compute_holdout_errors(
    models: DataFrame, series: DataFrame, h: int, ctx: int, scaler: str = "full"
) -> DataFrame:
    """Compute the holdout MSE, MAE and MAPE of direct models, per pair and reported epoch."""
    return validation_metrics(
        predict_holdout(models, standardise(series, scaler), ctx, [h]),
        ["pair", "epoch"],
    )


def compute_training_curve(
    series: DataFrame,
    h: int = 1,
    training: Training = DEFAULT_TRAINING,
    every: int = REPORT_EVERY,
) -> DataFrame:
    """Return the direct model's holdout errors at each reported epoch, with each step's weights and bias at that epoch."""
    models = materialise(fit(build_direct_observations(series, [h], training), every))
    curve = compute_holdout_errors(models, series, h, training.ctx).join(
        models, ["pair", "epoch"]
    )
    return curve.select(
        "pair", "epoch", "step", "mse", "mae", "mape", "weights", "bias"
    )


def _predict_recursive(contexts: DataFrame) -> DataFrame:
    predictions = rollout(F.col("x"), F.col("weights"), F.col("bias"), F.col("steps"))
    return explode_forecast_steps(
        contexts.withColumn("y_pred", F.transform(predictions, as_price))
    )
