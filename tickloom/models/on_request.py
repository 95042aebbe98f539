"""Forecasts for a table of requests, each with its own pair, model and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import BASE_MODELS, DEFAULT_PAIR, bucket_by_horizon
from tickloom.functions.numbers import is_finite
from tickloom.models import arima, lengths, linear, recurrent
from tickloom.models.training import DEFAULT_TRAINING, Training, with_seed
from tickloom.operators.common import union_all
from tickloom.operators.requests import parse_model_label
from tickloom.operators.series import load_series, get_series_lengths, standardise
from tickloom.session import materialise

_SETTING_COLUMNS = ["pair", "base", "ctx", "epochs", "lr"]
_STEP_COLUMNS = ["step", "kst_date", "y_true", "y_pred"]

_NUM_SALTS = 256


def validate_requests(
    requests: DataFrame, daily: DataFrame, defaults: Training = DEFAULT_TRAINING
) -> DataFrame:
    """Fill null settings with defaults, and add `bucket` and `status` columns to each request.

    The status is the first of 'bad_model', 'bad_setting' and 'too_short' that applies, otherwise 'ok'.
    """
    fallbacks = {
        "pair": DEFAULT_PAIR,
        "ctx": defaults.ctx,
        "epochs": defaults.epochs,
        "lr": defaults.lr,
    }
    filled = parse_model_label(
        requests.withColumns(
            {name: F.coalesce(name, F.lit(fallbacks[name])) for name in fallbacks}
        )
    )
    min_length = F.when(F.col("base") == "arima", lengths.ARIMA_MIN_LENGTH).otherwise(
        lengths.min_training_length(F.col("ctx").cast("long"))
    )
    status = (
        F.when(~F.col("base").isin(*BASE_MODELS), "bad_model")
        .when(
            (F.least("horizon", "ctx", "epochs", "lr") <= 0) | ~is_finite("lr"),
            "bad_setting",
        )
        .when(F.zeroifnull("n") < min_length, "too_short")
        .otherwise("ok")
    )
    with_lengths = filled.join(get_series_lengths(daily), "pair", "left")
    return with_lengths.withColumns(
        {"bucket": bucket_by_horizon(F.col("h")), "status": status}
    )


def forecast_requests(
    validated_requests: DataFrame, daily: DataFrame, seed: int = 0
) -> DataFrame:
    """Forecast steps 1 to `horizon` for every request with status 'ok'.

    Requests that differ only in label or horizon share one fit, which is forecast to their maximum horizon.
    """
    ok_requests = validated_requests.filter(F.col("status") == "ok")
    is_arima = F.col("base") == "arima"
    is_linear = F.col("base") == linear.MODEL_FAMILY
    max_horizon = F.max("horizon").alias("steps")
    series = load_series(daily)

    fits = with_seed(
        ok_requests.filter(~is_arima)
        .groupBy(*_SETTING_COLUMNS)
        .agg(max_horizon)
        .withColumn("h", F.lit(1)),
        seed,
    )
    observations = materialise(
        _replicate_series_per_fit(standardise(series, "train"), fits)
    )
    forecasts = [
        linear.fit_and_predict_recursive(observations.filter(is_linear)),
        recurrent.train(observations.filter(~is_linear)).forecast(),
    ]
    non_arima_results = ok_requests.join(
        union_all(df.select(*_SETTING_COLUMNS, *_STEP_COLUMNS) for df in forecasts),
        _SETTING_COLUMNS,
    )

    arima_pairs = ok_requests.filter(is_arima).groupBy("pair", "base").agg(max_horizon)
    arima_models = arima.fit(series.join(arima_pairs, "pair", "left_semi")).join(
        arima_pairs, "pair"
    )
    arima_forecasts = arima.predict(arima_models, F.col("steps")).select(
        "pair", "base", *_STEP_COLUMNS
    )

    return non_arima_results.unionByName(
        ok_requests.join(arima_forecasts, ["pair", "base"])
    ).filter(F.col("step") <= F.col("horizon"))


def _replicate_series_per_fit(scaled: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each fit to its pair's series, salting the join key to spread heavily requested pairs across tasks.

    Each series is replicated only to the salt values that its fits use.
    """
    salted = fits.withColumn("salt", F.pmod(F.xxhash64(*_SETTING_COLUMNS), _NUM_SALTS))
    return (
        scaled.join(salted.select("pair", "salt").distinct(), "pair")
        .join(salted, ["pair", "salt"])
        .drop("salt")
    )
