"""Forecast accuracy against subsequently observed prices. The stored `y_true` is never used as ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.labels import base_model
from tickloom.functions.numbers import EPSILON, is_finite, percentage_error
from tickloom.operators.dashboard import get_spot_prices
from tickloom.operators.forecast_rows import deduplicate_forecasts
from tickloom.operators.median import exact_median
from tickloom.schemas import DAY_KEY, FORECAST_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_forecast_errors(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the absolute, squared and percentage error of every finite forecast with a finite spot price."""
    joined_df = _join_spot_prices(
        deduplicate_forecasts(forecasts_df.filter(is_finite("y_pred"))), daily_df
    )
    abs_error = F.abs(F.col("y_pred") - F.col("spot"))
    return joined_df.select(
        *FORECAST_KEY,
        "y_pred",
        "spot",
        abs_error.alias("abs_error"),
        (abs_error * abs_error).alias("sq_error"),
        percentage_error(F.col("y_pred"), F.col("spot")).alias("pct_error"),
    )


def compute_model_accuracy(errors_df: DataFrame) -> DataFrame:
    """Compute MAE and MAPE per bucket, pair and model. Days with a zero price count towards the MAE only."""
    return errors_df.groupBy("bucket", "pair", "model").agg(
        F.count("*").alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg("pct_error").alias("mape"),
    )


def rank_models(errors_df: DataFrame) -> DataFrame:
    """Rank each bucket's model families by their MAPE averaged over pairs, so that all pairs are weighted equally."""
    family_key = ["bucket", "base"]
    pair_mape_df = (
        errors_df.filter(F.col("spot") != 0)
        .groupBy("bucket", base_model(F.col("model")).alias("base"), "pair")
        .agg(F.avg("pct_error").alias("mape"))
    )
    means_df = pair_mape_df.groupBy(*family_key).agg(
        F.count("*").alias("n_pairs"), F.avg("mape").alias("mean_mape")
    )
    medians_df = exact_median(pair_mape_df, family_key, "mape").withColumnRenamed(
        "median", "median_mape"
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy("mean_mape", "base")
    )
    return means_df.join(medians_df, family_key).withColumn("place", rank)


def compute_error_quantiles(errors_df: DataFrame) -> DataFrame:
    """Compute approximate median and tail percentage errors per bucket and model using mergeable sketches."""
    percentiles = F.percentile_approx(
        "pct_error", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [percentiles[idx].alias(name) for idx, name in enumerate(QUANTILES)]
    return (
        errors_df.filter(F.col("spot") != 0)
        .groupBy("bucket", "model")
        .agg(F.count("*").alias("n"), *quantiles)
    )


def compute_accuracy_by_lead_time(
    history_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Compute the MAPE of archived forecasts by model and lead time, alongside a naive last-price baseline."""
    spot = F.col("spot")
    joined_df = _join_spot_prices(
        history_df.filter(F.col("y_pred").isNotNull()), daily_df
    ).filter(spot != 0)
    return joined_df.groupBy(
        "model", F.datediff("kst_date", "run_date").alias("lead_days")
    ).agg(
        F.count("*").alias("n"),
        F.avg(percentage_error(F.col("y_pred"), spot)).alias("mape"),
        F.count("y_true").alias("n_naive"),
        F.avg(percentage_error(F.col("y_true"), spot)).alias("naive_mape"),
    )


def validation_metrics(scored_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate held-out predictions into MSE, MAE and MAPE per group.

    Expects one row per window and `step`, with its `error`, `spot` and the series' `sigma`. The MSE is in
    standardised units, like the training loss; `error` and the MAE are in price units.
    """
    error = F.col("error")
    return scored_df.groupBy(*group_columns).agg(
        F.count_if(F.col("step") == 1).alias("n_windows"),
        F.avg(F.pow(error / F.col("sigma"), 2)).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        (100 * F.avg(F.abs(F.try_divide(error, F.col("spot") + EPSILON)))).alias(
            "mape"
        ),
    )


def _join_spot_prices(predictions_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    return predictions_df.join(
        get_spot_prices(daily_df).filter(is_finite("spot")), list(DAY_KEY)
    )
