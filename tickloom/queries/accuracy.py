"""Accuracy metrics for stored and archived forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import accuracy
from tickloom.operators.archive import parse_forecast_history
from tickloom.sources.inputs import read_table


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of each stored forecast that has an observed price for its target date."""
    forecasts = read_table(spark, data_dir, "forecasts")
    daily = read_table(spark, data_dir, "daily_series")
    return accuracy.compute_forecast_errors(forecasts, daily)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and MAPE per bucket, pair and model."""
    return accuracy.compute_model_accuracy(forecast_errors(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the base models in each bucket by mean MAPE across pairs, lowest first."""
    return accuracy.rank_models(forecast_errors(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of each model's percentage errors."""
    return accuracy.compute_error_quantiles(forecast_errors(spark, data_dir))


def accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived forecasts by lead time in days, alongside a naive last-price baseline."""
    history = parse_forecast_history(read_table(spark, data_dir, "archive_objects"))
    return accuracy.compute_accuracy_by_lead_time(
        history, read_table(spark, data_dir, "daily_series")
    )
