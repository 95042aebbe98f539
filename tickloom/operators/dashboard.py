"""Views for the forecast dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.labels import BASE_MODELS, DAILY_BUCKET, MULTI_DAY_BUCKETS
from tickloom.functions.numbers import is_finite
from tickloom.operators.common import filter_dates, filter_max_per_group
from tickloom.operators.forecast_rows import filter_buckets, deduplicate_forecasts
from tickloom.schemas import DAY_KEY, FORECASTS


def latest_run(
    forecasts_df: DataFrame, as_of: date, buckets: Sequence[str] = MULTI_DAY_BUCKETS
) -> DataFrame:
    """Among forecasts dated `as_of` or later, return those from the latest run per bucket and pair.

    If models write sequentially, only the last model is returned; see `get_latest_run_per_model`.
    """
    return _get_latest_forecasts(forecasts_df, as_of, buckets, ["bucket", "pair"])


def get_latest_run_per_model(
    forecasts_df: DataFrame, as_of: date, buckets: Sequence[str] = MULTI_DAY_BUCKETS
) -> DataFrame:
    """Among forecasts dated `as_of` or later, return those from the latest run per bucket, pair and model."""
    return _get_latest_forecasts(
        forecasts_df, as_of, buckets, ["bucket", "pair", "model"]
    )


def pivot_latest_run(forecasts_df: DataFrame, as_of: date, bucket: str) -> DataFrame:
    """Pivot a bucket's `latest_run` to one column per standard label. Dates with only other labels still get a row."""
    columns = {
        f"yhat_{base}{bucket}": _prediction_for_model(F.lit(base + bucket))
        for base in BASE_MODELS
    }
    grouped = latest_run(forecasts_df, as_of, [bucket]).groupBy(*DAY_KEY)
    return grouped.agg(*[value.alias(name) for name, value in columns.items()]).select(
        "pair", *columns, "kst_date"
    )


def pivot_latest_run_per_model(forecasts_df: DataFrame, as_of: date) -> DataFrame:
    """Pivot each model's latest run to one column per model, for the five- and seven-day buckets."""
    columns = [
        _prediction_for_model(F.concat(F.lit(base), "bucket")).alias(f"yhat_{base}")
        for base in BASE_MODELS
    ]
    return (
        get_latest_run_per_model(forecasts_df, as_of)
        .groupBy("bucket", *DAY_KEY)
        .agg(*columns)
    )


def list_latest_run(forecasts_df: DataFrame, as_of: date) -> DataFrame:
    """Number `latest_run` rows by date and model. Each window partition holds only one deduplicated run of a pair."""
    row_no = F.row_number().over(
        Window.partitionBy("bucket", "pair").orderBy("kst_date", "model")
    )
    return latest_run(forecasts_df, as_of).select(
        "bucket", "pair", row_no.alias("row_no"), "kst_date", "model", "y_pred"
    )


def forecast_with_spot(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each one-day forecast to that day's spot price, which is null until it is observed."""
    one_day_df = deduplicate_forecasts(filter_buckets(forecasts_df, [DAILY_BUCKET]))
    return one_day_df.join(get_spot_prices(daily_df), list(DAY_KEY), "left").select(
        "kst_date", "pair", "model", "y_pred", "spot"
    )


def build_spot_forecast_chart(
    forecasts_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return the spot price and a column for each model's one-day forecast, per pair and forecast date."""
    columns = {
        f"yhat_{base}": _prediction_for_model(F.lit(base)) for base in BASE_MODELS
    }
    grouped = filter_buckets(forecasts_df, [DAILY_BUCKET]).groupBy(*DAY_KEY)
    pivoted_df = grouped.agg(*[value.alias(name) for name, value in columns.items()])
    return pivoted_df.join(get_spot_prices(daily_df), list(DAY_KEY), "left").select(
        *DAY_KEY, "spot", *columns
    )


def summarise_forecast_paths(forecasts_df: DataFrame, as_of: date) -> DataFrame:
    """Summarise each model's latest path. A `spread` near 0 means it is flat; a large `drift_pct` means it diverges."""
    grouped = (
        get_latest_run_per_model(forecasts_df, as_of)
        .filter(is_finite("y_pred"))
        .groupBy("bucket", "pair", "model")
    )
    last_pred = F.max_by("y_pred", "kst_date")
    start_price = F.max_by("y_true", "kst_date")
    return grouped.agg(
        F.count("*").alias("n_days"),
        F.min_by("y_pred", "kst_date").alias("first_pred"),
        last_pred.alias("last_pred"),
        (F.max("y_pred") - F.min("y_pred")).alias("spread"),
        F.when(
            is_finite(start_price),
            F.try_divide(100 * (last_pred - start_price), F.abs(start_price)),
        ).alias("drift_pct"),
    )


def get_spot_prices(daily_df: DataFrame) -> DataFrame:
    """Select the observed daily prices, with `price` renamed to `spot` for joining to forecasts."""
    return daily_df.select(*DAY_KEY, F.col("price").alias("spot"))


def _get_latest_forecasts(
    forecasts_df: DataFrame,
    as_of: date,
    buckets: Sequence[str],
    group_columns: Sequence[str],
) -> DataFrame:
    upcoming_df = filter_dates(filter_buckets(forecasts_df, buckets), as_of).select(
        *FORECASTS.names
    )
    return filter_max_per_group(upcoming_df.distinct(), group_columns, "run_ts")


def _prediction_for_model(label: Column) -> Column:
    return F.max(F.when(F.col("model") == label, F.col("y_pred")))
