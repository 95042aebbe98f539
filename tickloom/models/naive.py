"""Naive forecast that repeats the last price: the baseline that every trained model has to beat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import HORIZONS
from tickloom.models import lengths
from tickloom.operators.accuracy import validation_metrics
from tickloom.operators.common import explode_literals
from tickloom.operators.forecast_rows import explode_forecast_steps
from tickloom.operators.series import get_series_anchor, standardise
from tickloom.operators.windows import CONTEXT_LENGTH, build_validation_windows


def forecast(daily: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Repeat each pair's latest finite price for every day of every horizon."""
    anchors = get_series_anchor(daily).withColumn("h", explode_literals(horizons))
    forecasts = explode_forecast_steps(
        anchors.withColumn("y_pred", F.array_repeat("last_true", F.col("h")))
    )
    return forecasts.select("pair", "h", "step", "kst_date", "y_true", "y_pred")


def compute_holdout_errors(
    series: DataFrame, ctx: int = CONTEXT_LENGTH, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the baseline's MSE, MAE and MAPE on the same validation windows as the direct linear model."""
    windows = build_validation_windows(standardise(series, "full"), ctx, horizons)
    targets = windows.filter(
        F.col("n") >= lengths.min_direct_linear_length(ctx, F.col("h"))
    ).select(
        "pair", "h", "sigma", "last_price", F.posexplode("y").alias("place", "spot")
    )
    scored = targets.withColumns(
        {"step": F.col("place") + 1, "error": F.col("last_price") - F.col("spot")}
    )
    return validation_metrics(scored, ["pair", "h"])
