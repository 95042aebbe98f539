"""Minimum series lengths for each model type. Shorter series are skipped and reported."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import get_series_lengths

ARIMA_MIN_LENGTH = 10

# Number of prices the direct linear model requires in addition to one window.
DIRECT_MARGIN = 30


def min_training_length(ctx: Column | int, outputs: int = 1) -> Column | int:
    """Return the series length that yields two windows, the minimum that leaves one for training."""
    return ctx + outputs + 1


def min_direct_linear_length(ctx: int, h: Column | int) -> Column | int:
    """Return the series length that yields 31 windows."""
    return h + ctx + DIRECT_MARGIN


def eligible_series(
    daily: DataFrame, min_lengths: Mapping[tuple[str, int], int]
) -> DataFrame:
    """Flag whether each pair's length `n` meets the minimum for each `(model, horizon)` in `min_lengths`."""
    requirements = [
        F.struct(
            F.lit(base).alias("base"),
            F.lit(h).alias("h"),
            F.lit(length).alias("n_needed"),
        )
        for (base, h), length in min_lengths.items()
    ]
    pairs = get_series_lengths(daily).select(
        "pair", "n", F.inline(F.array(*requirements))
    )
    return pairs.select(
        "pair",
        "base",
        "h",
        "n",
        "n_needed",
        (F.col("n") >= F.col("n_needed")).alias("eligible"),
    )


def too_short(
    daily: DataFrame, min_lengths: Mapping[tuple[str, int], int]
) -> DataFrame:
    """Return the skipped runs with their actual and required series lengths."""
    return (
        eligible_series(daily, min_lengths).filter(~F.col("eligible")).drop("eligible")
    )
