"""Training settings, and the blocks of windows used to train and score models.

A fit is one model for one pair under one set of settings. Settings are stored as columns, so a single job can train
fits with different settings in parallel. "Observations" are standardised series rows that include those columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.numbers import inverse_zscore
from tickloom.functions.vectors import collect_ordered_list
from tickloom.operators.common import explode_literals
from tickloom.operators.series import train_size
from tickloom.operators.windows import (
    CONTEXT_LENGTH,
    get_latest_observations,
    window_count,
)

# `base` is the model family and `h` the number of values that the model predicts at once.
FIT_KEY = ["pair", "base", "ctx", "h", "epochs", "lr", "seed"]

FORECAST_COLUMNS = ["pair", "step", "kst_date", "y_true", "y_pred"]

# Maximum windows per block for linear models. Partial sums are aggregated across the blocks of a series.
WINDOWS_PER_BLOCK = 8192

# Interval, in epochs, at which a model's error is reported.
REPORT_EVERY = 20


@dataclass(frozen=True)
class Training:
    """Context length, number of full-batch Adam steps, learning rate and weight initialisation seed."""

    ctx: int = CONTEXT_LENGTH
    epochs: int = 200
    lr: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(0 < value < math.inf for value in (self.ctx, self.epochs, self.lr)):
            raise ValueError(f"ctx, epochs and lr must be positive and finite: {self}")


DEFAULT_TRAINING = Training()


def with_fit_settings(
    scaled_df: DataFrame,
    base: str,
    config: Training,
    outputs: Sequence[int] = (1,),
    steps: int = 1,
) -> DataFrame:
    """Add settings columns for one fit per pair and output size in `outputs`, to be applied `steps` times in a row."""
    settings = {
        "base": base,
        "ctx": config.ctx,
        "epochs": config.epochs,
        "lr": float(config.lr),
        "steps": steps,
    }
    configured_df = scaled_df.withColumns(
        {name: F.lit(value) for name, value in settings.items()}
    )
    return with_seed(
        configured_df.withColumn("h", explode_literals(outputs)), config.seed
    )


def with_seed(df: DataFrame, seed: int) -> DataFrame:
    """Derive each fit's seed from its pair and model family, so runs are reproducible and independent of other pairs.

    If a pair has several series, `pair` is a struct with a `name` field, and all of its series share the same seed.
    """
    pair_column = (
        "pair.name" if isinstance(df.schema["pair"].dataType, StructType) else "pair"
    )
    return df.withColumn(
        "seed", F.xxhash64(F.lit(seed).cast("long"), pair_column, "base")
    )


def group_by_fit(observations_df: DataFrame) -> DataFrame:
    """Aggregate to one row per fit, with its sorted `days` and the slice `z` covered by its training windows."""
    days = F.sort_array(F.collect_list(F.struct("kst_date", "price", "z")))
    train_length = train_size(_window_count()) + F.col("ctx") + F.col("h") - 1
    fits_df = observations_df.groupBy(*FIT_KEY, "steps", "mu", "sigma", "n").agg(
        days.alias("days")
    )
    return fits_df.withColumn("z", F.slice("days.z", 1, train_length.cast("int"))).drop(
        "n"
    )


def build_training_blocks(
    observations_df: DataFrame, size: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Split the oldest 80% of each fit's windows (`n_windows` in total) into blocks of up to `size` windows.

    Each row holds the slice `z` of the series that its windows cover, so a value is shuffled once per block rather
    than once per window. Adjacent blocks overlap.
    """
    n_windows = train_size(_window_count())
    first_window = F.greatest(F.lit(0), F.col("obs_no") - F.col("ctx") - F.col("h"))
    last_window = F.least(n_windows, F.col("obs_no")) - 1
    return (
        observations_df.filter(first_window <= last_window)
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(first_window / size), F.floor(last_window / size))
            ),
        )
        .groupBy(*FIT_KEY, "block", n_windows.alias("n_windows"))
        .agg(collect_ordered_list("z", "obs_no").alias("z"))
    )


def get_latest_contexts(observations_df: DataFrame) -> DataFrame:
    """Return each fit's latest `ctx` values as `x`, with the columns needed to date and unscale a forecast."""
    return (
        get_latest_observations(observations_df, F.col("ctx"))
        .groupBy(*FIT_KEY, "steps", "mu", "sigma")
        .agg(
            F.max("kst_date").alias("last_date"),
            F.max_by("price", "kst_date").alias("last_true"),
            collect_ordered_list("z", "obs_no").alias("x"),
        )
    )


def as_price(z: Column) -> Column:
    """Convert a standardised value back to price units using the row's `mu` and `sigma`."""
    return inverse_zscore(z, F.col("mu"), F.col("sigma"))


def _window_count() -> Column:
    return window_count(F.col("ctx"), F.col("h"))
