"""Queries that prepare the daily series for modelling: indexing, standardisation and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.labels import HORIZONS
from tickloom.models import lengths, linear
from tickloom.operators import series, windows
from tickloom.operators.common import Pairs
from tickloom.queries.snapshot import read_series
from tickloom.sources.inputs import read_table


def load_series(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Return each pair's finite daily prices, numbered in date order."""
    return read_series(spark, data_dir, pairs).drop("n")


def series_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last date, last price and length of each series."""
    return series.get_series_anchor(read_table(spark, data_dir, "daily_series"))


def eligible_series(
    spark: SparkSession, data_dir: str, ctx: int = windows.CONTEXT_LENGTH
) -> DataFrame:
    """Flag which series are long enough for the direct linear model at each horizon."""
    min_lengths = {
        (linear.MODEL_FAMILY, h): lengths.min_direct_linear_length(ctx, h)
        for h in HORIZONS
    }
    return lengths.eligible_series(
        read_table(spark, data_dir, "daily_series"), min_lengths
    ).drop("base")


def scaler_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recursive models' standard scaler to the first 80% of each series."""
    return series.fit_train_scaler(read_series(spark, data_dir))


def scaler_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the direct linear model's standard scaler to each full series."""
    return series.fit_full_scaler(read_table(spark, data_dir, "daily_series"))


def zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price's z-score under both scalers, along with its inverse transform."""
    return series.zscore_series(read_series(spark, data_dir))


def one_step_windows(
    spark: SparkSession, data_dir: str, ctx: int = windows.CONTEXT_LENGTH
) -> DataFrame:
    """Build the recursive models' samples: a standardised context window and the next value."""
    return windows.build_one_step_windows(
        series.standardise(read_series(spark, data_dir), "train"), ctx
    )


def multi_step_windows(
    spark: SparkSession, data_dir: str, ctx: int = windows.CONTEXT_LENGTH
) -> DataFrame:
    """Build the direct model's samples: a standardised context window and the next 1, 5 or 7 values."""
    return windows.multi_step_windows(
        series.standardise(read_series(spark, data_dir), "full"), ctx
    )


def chronological_split(
    spark: SparkSession, data_dir: str, ctx: int = windows.CONTEXT_LENGTH
) -> DataFrame:
    """Assign each window to the training or validation split in chronological order."""
    return windows.chronological_split(read_series(spark, data_dir), ctx)


def last_context(
    spark: SparkSession, data_dir: str, ctx: int = windows.CONTEXT_LENGTH
) -> DataFrame:
    """Return each pair's latest context window of prices, which is the input to its forecast."""
    return windows.get_last_context(read_series(spark, data_dir), ctx)
