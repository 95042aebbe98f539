"""Sliding training windows over row-numbered series.

Window `i` (1-based) has observations `i` to `i + ctx - 1` as input and the next `h` as targets. It is
stored on the row of its first target, whose date is the window's `target_date`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import HORIZONS
from tickloom.functions.vectors import collect_ordered_list
from tickloom.operators.common import explode_literals
from tickloom.operators.series import TRAIN_RATIO, date_ordered_window, train_size

CONTEXT_LENGTH = 96


def window_count(ctx: Column | int, h: Column | int) -> Column:
    """Return the number of complete windows in a series of `n` observations, or a value below 1 if there are none."""
    return F.col("n") - ctx - h + 1


def build_one_step_windows(scaled: DataFrame, ctx: int = CONTEXT_LENGTH) -> DataFrame:
    """Build windows of `ctx` standardised values (`x`) with the next value as the target (`y`)."""
    windows = _with_inputs(scaled, ctx).filter(F.col("i") >= 1)
    return windows.select("pair", "i", "target_date", "x", F.col("z").alias("y"))


def multi_step_windows(
    scaled: DataFrame, ctx: int = CONTEXT_LENGTH, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build windows of `ctx` standardised values (`x`) with the next `h` values as targets (`y`), for each horizon."""
    return _with_targets(scaled, ctx, horizons, "z").select(
        "pair", "h", "i", "target_date", "x", "y"
    )


def build_validation_windows(
    scaled: DataFrame, ctx: int, horizons: Sequence[int]
) -> DataFrame:
    """Return the most recent 20% of windows, with targets (`y`) and the last input (`last_price`) in price units."""
    windows = _with_targets(
        scaled.withColumn("last_price", F.lag("price").over(date_ordered_window())),
        ctx,
        horizons,
        "price",
    )
    validation_windows = windows.filter(
        F.col("i") > train_size(window_count(ctx, F.col("h")))
    )
    return validation_windows.select(
        "pair", "h", "i", "target_date", "x", "y", "last_price", "n", "mu", "sigma"
    )


def chronological_split(
    series: DataFrame,
    ctx: int = CONTEXT_LENGTH,
    horizons: Sequence[int] = HORIZONS,
    ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Label every window 'train' or 'validation', for the recursive scheme and for the direct scheme at each horizon.

    The direct scheme always trains on its first window, even when that is the only one.
    """
    schemes = [("recursive", 1, 0)] + [("direct", h, 1) for h in horizons]
    scheme_structs = [
        F.struct(
            F.lit(scheme).alias("scheme"),
            F.lit(h).alias("h"),
            F.lit(min_train_size).alias("at_least"),
        )
        for scheme, h, min_train_size in schemes
    ]
    i = F.col("obs_no") - ctx
    n_windows = window_count(ctx, F.col("h"))
    split = F.when(
        i <= F.greatest(train_size(n_windows, ratio), "at_least"), "train"
    ).otherwise("validation")
    return (
        series.select("*", F.inline(F.array(*scheme_structs)))
        .filter(i.between(1, n_windows))
        .select(
            "pair",
            "scheme",
            "h",
            i.alias("i"),
            F.col("kst_date").alias("target_date"),
            split.alias("split"),
        )
    )


def get_latest_observations(series: DataFrame, count: Column | int) -> DataFrame:
    """Return the last `count` observations of each series."""
    return series.filter(F.col("obs_no") > F.col("n") - count)


def get_last_context(series: DataFrame, ctx: int = CONTEXT_LENGTH) -> DataFrame:
    """Return each pair's latest `ctx` prices, oldest first. `complete` is false if the pair has fewer."""
    return (
        get_latest_observations(series, ctx)
        .groupBy("pair")
        .agg(
            F.min("kst_date").alias("first_date"),
            F.max("kst_date").alias("last_date"),
            collect_ordered_list("price", "obs_no").alias("x"),
            (F.count("*") == ctx).alias("complete"),
        )
    )


def _with_inputs(scaled: DataFrame, ctx: int) -> DataFrame:
    return scaled.filter(F.col("n") > ctx).withColumns(
        {
            "i": F.col("obs_no") - ctx,
            "target_date": F.col("kst_date"),
            "x": F.collect_list("z").over(date_ordered_window().rowsBetween(-ctx, -1)),
        }
    )


def _with_targets(
    scaled: DataFrame, ctx: int, horizons: Sequence[int], target_col: str
) -> DataFrame:
    """Add inputs, computed once for all horizons, and each horizon's targets as a prefix of the longest horizon's."""
    future_values = F.collect_list(target_col).over(
        date_ordered_window().rowsBetween(0, max(horizons) - 1)
    )
    windows = (
        _with_inputs(scaled, ctx)
        .withColumn("ahead", future_values)
        .withColumn("h", explode_literals(horizons))
    )
    complete_windows = windows.filter(
        F.col("i").between(1, window_count(ctx, F.col("h")))
    )
    return complete_windows.withColumn("y", F.slice("ahead", 1, F.col("h")))
