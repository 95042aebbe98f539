"""OHLC and average price bars. All aggregates support partial aggregation, so skewed pairs shuffle little data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, interval_start, local_date
from tickloom.operators.rates import tick_by_order, with_tick_order
from tickloom.schemas import BAR_KEY

BAR_WIDTHS = {"1m": MINUTE, "5m": 5 * MINUTE, "1d": DAY}


def build_ohlc_bars(
    rates_df: DataFrame, widths: Sequence[str] = ("1m", "5m"), *extra_aggs: Column
) -> DataFrame:
    """Build bars of several widths, plus any `extra_aggs`, in a single scan. Intervals with no ticks are omitted."""
    intervals = [
        F.struct(
            F.lit(width).alias("width"),
            interval_start("ts", BAR_WIDTHS[width]).alias("bar_start"),
        )
        for width in widths
    ]
    return (
        rates_df.select("*", F.inline(F.array(*intervals)))
        .groupBy("width", *BAR_KEY)
        .agg(*_bar_aggregations(), *extra_aggs)
    )


def build_daily_bars(rates_df: DataFrame) -> DataFrame:
    """Build one bar per pair and calendar day in Seoul time."""
    return rates_df.groupBy("pair", local_date("ts").alias("kst_date")).agg(
        *_bar_aggregations()
    )


def _bar_aggregations() -> list[Column]:
    return [
        F.min_by("price", "ts").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "ts").alias("close_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.count("*").alias("n_ticks"),
    ]


def build_partial_bars(ticks_df: DataFrame, interval: Column) -> DataFrame:
    """Build partial bars that `roll_up` can merge. Ticks with the same timestamp are ordered by `seq`."""
    return (
        with_tick_order(ticks_df)
        .groupBy("pair", interval)
        .agg(
            tick_by_order(F.min_by).alias("first_tick"),
            tick_by_order(F.max_by).alias("last_tick"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.sum("price").alias("price_sum"),
            F.count("*").alias("n_ticks"),
        )
    )


def finalise_bars(partial_bars_df: DataFrame) -> DataFrame:
    """Convert partial bars to the output schema."""
    return partial_bars_df.select(
        *BAR_KEY,
        F.col("first_tick.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_tick.price").alias("close_price"),
        mean_price(),
        "n_ticks",
    )


def ticks_to_aggregates(rates_df: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick aggregate that can be passed to `roll_up`."""
    names = ("open_price", "high_price", "low_price", "close_price", "price_sum")
    price_columns = [F.col("price").alias(name) for name in names]
    return rates_df.select(
        "pair",
        F.col("ts").alias("bar_start"),
        *price_columns,
        F.lit(1).alias("n_ticks"),
    )


def get_distinct_intervals(ticks_df: DataFrame, width: timedelta) -> DataFrame:
    """Return the distinct `(pair, bar_start)` intervals that contain at least one tick."""
    return ticks_df.select(
        "pair", interval_start("ts", width).alias("bar_start")
    ).distinct()


def roll_up(
    aggregates_df: DataFrame, width: timedelta, intervals_df: DataFrame | None = None
) -> DataFrame:
    """Roll up finer-grained aggregates to `width`.

    If `intervals_df` is given, rows outside its `(pair, bar_start)` intervals are filtered out before aggregation.
    """
    measures = {
        "first_tick": F.min("first_tick"),
        "last_tick": F.max("last_tick"),
        "ts": F.max("ts"),
        "open_price": F.min_by("open_price", "part_start"),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "close_price": F.max_by("close_price", "part_start"),
        "price_sum": F.sum("price_sum"),
        "n_ticks": F.sum("n_ticks"),
    }
    binned_df = aggregates_df.withColumns(
        {
            "part_start": F.col("bar_start"),
            "bar_start": interval_start("bar_start", width),
        }
    )
    grouped = (
        binned_df
        if intervals_df is None
        else binned_df.join(intervals_df, list(BAR_KEY), "left_semi")
    ).groupBy(*BAR_KEY)
    return grouped.agg(
        *[
            measure.alias(name)
            for name, measure in measures.items()
            if name in aggregates_df.columns
        ]
    )


def finalise_aggregates(aggregates_df: DataFrame, width: str) -> DataFrame:
    """Convert stored aggregates to the output schema."""
    return aggregates_df.select(
        F.lit(width).alias("width"), *BAR_KEY, "close_price", mean_price(), "n_ticks"
    )


def mean_price() -> Column:
    """Compute `avg_price` from a bar's exact price sum and tick count."""
    return (F.col("price_sum").cast("double") / F.col("n_ticks")).alias("avg_price")
