"""Daily price series and their standardisation.

The daily table is keyed by pair and date, so a series has at most one row per calendar day regardless of tick
volume: 36,525 rows per century. This bound makes it safe to partition windows by pair, which lets row numbering,
scaling and sliding windows share a single shuffle. Sums run in date order, so results are bit-for-bit reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import EPSILON, is_finite, inverse_zscore, zscore
from tickloom.operators.common import Pairs, filter_pairs

TRAIN_RATIO = 0.8

# 'train' uses the sample standard deviation of the first 80% of a series;
# 'full' uses the population standard deviation of the whole series.
SCALERS = ("full", "train")


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by ascending date."""
    return Window.partitionBy("pair").orderBy("kst_date")


def full_series_window() -> WindowSpec:
    """Return an unbounded window over each pair, with the same sort order as `date_ordered_window`."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def train_size(count: Column, ratio: float = TRAIN_RATIO) -> Column:
    """Return the size of the training split, which takes the oldest of `count` items."""
    return F.floor(count * ratio)


def load_series(daily: DataFrame, pairs: Pairs = None) -> DataFrame:
    """Return each pair's finite prices with a 1-based row number in date order (`obs_no`) and the series length (`n`).

    Missing days are not filled: positions count observations, not calendar days.
    """
    finite_prices = filter_pairs(daily, pairs).filter(is_finite("price"))
    return finite_prices.select(
        "pair",
        "kst_date",
        F.row_number().over(date_ordered_window()).alias("obs_no"),
        F.col("price").cast("double"),
        F.count("*").over(full_series_window()).alias("n"),
    )


def get_series_lengths(daily: DataFrame) -> DataFrame:
    """Count the finite prices of every pair in the table. The count may be 0."""
    return daily.groupBy("pair").agg(F.count_if(is_finite("price")).alias("n"))


def get_series_anchor(daily: DataFrame) -> DataFrame:
    """Return the date and price of each series' last observation (the forecast origin), and the series length."""
    return (
        daily.filter(is_finite("price"))
        .groupBy("pair")
        .agg(
            F.max("kst_date").alias("last_date"),
            F.max_by(F.col("price").cast("double"), "kst_date").alias("last_true"),
            F.count("*").alias("n"),
        )
    )


def fit_full_scaler(daily: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each series. Order is irrelevant, so no sort is needed."""
    finite_prices = daily.filter(is_finite("price"))
    return finite_prices.groupBy("pair").agg(
        F.count("*").alias("n"), *_scaler_stats("full")
    )


def fit_train_scaler(series: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each series' first 80%, if that has at least two prices."""
    stats = series.groupBy("pair", "n", train_size(F.col("n")).alias("n_train")).agg(
        *_scaler_stats("train")
    )
    return stats.filter(F.col("n_train") >= 2)


def standardise(series: DataFrame, scaler: str) -> DataFrame:
    """Add the scaler's `mu` and `sigma` and each price's z-score `z`. Series too short to fit it are dropped."""
    with_stats = series.select(
        "*", *_scaler_stats(scaler, full_series_window())
    ).filter(F.col("sigma").isNotNull())
    return with_stats.withColumn(
        "z", zscore(F.col("price"), F.col("mu"), F.col("sigma"))
    )


def zscore_series(series: DataFrame, scalers: Sequence[str] = SCALERS) -> DataFrame:
    """Return every observation's z-score under each scaler, with its inverse transform as `restored_price`."""
    with_stats = series.select(
        "*",
        *[
            F.struct(*_scaler_stats(name, full_series_window())).alias(name)
            for name in scalers
        ],
    )
    scaler_structs = [
        F.struct(F.lit(name).alias("scaler"), f"{name}.mu", f"{name}.sigma")
        for name in scalers
    ]
    mu, sigma = F.col("mu"), F.col("sigma")
    z = zscore(F.col("price"), mu, sigma)
    return (
        with_stats.select("*", F.inline(F.array(*scaler_structs)))
        .filter(sigma.isNotNull())
        .select(
            "scaler",
            "pair",
            "kst_date",
            "price",
            z.alias("z"),
            inverse_zscore(z, mu, sigma).alias("restored_price"),
        )
    )


def _scaler_stats(
    scaler: str, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return `mu` and `sigma` as aggregate expressions, or as window expressions if `window` is given."""
    if scaler not in SCALERS:
        raise ValueError(f"scaler must be one of {SCALERS}, not {scaler!r}")
    price, stddev_func = F.col("price"), F.stddev_pop
    if scaler == "train":
        price = F.when(F.col("obs_no") <= train_size(F.col("n")), price)
        stddev_func = F.stddev_samp
    aggs = [F.min(price), F.max(price), F.avg(price), stddev_func(price)]
    min_price, max_price, mean, stddev = (
        [agg.over(window) for agg in aggs] if window else aggs
    )
    # A constant series (a pegged pair) has a tiny sigma, which would amplify floating-point error into a visible z.
    is_constant = (min_price == max_price) & stddev.isNotNull()
    mu = F.when(is_constant, min_price).otherwise(mean)
    sigma = F.when(is_constant, 0.0).otherwise(stddev) + EPSILON
    return mu.alias("mu"), sigma.alias("sigma")
