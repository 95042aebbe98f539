"""Drift detection: reconcile published bars and daily closes against the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, interval_start
from tickloom.operators.bars import BAR_WIDTHS, mean_price, build_ohlc_bars
from tickloom.schemas import BAR_KEY, BARS

DRIFT_KEY = ["width", *BAR_KEY]
_MEASURE_COLUMNS = [name for name in BARS.names if name not in BAR_KEY]


def bar_drift(
    rates: DataFrame, published_bars: DataFrame, closes: DataFrame
) -> DataFrame:
    """Recompute bars of every width from `rates` and return those that have drifted, labelled by `problem`:

    - 'missing': the bar is not published;
    - 'stale': the published values differ. Averages use exact sums, so rounding never causes a mismatch;
    - 'close': the daily bar matches, but its close is missing, older than its last tick or has a different price. A
      newer close is not flagged, because the close stream may be ahead of the rate table.

    `ts` is the time of the bar's last tick; `old_close_price` and `old_n_ticks` are the published values. Rates are
    never deleted, so orphaned bars are not checked. Ticks are pre-aggregated before one shuffle that both joins reuse.
    """
    expected_bars = build_ohlc_bars(
        rates,
        tuple(BAR_WIDTHS),
        F.sum("price").alias("price_sum"),
        F.max("ts").alias("ts"),
    )
    # Use explode: Spark would drop a plain literal from the join key and reshuffle every bar by the remaining columns.
    daily_key = (
        F.explode(F.lit(["1d"])).alias("width"),
        "pair",
        interval_start("ts", DAY).alias("bar_start"),
    )
    joined = (
        expected_bars.withColumn("avg_price", mean_price())
        .join(
            published_bars.select(*DRIFT_KEY, F.struct(*_MEASURE_COLUMNS).alias("old")),
            DRIFT_KEY,
            "left",
        )
        .join(
            closes.select(*daily_key, F.struct("ts", "price").alias("close")),
            DRIFT_KEY,
            "left",
        )
    )
    old, close = F.col("old"), F.col("close")
    is_same_tick = (close["ts"] == F.col("ts")) & (
        close["price"] == F.col("close_price")
    )
    problem = (
        F.when(old.isNull(), "missing")
        .when(old != F.struct(*_MEASURE_COLUMNS), "stale")
        .when(
            (F.col("width") == "1d")
            & (close.isNull() | ~(is_same_tick | (close["ts"] > F.col("ts")))),
            "close",
        )
    )
    published_cols = [
        old[name].alias(f"old_{name}") for name in ("close_price", "n_ticks")
    ]
    return joined.select(
        *DRIFT_KEY, problem.alias("problem"), "ts", *published_cols
    ).dropna(subset="problem")
