"""Transformations for the rate table, including aggregation to one closing price per pair and day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import DEFAULT_PAIR
from tickloom.functions.times import instant, local_date, seoul_midnight
from tickloom.operators.deliveries import value_after_upsert
from tickloom.operators.merge import get_latest_per_key
from tickloom.schemas import DAY_KEY, RATE_KEY


def with_tick_order(ticks: DataFrame) -> DataFrame:
    """Add a numeric sort key that orders ticks by `ts`, then `seq`. Unlike a struct, it allows hash aggregation."""
    return ticks.withColumn(
        "tick_order",
        F.unix_micros("ts").cast("decimal(18,0)") * Decimal(2**64) + F.col("seq"),
    )


def tick_by_order(agg_func: Callable[[str, str], Column]) -> Column:
    """Return the (ts, seq, price) struct of a group's first tick with `F.min_by`, or its last with `F.max_by`."""
    return F.struct(
        *[agg_func(name, "tick_order").alias(name) for name in ("ts", "seq", "price")]
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the tick with the highest `seq` per timestamp and pair, and count the key's input lines as `n_lines`."""
    return get_latest_per_key(ticks, RATE_KEY, "seq", F.count("*").alias("n_lines"))


def get_rate_changes(outcomes: DataFrame) -> DataFrame:
    """Return the current and previous price per key, given the `classify_upserts` output for deduplicated ticks."""
    price = value_after_upsert("price")
    old_price = F.col("old.price")
    outcome = (
        F.when(old_price.isNull(), "inserted")
        .when(old_price == price, "unchanged")
        .otherwise("updated")
    )
    price_cols = price.alias("price"), old_price.alias("old_price")
    return outcomes.select(*RATE_KEY, *price_cols, "n_lines", outcome.alias("outcome"))


def daily_latest(rates: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Return the latest tick per pair and day, in Seoul time unless `time_zone` is given.

    A partial hash aggregate reduces ticks to days before the shuffle, so high-volume pairs do not cause skew.
    """
    return rates.groupBy(local_date("ts", time_zone).alias("kst_date"), "pair").agg(
        F.max_by("price", "ts").alias("price"), F.max("ts").alias("ts")
    )


def get_closing_ticks(ticks: DataFrame) -> DataFrame:
    """Like `daily_latest`, but for ticks that may share a timestamp. The highest `seq` breaks ties."""
    grouped = with_tick_order(ticks).groupBy(local_date("ts").alias("kst_date"), "pair")
    return grouped.agg(tick_by_order(F.max_by).alias("close")).select(
        *DAY_KEY, "close.*"
    )


def get_recent_closes(rates: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return the closes from `days` days before `as_of` onwards. Filters on `ts` to allow predicate pushdown."""
    return daily_latest(
        rates.filter(
            F.col("ts") >= instant(seoul_midnight(as_of - timedelta(days=days)))
        )
    )


def daily_avg_price(closes: DataFrame, pair: str = DEFAULT_PAIR) -> DataFrame:
    """Compute the unweighted mean close per day across all pairs, and for `pair` alone as `pair_price`."""
    price = F.col("price").cast("double")
    return closes.groupBy("kst_date").agg(
        F.count("*").alias("n_pairs"),
        (F.sum("price").cast("double") / F.count("*")).alias("avg_price"),
        F.avg(F.when(F.col("pair") == pair, price)).alias("pair_price"),
    )


def classify_series_changes(daily: DataFrame, closes: DataFrame) -> DataFrame:
    """Convert closes to daily table rows, each marked 'inserted' or 'updated'."""
    existing_keys = daily.select(*DAY_KEY, F.lit("updated").alias("outcome"))
    return closes.join(existing_keys, list(DAY_KEY), "left").select(
        *DAY_KEY,
        F.col("price").cast("double"),
        F.coalesce("outcome", F.lit("inserted")).alias("outcome"),
    )


def rates_enriched(
    rates: DataFrame, features: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Left-join each tick to its indicators and point prediction on the exact timestamp (not an as-of join)."""
    return (
        rates.join(features, "ts", "left")
        .join(predictions, "ts", "left")
        .select("ts", "price", "dollar_index", "nasdaq", "us10y", "gold", "pred_price")
    )
