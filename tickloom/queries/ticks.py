"""Queries that parse tick lines, update the rates table, and derive daily closes and OHLC bars from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, rates, ticks
from tickloom.plans import loading, maintenance
from tickloom.queries.snapshot import AS_OF, create_warehouse
from tickloom.sources.inputs import read_table


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid tick lines into typed timestamp, pair and price columns."""
    return ticks.parse_ticks(read_table(spark, data_dir, "tick_lines"))


def reject_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid tick lines, each with its rejection reason."""
    quarantine = create_warehouse(spark, data_dir).quarantine("rates")
    return loading.quarantine_lines(
        quarantine, read_table(spark, data_dir, "tick_lines")
    )


def parse_free_form_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ticks rejected only for a non-standard timestamp format, such as a month name or 12-hour time."""
    return ticks.recover_free_form_ticks(read_table(spark, data_dir, "tick_lines"))


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tick lines into the rates table, and return whether each price was inserted, updated or unchanged."""
    table = create_warehouse(spark, data_dir, "rates").rates()
    return loading.backfill_rates(table, read_table(spark, data_dir, "tick_lines"))


def daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each pair and Seoul day."""
    return rates.daily_latest(read_table(spark, data_dir, "rates"))


def refresh_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily closes from the rates table into `daily_series`, the models' input table."""
    table = create_warehouse(spark, data_dir, "daily_series").daily_series()
    return loading.refresh_daily_series(table, read_table(spark, data_dir, "rates"))


def daily_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price chart data: each day's mean close across all pairs, and the USDKRW close."""
    chart_df = rates.daily_avg_price(daily_latest(spark, data_dir), "USDKRW")
    return chart_df.withColumnRenamed("pair_price", "usdkrw_price")


def ohlc_bars_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored ticks into one- and five-minute OHLC bars."""
    return bars.build_ohlc_bars(read_table(spark, data_dir, "rates"), ("1m", "5m"))


def ohlc_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored ticks into one OHLC bar per pair and Seoul day."""
    return bars.build_daily_bars(read_table(spark, data_dir, "rates"))


def rates_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored ticks to the market features and point predictions on timestamp."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("rates", "market_features", "point_predictions")
    ]
    return rates.rates_enriched(*input_dfs)


def export_recent_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the closes of the last 180 days as CSV, and read the export back."""
    return maintenance.export_recent_daily(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, "rates"), as_of
    )
