"""Dashboard views over the stored forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import dashboard
from tickloom.plans import catalog
from tickloom.queries.snapshot import AS_OF, generate_database_name, create_warehouse
from tickloom.sources.inputs import read_table
from tickloom.sources.warehouse import CORE_TABLES


def latest_run(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the upcoming five- and seven-day forecasts from the latest run per bucket and pair."""
    return dashboard.latest_run(read_table(spark, data_dir, "forecasts"), as_of)


def latest_run_per_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the upcoming five- and seven-day forecasts from the latest run per bucket, pair and model."""
    return dashboard.get_latest_run_per_model(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def latest_pivot_h5(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot each pair's latest five-day run to one column per model."""
    return dashboard.pivot_latest_run(
        read_table(spark, data_dir, "forecasts"), as_of, "h5"
    )


def latest_pivot_h7(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot each pair's latest seven-day run to one column per model."""
    return dashboard.pivot_latest_run(
        read_table(spark, data_dir, "forecasts"), as_of, "h7"
    )


def latest_pivot_per_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot each model's latest five- and seven-day runs to one column per model."""
    return dashboard.pivot_latest_run_per_model(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def list_latest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List each pair's latest five- and seven-day runs, with row numbers ordered by date and model."""
    return dashboard.list_latest_run(read_table(spark, data_dir, "forecasts"), as_of)


def forecast_with_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each one-day forecast to the observed price on its target date."""
    forecasts = read_table(spark, data_dir, "forecasts")
    daily = read_table(spark, data_dir, "daily_series")
    return dashboard.forecast_with_spot(forecasts, daily)


def spot_forecast_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main chart data: the observed price and the four models' one-day forecasts, by pair and date."""
    forecasts = read_table(spark, data_dir, "forecasts")
    daily = read_table(spark, data_dir, "daily_series")
    return dashboard.build_spot_forecast_chart(forecasts, daily)


def forecast_path_shape(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise the spread and drift of each model's latest multi-day forecast."""
    return dashboard.summarise_forecast_paths(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def register_catalog(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the five core tables, register them and the eight views in a new database, and return their row counts."""
    database = generate_database_name()
    catalog.register_catalog(
        create_warehouse(spark, data_dir, *CORE_TABLES), database, as_of
    )
    return catalog.catalog_counts(spark, database)
