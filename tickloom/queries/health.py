"""Health checks for the stored forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.labels import STANDARD_BUCKETS
from tickloom.operators import health
from tickloom.plans.health_report import check_health
from tickloom.queries.snapshot import AS_OF, create_warehouse
from tickloom.sources.inputs import read_table


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per pair in the daily, five-day and seven-day buckets."""
    return health.table_counts(read_table(spark, data_dir, "forecasts"))


def horizon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range per model in the five- and seven-day buckets, across all pairs."""
    return health.horizon_counts(read_table(spark, data_dir, "forecasts"))


def model_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range per bucket, pair and model."""
    return health.model_spans(read_table(spark, data_dir, "forecasts")).drop(
        "last_run_ts"
    )


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recently written forecasts per bucket and pair."""
    return health.recent_runs(read_table(spark, data_dir, "forecasts"), limit)


def show_forecasts(
    spark: SparkSession,
    data_dir: str,
    buckets: Sequence[str] = STANDARD_BUCKETS,
    pair: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the forecasts with the latest target dates per bucket and pair."""
    return health.show_forecasts(
        read_table(spark, data_dir, "forecasts"), buckets, pair, limit
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forecast keys that occur more than once."""
    return health.duplicate_keys(read_table(spark, data_dir, "forecasts"))


def forecast_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which models have a one-day forecast for each pair on each of the last 14 days."""
    return health.forecast_coverage(read_table(spark, data_dir, "forecasts"), as_of)


def model_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, pair: str | None = None
) -> DataFrame:
    """Return the last write time and recent row count of one-day forecasts per pair and model."""
    return health.model_freshness(read_table(spark, data_dir, "forecasts"), as_of, pair)


def forecast_health_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, pair: str | None = None
) -> DataFrame:
    """Write all seven sections of the health report, and return the per-pair summary."""
    forecasts = read_table(spark, data_dir, "forecasts")
    objects = read_table(spark, data_dir, "archive_objects")
    return check_health(
        create_warehouse(spark, data_dir), forecasts, objects, as_of, pair
    ).summary
