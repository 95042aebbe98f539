"""Queries for the file archive: contents, missing uploads and retention."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import archive
from tickloom.operators.quotes import quotes_with_fallback
from tickloom.plans import history, maintenance, saving
from tickloom.queries.snapshot import AS_OF, NEXT_RUN_TS, create_warehouse
from tickloom.session import cached
from tickloom.sources.inputs import read_table
from tickloom.sources.inventory import Inventory
from tickloom.sources.warehouse import Warehouse


def archive_forecasts(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Archive the trainer results as CSV in all three layouts, and read the archives back."""
    batches = read_table(spark, data_dir, "forecast_batches")
    return saving.archive_forecasts(
        create_warehouse(spark, data_dir), batches, run_ts
    ).drop("run_date")


def archive_and_score(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Add the trainer results to the archive, and score both existing and new files by lead time."""
    warehouse = create_warehouse(spark, data_dir)
    saving.archive_forecasts(
        warehouse, read_table(spark, data_dir, "forecast_batches"), run_ts, ["full"]
    )
    daily = read_table(spark, data_dir, "daily_series")
    existing = read_table(spark, data_dir, "archive_objects")
    return history.score_archive(warehouse, daily, existing)


def restore_rates(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Add the collected quotes to the existing archive, and restore missing rates from its unexpired files."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    _archive_quotes(warehouse, data_dir)
    return history.restore_rates(
        warehouse, as_of, read_table(spark, data_dir, "archive_objects")
    )


def list_archive(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, pair: str | None = None
) -> DataFrame:
    """List the forecast files in the archive folder for `as_of`."""
    return archive.list_archive(
        read_table(spark, data_dir, "archive_objects"), as_of, pair
    )


def archive_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise the archive's size per day, with each day's status under the 180-day retention policy."""
    return archive.summarise_archive_retention(
        read_table(spark, data_dir, "archive_objects"), as_of
    )


def archive_inventory(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_ts: datetime = NEXT_RUN_TS,
) -> DataFrame:
    """Add the collected quotes and trainer results to the existing archive, and return the full inventory."""
    entries = archive.with_retention_status(
        _build_inventory(spark, data_dir, run_ts).read(), as_of
    )
    return entries.select(
        "object_key",
        "folder_date",
        "is_new",
        "modified_ts",
        "header",
        "n_rows",
        "size_bytes",
        "status",
    )


def inventory_of_day(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_ts: datetime = NEXT_RUN_TS,
    pair: str | None = None,
) -> DataFrame:
    """List existing and new forecast files with their row counts, read from the inventory partition for `as_of`."""
    entries = _build_inventory(spark, data_dir, run_ts).read(as_of, pair)
    return archive.list_archive(entries, as_of, pair, "is_new", "n_rows").drop(
        "size_bytes"
    )


def expired_objects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_ts: datetime = NEXT_RUN_TS,
) -> DataFrame:
    """List the objects past the 180-day retention period, based on each object's `modified_ts` in the inventory."""
    entries = archive.with_retention_status(
        _build_inventory(spark, data_dir, run_ts).read(), as_of
    )
    return entries.filter("status = 'expired'").select(
        "object_key", "is_new", "modified_ts", "age_days", "n_rows"
    )


def read_forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived forecast files of all layouts into a single typed DataFrame."""
    return archive.parse_forecast_history(
        read_table(spark, data_dir, "archive_objects")
    )


def read_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived quote files into a single typed DataFrame."""
    return archive.parse_archived_quotes(read_table(spark, data_dir, "archive_objects"))


def missing_uploads(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the stored forecast runs from `as_of` whose archive file is missing or empty."""
    forecasts = read_table(spark, data_dir, "forecasts")
    objects = read_table(spark, data_dir, "archive_objects")
    return archive.find_missing_uploads(forecasts, objects, as_of)


def daily_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = archive.RETENTION_DAYS,
    pair: str | None = None,
) -> DataFrame:
    """Publish and export the daily closes, classify archive objects as kept or expired, and count all four outputs."""
    rates = read_table(spark, data_dir, "rates")
    objects = read_table(spark, data_dir, "archive_objects")
    return maintenance.daily_maintenance(
        create_warehouse(spark, data_dir), rates, objects, as_of, days, pair
    )


def _build_inventory(spark: SparkSession, data_dir: str, run_ts: datetime) -> Inventory:
    warehouse = create_warehouse(spark, data_dir)
    warehouse.inventory().adopt(read_table(spark, data_dir, "archive_objects"))
    _archive_quotes(warehouse, data_dir)
    saving.archive_by_trainer(
        warehouse, read_table(spark, data_dir, "forecast_batches"), run_ts
    )
    return warehouse.inventory()


def _archive_quotes(warehouse: Warehouse, data_dir: str) -> None:
    runs, files = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("collector_runs", "quote_files")
    )
    with cached(quotes_with_fallback(runs, files)) as quotes:
        warehouse.quote_archive().write(quotes)
