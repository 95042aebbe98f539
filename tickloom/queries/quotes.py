"""Queries for daily quotes downloaded from the primary and secondary providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quotes
from tickloom.plans import collection
from tickloom.queries.snapshot import create_warehouse
from tickloom.schemas import VERSION_COLUMNS
from tickloom.session import cached
from tickloom.sources.inputs import read_table


def provider_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs requested by each collector run, with their symbols at both providers."""
    return quotes.provider_symbols(read_table(spark, data_dir, "collector_runs")).drop(
        "run_ts"
    )


def read_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars from every downloaded file, and report files that contain no bars."""
    files_df = read_table(spark, data_dir, "quote_files")
    create_warehouse(spark, data_dir).report(
        "files_without_bars", quotes.files_without_bars(files_df)
    )
    return quotes.quote_history(files_df)


def last_valid_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary provider's quote per file: the last non-null close among its last five bars."""
    return quotes.last_valid_close(read_table(spark, data_dir, "quote_files"))


def last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secondary provider's quote per file: the close of its last bar, even if null."""
    return quotes.last_close(read_table(spark, data_dir, "quote_files"))


def quotes_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a quote for each run and requested pair across retries and providers, with nulls if none is available."""
    selected_df = quotes.quotes_with_fallback(*_read_runs_and_files(spark, data_dir))
    return selected_df.select(
        "run_id", "idx", "pair", "provider", "file_id", "ts", "price"
    )


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector run's status, with counts of pairs served by each provider and pairs missing a quote."""
    runs_df, files_df = _read_runs_and_files(spark, data_dir)
    return quotes.collector_health(
        runs_df, quotes.quotes_with_fallback(runs_df, files_df)
    )


def archive_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every run's quotes as CSV under its Seoul date and time, and read the archive back."""
    archive = create_warehouse(spark, data_dir).quote_archive()
    with cached(
        quotes.quotes_with_fallback(*_read_runs_and_files(spark, data_dir))
    ) as selected_df:
        archive.write(selected_df)
    return archive.read()


def collect_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quote collection over all downloaded files, and return the rates table."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    collection.collect_daily_quotes(warehouse, *_read_runs_and_files(spark, data_dir))
    return warehouse.rates().read().drop(*VERSION_COLUMNS)


def _read_runs_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "collector_runs"), read_table(
        spark, data_dir, "quote_files"
    )
