"""Shared query helpers: default dates for the snapshot, batch and stream readers, and scratch warehouse setup."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.common import Pairs
from tickloom.operators.series import load_series
from tickloom.plans.loading import load_tables
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.topics import read_file_stream
from tickloom.sources.warehouse import Warehouse

# Default Seoul date and forecast run timestamp, for the snapshot day and for the following day.
AS_OF = date(2025, 10, 15)
TODAY_RUN_TS = datetime(2025, 10, 15, 0, 7, tzinfo=timezone.utc)
NEXT_DAY = date(2025, 10, 16)
NEXT_RUN_TS = datetime(2025, 10, 16, 0, 7, tzinfo=timezone.utc)

# Partition coarsely: a query bulk-loads its warehouse and merges one backlog spanning all of it, so pruning cannot help.
_LAYOUT = {
    "tick_period": "month",
    "tick_ranges": 4,
    "settled_before": date(2025, 10, 12),
    "archive_shards": 1,
}


def read_series(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Read the snapshot's daily prices as one series per pair, numbered in date order."""
    return load_series(read_table(spark, data_dir, "daily_series"), pairs)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table as a stream, using its declared schema."""
    return read_file_stream(
        spark, table_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def create_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with copies of the named tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), **_LAYOUT)
    load_tables(warehouse, data_dir, table_names)
    return warehouse


def generate_database_name() -> str:
    """Generate a unique database name under which a query can publish its warehouse."""
    return f"tickloom_{uuid.uuid4().hex[:12]}"
