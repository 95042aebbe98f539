"""Queries that run each streaming job until it has processed all available data in its topic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.labels import MULTI_DAY_BUCKETS, bucket_by_horizon
from tickloom.operators.bars import finalise_aggregates, finalise_bars
from tickloom.operators.common import union_all
from tickloom.operators.dashboard import get_latest_run_per_model
from tickloom.operators.forecast_rows import BOUND_COLUMNS
from tickloom.operators.rates import daily_latest
from tickloom.queries.snapshot import (
    NEXT_DAY,
    NEXT_RUN_TS,
    create_warehouse,
    read_table_stream,
)
from tickloom.schemas import VERSION_COLUMNS
from tickloom.sources.inputs import read_table
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import bars, chain, clean, ingest
from tickloom.streaming.forecasts import start_forecasts_stream


def ingest_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tick lines into the rates table, and return that table."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    return _run_ingest_stream(warehouse, data_dir, warehouse.rates())


def ingest_tick_stream_by_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tick lines into an empty table keyed only by timestamp, so a later tick also overwrites the pair."""
    warehouse = create_warehouse(spark, data_dir)
    return _run_ingest_stream(
        warehouse, data_dir, warehouse.rates("rates_by_instant", key=["ts"])
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily closes from the stored ticks, then update them from the tick line stream."""
    warehouse = create_warehouse(spark, data_dir)
    closes_table = warehouse.daily_closes()
    closes_table.upsert(daily_latest(read_table(spark, data_dir, "rates")))
    lines_df = read_table_stream(spark, data_dir, "tick_lines")
    ingest.keep_daily_closes(
        lines_df, closes_table, warehouse.checkpoint("daily_closes")
    ).awaitTermination()
    return closes_table.read()


def stream_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the JSON topic, and return the valid ticks."""
    return _run_clean_stream(spark, data_dir, "clean")


def stream_rejected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the JSON topic, and return the quarantined messages with their rejection reasons."""
    return _run_clean_stream(spark, data_dir, "rejected")


def stream_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live one-minute OHLC bars from the JSON topic, including all late-arriving ticks."""
    warehouse = create_warehouse(spark, data_dir)
    table = warehouse.live_bars("1m")
    messages_df = read_table_stream(spark, data_dir, "tick_json")
    bars.start_live_bars_stream(
        messages_df, table, warehouse.checkpoint("bars_1m"), "1m"
    ).awaitTermination()
    return finalise_bars(table.read())


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each five-minute bar from the JSON topic once, using a ten-minute watermark for late ticks."""
    warehouse = create_warehouse(spark, data_dir)
    path = warehouse.path("closed_bars_5m")
    messages_df = read_table_stream(spark, data_dir, "tick_json")
    bars.start_closed_bars_stream(
        messages_df, path, warehouse.checkpoint("closed_bars_5m")
    ).awaitTermination()
    return bars.read_closed_bars(spark, path)


def stream_aggregate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain closes and averages per minute and per Seoul day from the JSON topic, applying price corrections."""
    warehouse = create_warehouse(spark, data_dir)
    aggregate_tables = {width: warehouse.aggregates(width) for width in ("1m", "1d")}
    ticks_table = warehouse.rates("aggregated_ticks")
    messages_df = read_table_stream(spark, data_dir, "tick_json")
    bars.start_aggregates_stream(
        messages_df, ticks_table, aggregate_tables, warehouse.checkpoint("aggregates")
    ).awaitTermination()
    return union_all(
        finalise_aggregates(table.read(), width)
        for width, table in aggregate_tables.items()
    )


def stream_topic_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the JSON topic, update the rates and closes from the clean topic, and return the published bars."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    path = warehouse.path("json_ticks")
    messages_df = read_table_stream(spark, data_dir, "tick_json")
    clean.start_clean_ticks_stream(
        messages_df, path, warehouse.checkpoint("json_ticks")
    ).awaitTermination()
    ticks_df = clean.read_clean_ticks_stream(spark, Topic(path))
    chain.start_rates_and_bars_stream(
        ticks_df, warehouse, warehouse.checkpoint("published_bars")
    ).awaitTermination()
    return warehouse.published_bars().read()


def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = NEXT_DAY,
    run_ts: datetime = NEXT_RUN_TS,
) -> DataFrame:
    """Upsert five- and seven-day forecast batches as they arrive, and return each model's latest forecast."""
    warehouse = create_warehouse(spark, data_dir, "forecasts")
    table = warehouse.forecasts()
    batches_df = read_table_stream(spark, data_dir, "forecast_batches")
    multi_day_df = batches_df.filter(
        bucket_by_horizon(batches_df["h"]).isin(*MULTI_DAY_BUCKETS)
    )
    start_forecasts_stream(
        multi_day_df, table, warehouse.checkpoint("forecasts"), run_ts
    ).awaitTermination()
    return get_latest_run_per_model(warehouse.forecasts_since(as_of), as_of).drop(
        *BOUND_COLUMNS
    )


def _run_ingest_stream(
    warehouse: Warehouse, data_dir: str, rates: KeyedTable
) -> DataFrame:
    lines_df = read_table_stream(warehouse.spark, data_dir, "tick_lines")
    ingest.ingest_ticks(
        lines_df, rates, warehouse.quarantine("rates"), warehouse.checkpoint("rates")
    ).awaitTermination()
    return rates.read().drop(*VERSION_COLUMNS)


def _run_clean_stream(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir)
    path = warehouse.path("json_ticks")
    messages_df = read_table_stream(spark, data_dir, "tick_json")
    clean.start_clean_ticks_stream(
        messages_df, path, warehouse.checkpoint("json_ticks")
    ).awaitTermination()
    return clean.read_output(spark, path, output)
