"""Queries for request routing, forecast table writes and end-to-end forecasting jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models.grid import pending_runs
from tickloom.operators import forecast_rows as rows
from tickloom.operators import requests
from tickloom.operators.common import Pairs, union_all
from tickloom.operators.health import RECENT_DAYS
from tickloom.plans import end_to_end, forecasting, saving
from tickloom.queries.snapshot import (
    AS_OF,
    NEXT_RUN_TS,
    TODAY_RUN_TS,
    generate_database_name,
    create_warehouse,
    read_table_stream,
)
from tickloom.schemas import DAY_KEY, FORECAST_KEY
from tickloom.sources.inputs import read_table
from tickloom.sources.warehouse import Warehouse

_ROW = ["batch_id", "step", "kst_date", "pair", "model", "y_true", "y_pred"]


def parse_model_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's base model, horizon and standard label, and whether it is supported."""
    parsed = requests.parse_model_label(
        read_table(spark, data_dir, "forecast_requests")
    )
    return parsed.select(
        "request_id", "model", "base", "horizon", "supported", "standard_label"
    )


def route_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket selected by each request's horizon setting and the bucket implied by its label."""
    routed = requests.route_by_horizon(read_table(spark, data_dir, "forecast_requests"))
    return routed.select(
        "request_id", "model", "h", "bucket", "strict_bucket", "resolved_bucket"
    )


def route_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's bucket under the legacy routing rule, which uses both the horizon and the label."""
    routed = requests.route_by_label(read_table(spark, data_dir, "forecast_requests"))
    return routed.select("request_id", "model", "h", "bucket")


def forecast_rows(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Explode the trainer results into one row per forecast date, with defaults filled in."""
    exploded = rows.forecast_rows(
        read_table(spark, data_dir, "forecast_batches"), run_ts
    )
    return exploded.select(*_ROW, *rows.BOUND_COLUMNS, "run_ts")


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each invalid-prediction policy to the trainer results and union the outputs."""
    exploded = forecast_rows(spark, data_dir)
    return union_all(
        rows.clean_predictions(exploded, policy).select(
            F.lit(policy).alias("policy"), *_ROW
        )
        for policy in rows.INVALID_PREDICTION_POLICIES
    )


def upsert_forecasts(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Upsert the trainer results, skipping invalid predictions and preserving bounds, and return the table."""
    table = create_warehouse(spark, data_dir, "forecasts").forecasts()
    saving.upsert_forecasts(
        table, read_table(spark, data_dir, "forecast_batches"), run_ts
    )
    return table.read().drop("seq")


def replace_forecasts(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = NEXT_RUN_TS,
    touch_run_ts: bool = True,
) -> DataFrame:
    """Upsert the trainer results using the legacy rule, which writes nulls and clears bounds, and return the table."""
    table = create_warehouse(spark, data_dir, "forecasts").forecasts()
    saving.replace_forecasts(
        table, read_table(spark, data_dir, "forecast_batches"), run_ts, touch_run_ts
    )
    return table.read().drop("seq")


def pending_forecast_runs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the runs in the `as_of` batch with no output yet, i.e. the remaining work of an interrupted batch."""
    return pending_runs(
        read_table(spark, data_dir, "daily_series"),
        read_table(spark, data_dir, "forecasts"),
        as_of,
    )


def forecast_all_horizons(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Run the daily batch of four models at 1-, 5- and 7-day horizons, and return the rows written."""
    return forecasting.forecast_all_horizons(
        *_load_job_inputs(spark, data_dir), run_ts
    ).forecasts


def resume_forecast_batch(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = TODAY_RUN_TS,
    pairs: Pairs = None,
) -> DataFrame:
    """Execute the daily batch's pending runs, and return the full table with each row's upsert outcome."""
    (warehouse, daily), key_columns = _load_job_inputs(spark, data_dir), list(
        FORECAST_KEY
    )
    existing_keys = (
        read_table(spark, data_dir, "forecasts")
        .select(*key_columns, F.lit("updated").alias("outcome"))
        .distinct()
    )
    written_keys = forecasting.resume_batch(
        warehouse, daily, run_ts, pairs
    ).forecasts.select(*key_columns)
    outcomes = written_keys.join(existing_keys, key_columns, "left").fillna(
        {"outcome": "inserted"}
    )
    return (
        warehouse.forecasts()
        .read()
        .drop("seq")
        .join(outcomes, key_columns, "left")
        .fillna({"outcome": "kept"})
    )


def direct_linear_job(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Run the direct linear trainer for the next day, and return the rows written with their model weights."""
    return forecasting.direct_linear_job(
        *_load_job_inputs(spark, data_dir), run_ts
    ).forecasts


def legacy_forecast_job(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Run the legacy GRU, LSTM and ARIMA batch, whose labels have no horizon suffix, and return the rows written."""
    return forecasting.legacy_forecast_job(
        *_load_job_inputs(spark, data_dir), run_ts
    ).forecasts


def baseline_forecast_job(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Write each pair's last price as its naive next-day forecast, and return the full forecast table."""
    warehouse, daily = _load_job_inputs(spark, data_dir)
    forecasting.baseline_forecast_job(warehouse, daily, run_ts)
    return warehouse.forecasts().read().drop("seq")


def run_forecast_requests(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Train the requested models, store and archive their forecasts, and return each request's outcome."""
    forecast_requests = read_table(spark, data_dir, "forecast_requests")
    return forecasting.run_forecast_requests(
        *_load_job_inputs(spark, data_dir), forecast_requests, run_ts
    ).forecasts


def ticks_to_dashboard(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Process raw tick lines into rates, daily closes and forecasts, and return the five- and seven-day dashboard."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    return end_to_end.ticks_to_dashboard(
        warehouse, read_table_stream(spark, data_dir, "tick_lines"), run_ts
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_TS
) -> DataFrame:
    """Ingest the day's quotes and ticks, run the forecast batch, and return all forecasts joined to spot prices."""
    warehouse = create_warehouse(spark, data_dir, "rates", "daily_series", "forecasts")
    database = generate_database_name()
    runs = read_table(spark, data_dir, "collector_runs")
    files = read_table(spark, data_dir, "quote_files")
    end_to_end.daily_cycle(
        warehouse,
        runs,
        files,
        read_table_stream(spark, data_dir, "tick_lines"),
        run_ts,
        database,
    )
    joined = spark.table(f"{database}.forecasts").join(
        spark.table(f"{database}.daily_series"), list(DAY_KEY), "left"
    )
    return joined.select(
        *FORECAST_KEY, "y_true", "y_pred", "run_ts", F.col("price").alias("spot")
    )


def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_ts: datetime = NEXT_RUN_TS,
    days: int = RECENT_DAYS,
    pairs: Pairs = None,
) -> DataFrame:
    """Backfill missing one-day forecasts for the last `days` days from point-in-time prices, and report each gap."""
    return forecasting.backfill_forecasts(
        *_load_job_inputs(spark, data_dir), as_of, run_ts, days, pairs
    )


def _load_job_inputs(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    return create_warehouse(spark, data_dir, "forecasts"), read_table(
        spark, data_dir, "daily_series"
    )
