"""Persist trainer results to the forecast table and the file archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import DEFAULT_MODEL
from tickloom.functions.numbers import is_finite
from tickloom.operators.common import union_all
from tickloom.operators.forecast_rows import (
    BOUND_COLUMNS,
    explode_forecast_steps,
    fill_defaults,
    prepare_replacement_rows,
    prepare_upsert_rows,
)
from tickloom.session import materialise
from tickloom.sources.archives import LAYOUTS, deduplicate_by_object_key
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.warehouse import Warehouse


def upsert_forecasts(
    forecasts: KeyedTable, batches: DataFrame, run_ts: datetime
) -> None:
    """Upsert results, routed by horizon. Invalid predictions are skipped and existing bounds are preserved."""
    forecasts.upsert(prepare_upsert_rows(batches, run_ts), keep=BOUND_COLUMNS)


def replace_forecasts(
    forecasts: KeyedTable,
    batches: DataFrame,
    run_ts: datetime,
    touch_run_ts: bool = True,
) -> None:
    """Upsert results using the legacy rule: invalid predictions overwrite as null and existing bounds are cleared.

    If `touch_run_ts` is false, overwritten rows keep their original `run_ts`.
    """
    forecasts.upsert(
        prepare_replacement_rows(batches, run_ts),
        keep=() if touch_run_ts else ["run_ts"],
    )


def archive_forecasts(
    warehouse: Warehouse,
    batches: DataFrame,
    run_ts: datetime,
    layouts: Sequence[str] = tuple(LAYOUTS),
) -> DataFrame:
    """Archive the latest result per day, pair and model in each layout, and return the union of the archives.

    The inventory records the first layout as the primary copy for reads.
    """
    rows = _prepare_archive_rows(batches, run_ts)
    archives = [warehouse.forecast_archive(layout) for layout in layouts]
    archives[0].write(rows, copies=archives[1:])
    return union_all(archive.read() for archive in archives)


def archive_by_trainer(
    warehouse: Warehouse, batches: DataFrame, run_ts: datetime
) -> None:
    """Archive each result once, in the layout used by the trainer that produced it.

    The layout is 'legacy' if the last price is null or non-finite, 'rounded' for the linear model, and 'full' otherwise.
    """
    rows = _prepare_archive_rows(batches, run_ts)
    has_price = is_finite("last_true").eqNullSafe(True)
    row_layout = (
        F.when(~has_price, "legacy")
        .when(F.col("model").startswith(DEFAULT_MODEL), "rounded")
        .otherwise("full")
    )
    for layout in LAYOUTS:
        warehouse.forecast_archive(layout).write(rows.filter(row_layout == layout))


def _prepare_archive_rows(batches: DataFrame, run_ts: datetime) -> DataFrame:
    results = fill_defaults(batches.filter(F.size("y_pred") > 0), run_ts).withColumn(
        "model", F.lower("model")
    )
    return explode_forecast_steps(
        materialise(deduplicate_by_object_key(results, "batch_id"))
    )
