"""Persist trainer results as they arrive to keep the dashboard views up to date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.saving import upsert_forecasts
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import MicroBatch
from tickloom.streaming.running import start_foreach_batch


def start_forecasts_stream(
    batches: DataFrame,
    forecasts: KeyedTable,
    checkpoint: str,
    run_ts: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert results into `forecasts`, keeping the highest `batch_id` per key regardless of arrival order.

    A missing run timestamp defaults to `run_ts`, or to the write time if `run_ts` is not set.
    """
    forecasts.create()

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        upsert_forecasts(forecasts, batch_df, run_ts or datetime.now(timezone.utc))

    return start_foreach_batch(batches, process_batch, checkpoint, every)
