"""Stream the clean topic into the rate table, the daily closes and the published bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.merge import get_latest_per_key
from tickloom.sources.shared_table import MicroBatch
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.running import start_foreach_batch


def start_rates_and_bars_stream(
    ticks: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts clean ticks into the rate table and republishes the affected closes and bars.

    From then on, closes and bars of every width are kept in sync with the rate table itself, so they also reflect
    changes from other writers.
    """
    rates = warehouse.rates()
    rates.start_following()

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        rates.upsert(
            get_latest_per_key(
                batch_df.select("seq", "ts", "pair", "price"), rates.key
            ),
            batch,
        )

    return start_foreach_batch(ticks, process_batch, checkpoint, every)
