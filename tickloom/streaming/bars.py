"""Streaming bar and aggregate computation from the JSON topic or from its clean output.

The three streams differ in how they handle late and duplicate ticks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, SEOUL_OFFSET, interval_start, to_micros
from tickloom.operators.bars import (
    BAR_WIDTHS,
    finalise_bars,
    get_distinct_intervals,
    build_partial_bars,
    roll_up,
    ticks_to_aggregates,
)
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.ticks import json_ticks
from tickloom.schemas import BAR_KEY, BARS, COUNTED_TICKS
from tickloom.session import cached
from tickloom.sources.folders import HadoopPath
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import MicroBatch, SharedTable
from tickloom.sources.turns import TableLockManager
from tickloom.streaming.running import start_foreach_batch, start

# Spark's initial watermark is the Unix epoch, so shift event times forward by whole days to put every tick after 1970.
_WATERMARK_DELAY = to_micros(timedelta(days=720_000))


def start_live_bars_stream(
    messages: DataFrame,
    bars: KeyedTable,
    checkpoint: str,
    width: str = "1m",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates every valid message into its stored bar, however late it arrives.

    Messages are stored in a companion table, from which the bars affected by each micro-batch are recomputed. Any
    number of topics and checkpoints can therefore feed one table: replayed messages are deduplicated and none is lost.
    A message resent with a new sequence number counts as an additional tick.
    The tables are the only state. Read the bars with `finalise_bars`.
    """
    duration = BAR_WIDTHS[width]
    lock_manager = TableLockManager(HadoopPath(bars.spark, bars.path) / "_turns")
    tick_table = bars.companion("ticks", COUNTED_TICKS, COUNTED_TICKS.names)
    minute_bars = (
        bars if duration == MINUTE else bars.companion("minutes", bars.schema, bars.key)
    )

    def process_batch(ticks: DataFrame, _: MicroBatch) -> None:
        with lock_manager.take(), cached(
            ticks.withColumn("bar_start", interval_start("ts", MINUTE)).distinct()
        ) as new_ticks:
            tick_table.upsert(new_ticks)
            affected_ticks = tick_table.read_around(new_ticks).join(
                new_ticks, list(BAR_KEY), "left_semi"
            )
            minute_bars.upsert(build_partial_bars(affected_ticks, F.col("bar_start")))
            if minute_bars is not bars:
                affected_intervals = get_distinct_intervals(new_ticks, duration)
                bars.upsert(
                    roll_up(
                        minute_bars.read_intervals(
                            affected_intervals, "bar_start", duration
                        ),
                        duration,
                        affected_intervals,
                    )
                )

    return start_foreach_batch(json_ticks(messages), process_batch, checkpoint, every)


def start_closed_bars_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    width: str = "5m",
    lateness: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each bar once, when the watermark passes its end, and then evicts its state.

    The watermark trails the latest tick by `lateness`. A tick that arrives after its bar was published is dropped.
    """
    duration = BAR_WIDTHS[width]
    window_duration, window_offset = (
        f"{delta.total_seconds():.0f} seconds"
        for delta in (duration, -SEOUL_OFFSET % duration)
    )
    shifted_ticks = json_ticks(messages).withColumn(
        "ts", F.timestamp_micros(F.unix_micros("ts") + _WATERMARK_DELAY)
    )
    partial_bars = build_partial_bars(
        shifted_ticks.withWatermark("ts", lateness),
        F.window("ts", window_duration, startTime=window_offset),
    )
    bar_start = F.timestamp_micros(F.unix_micros("window.start") - _WATERMARK_DELAY)
    bars = finalise_bars(partial_bars.withColumn("bar_start", bar_start))
    return start(
        bars.writeStream.outputMode("append").format("parquet").option("path", path),
        checkpoint,
        every,
    )


def read_closed_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars committed by `start_closed_bars_stream`."""
    return spark.read.schema(BARS).parquet(path)


def start_aggregates_stream(
    messages: DataFrame,
    ticks: SharedTable,
    aggregates: Mapping[str, KeyedTable],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one table of closes and averages per bar width.

    Each micro-batch is upserted into `ticks`, so a correction replaces the original tick. The affected intervals are
    then recomputed: the finest width from the ticks, and each coarser width from the previous one.
    """
    for table in (ticks, *aggregates.values()):
        table.create()

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with ticks.turn(batch) as lock, cached(
            get_latest_per_key(batch_df, ticks.key)
        ) as new_ticks:
            ticks.write(lock, lock.stamped(new_ticks))
            source_table = ticks
            for width in sorted(aggregates, key=BAR_WIDTHS.get):
                duration, affected_intervals = BAR_WIDTHS[
                    width
                ], get_distinct_intervals(new_ticks, BAR_WIDTHS[width])
                source_df = source_table.read_intervals(
                    affected_intervals, "bar_start", duration
                )
                source_df = (
                    ticks_to_aggregates(source_df)
                    if source_table is ticks
                    else source_df
                )
                aggregates[width].upsert(
                    roll_up(source_df, duration, affected_intervals)
                )
                source_table = aggregates[width]

    return start_foreach_batch(json_ticks(messages), process_batch, checkpoint, every)
