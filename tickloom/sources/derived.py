"""Tables derived from the rate table: daily closes and published bars."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, interval_start, local_date
from tickloom.operators.bars import (
    BAR_WIDTHS,
    get_distinct_intervals,
    mean_price,
    roll_up,
    ticks_to_aggregates,
)
from tickloom.operators.common import union_all
from tickloom.operators.rates import daily_latest
from tickloom.schemas import BAR_KEY, VERSION_COLUMNS
from tickloom.session import cached, concurrently, materialise
from tickloom.sources.folders import HadoopPath
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import MicroBatch, SharedTable


@dataclass(frozen=True)
class DailyCloseTables:
    """Each day's closing tick, together with the daily series that the models and the spot view read."""

    ticks: SharedTable
    series: KeyedTable

    def upsert(self, closes: DataFrame, micro_batch: MicroBatch | None = None) -> None:
        """Upsert closes that are not older than the stored ones, and copy those days' prices into the series."""
        with self.ticks.turn(micro_batch) as transaction, cached(closes):
            if not transaction.is_replay:
                self.ticks.write(transaction, transaction.stamped(closes))
                self.series.upsert(self.ticks.read_keys(closes))

    def read(self, since: date | None = None) -> DataFrame:
        """Return all closes, or those on or after `since`, pruning the partitions of earlier months."""
        date_filter = since and (F.col("kst_month") >= since.replace(day=1)) & (
            F.col("kst_date") >= since
        )
        return self.ticks.read(date_filter).drop(*VERSION_COLUMNS)


@dataclass(frozen=True)
class PublishedTables:
    """Daily closes, bars of every width, and the minute aggregates from which the bars are rolled up."""

    closes: DailyCloseTables
    minutes: KeyedTable
    bars: KeyedTable

    def create(self) -> None:
        """Create any missing tables and complete any interrupted merge."""
        for table in (self.closes.ticks, self.minutes, self.bars):
            table.create()

    def revise(self, rates: KeyedTable, changed_minutes: DataFrame) -> None:
        """Recompute the closes and bars that contain any (pair, bar_start) in `changed_minutes`.

        Each is computed from all stored rates in its interval, so resent ticks count once and overwritten prices are
        excluded. A pair's day is read in full the first time it changes; after that, only its changed minutes are read.
        `changed_minutes` may contain duplicates, and `bar_start` may be any timestamp within the minute.
        """
        self.create()
        with (
            HadoopPath(rates.spark, self.minutes.path) / "_due"
        ).temporary_folder() as staging_dir:

            def stage(name: str, rows: DataFrame) -> DataFrame:
                return materialise(rows, (staging_dir / name).path)

            changes = changed_minutes.withColumnRenamed("bar_start", "ts")
            days = stage("days", get_distinct_intervals(changes, DAY))
            minutes_to_refresh = stage(
                "due",
                _get_minutes_to_refresh(
                    rates, changes, stage("new_days", self._new_days(days))
                ),
            )
            minute_bars = stage(
                "minutes", _aggregate_minute_bars(rates, minutes_to_refresh)
            )
            closes = daily_latest(minute_bars.withColumnRenamed("close_price", "price"))
            writes = partial(self.closes.upsert, closes), partial(
                self._publish_bars, minute_bars, days
            )
            concurrently(rates.spark, writes)

    def _new_days(self, days: DataFrame) -> DataFrame:
        """Return the `days` that are missing a daily bar or a close."""
        keys = days.withColumns(
            {"width": F.lit("1d"), "kst_date": local_date("bar_start")}
        )
        days_with_close = get_distinct_intervals(
            self.closes.ticks.read_around(keys), DAY
        )
        published_days = self.bars.read_around(keys).join(
            days_with_close, list(BAR_KEY), "left_semi"
        )
        return days.join(published_days, list(BAR_KEY), "left_anti")

    def _publish_bars(self, minute_bars: DataFrame, days: DataFrame) -> None:
        """Upsert bars of every width. Rolling up before filtering avoids an extra shuffle of the stored minutes."""
        self.minutes.upsert(minute_bars)
        changed_bars = minute_bars.filter("is_written")
        bars = {"1m": changed_bars.drop("ts", "is_written")}
        for width, intervals in {
            "5m": get_distinct_intervals(changed_bars, BAR_WIDTHS["5m"]),
            "1d": days,
        }.items():
            rolled_up = roll_up(
                self.minutes.read_intervals(intervals, "bar_start", BAR_WIDTHS[width]),
                BAR_WIDTHS[width],
            )
            bars[width] = rolled_up.join(intervals, list(BAR_KEY), "left_semi")
        output_bars = (
            rows.select("*", F.lit(width).alias("width"), mean_price())
            for width, rows in bars.items()
        )
        # Write the bars last, because a published daily bar implies that all of its minutes are stored.
        self.bars.upsert(union_all(output_bars))


def _get_minutes_to_refresh(
    rates: KeyedTable, changes: DataFrame, new_days: DataFrame
) -> DataFrame:
    """Return the distinct minutes in `changes` or within `new_days`. `is_written` marks those in `changes`."""
    candidate_rates = rates.read_intervals(new_days, "bar_start", DAY).withColumn(
        "bar_start", interval_start("ts", DAY)
    )
    new_day_rates = candidate_rates.join(new_days, list(BAR_KEY), "left_semi")
    minute = interval_start("ts", MINUTE).alias("bar_start")
    flagged_minutes = (
        rows.select("pair", minute, F.lit(rows is changes).alias("is_written"))
        for rows in (changes, new_day_rates)
    )
    return (
        union_all(flagged_minutes)
        .groupBy(*BAR_KEY)
        .agg(F.max("is_written").alias("is_written"))
    )


def _aggregate_minute_bars(rates: KeyedTable, minutes: DataFrame) -> DataFrame:
    """Join `minutes` to their aggregates and last tick's `ts`. The join and the aggregation share one shuffle."""
    ticks = ticks_to_aggregates(rates.read_intervals(minutes, "bar_start", MINUTE))
    return roll_up(ticks.withColumn("ts", F.col("bar_start")), MINUTE, minutes).join(
        minutes, list(BAR_KEY)
    )
