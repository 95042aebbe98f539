"""The tables, archives, reports and streaming checkpoints that jobs store under one root directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import instant, local_date, seoul_midnight
from tickloom.session import materialise
from tickloom.sources import layouts
from tickloom.sources.archives import CloseExport, ForecastArchive, QuoteArchive
from tickloom.sources.derived import DailyCloseTables, PublishedTables
from tickloom.sources.folders import HadoopPath
from tickloom.sources.guarded_table import LockedTable
from tickloom.sources.inventory import Inventory
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.layouts import PERIODS, month_partition, get_partition_setting
from tickloom.sources.shared_table import SharedTable

log = logging.getLogger(__name__)

# Quarantine tables have one partition per 2^40 sequence numbers, or about 17 million Kafka offsets.
_QUARANTINE_BITS = 40


@dataclass(frozen=True)
class Warehouse:
    """A root directory on any file system that all executors can reach, and the partition layout for new tables.

    Updating a row rewrites its partition, so fine partitions suit a high-volume feed and coarse ones avoid small files
    on a low-volume feed. Existing tables keep their own layout.

    - Ticks and bars are partitioned by `tick_period` in Seoul time, then into `tick_ranges` time ranges: half hours by
      default. Corrections and open bars are mostly recent, so they touch only one or two ranges. Each range can be
      further split into `tick_shards` shards by a hash of the key.
    - Closes and the daily series are partitioned by day. Days before `settled_before` share one partition per month.
    - Forecast files and their inventory have `archive_shards` shards per day, by a hash of the pair.
    """

    spark: SparkSession
    root: str
    tick_period: str = "day"
    tick_ranges: int = 48
    tick_shards: int = 1
    settled_before: date = date(1970, 1, 1)
    archive_shards: int = 16

    def __post_init__(self) -> None:
        if (
            self.tick_period not in PERIODS
            or min(self.tick_ranges, self.tick_shards, self.archive_shards) < 1
        ):
            raise ValueError(
                f"tick_period must be one of {list(PERIODS)}, and ranges and shards at least 1"
            )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def rates(
        self, name: str = "rates", key: Sequence[str] = schemas.RATE_KEY
    ) -> SharedTable:
        """Return the tick table, keyed by timestamp and pair. `key=("ts",)` keeps one tick per timestamp across pairs.

        Once `start_following` has been called, writes to the default table also update the closes and published bars.
        """
        on_commit = (
            (lambda table, minutes_df: self.publication().revise(table, minutes_df))
            if name == "rates"
            else None
        )
        schema = schemas.with_version_fields(schemas.RATES)
        layout = self._tick_layout(name, key, "ts")
        return SharedTable(
            self.spark, self.path(name), schema, key, follower=on_commit, **layout
        )

    def rates_since(self, start_date: date) -> DataFrame:
        """Read the ticks on or after `start_date` (Seoul time), pruning older partitions."""
        return filter_since_day(self.rates(), start_date)

    def market_features(self) -> KeyedTable:
        return self._table(
            "market_features",
            schemas.MARKET_FEATURES,
            ["ts"],
            month_partition(local_date("ts")),
        )

    def point_predictions(self) -> KeyedTable:
        return self._table(
            "point_predictions",
            schemas.POINT_PREDICTIONS,
            ["ts"],
            month_partition(local_date("ts")),
        )

    def daily_closes(self) -> DailyCloseTables:
        """Return the daily close tables. A closing tick is replaced only by a later tick or a correction to itself."""
        schema = schemas.with_version_fields(schemas.DAILY_CLOSES)
        partitions = self._day_levels("daily_closes")
        closes_table = SharedTable(
            self.spark,
            self.path("daily_closes"),
            schema,
            schemas.DAY_KEY,
            partitions,
            version=["ts"],
        )
        return DailyCloseTables(closes_table, self.daily_series())

    def daily_series(self) -> LockedTable:
        """Return the table of daily prices used to train and evaluate models."""
        partitions = self._day_levels("daily_series")
        return LockedTable(
            self.spark,
            self.path("daily_series"),
            schemas.DAILY_SERIES,
            schemas.DAY_KEY,
            partitions,
        )

    def forecasts(self) -> LockedTable:
        """Return the forecast table for all horizons. A daily run rewrites only its buckets' current months."""
        schema = schemas.with_seq_field(schemas.FORECASTS)
        partitions = {"bucket": F.col("bucket")} | month_partition("kst_date")
        return LockedTable(
            self.spark,
            self.path("forecasts"),
            schema,
            schemas.FORECAST_KEY,
            partitions,
            ["seq"],
        )

    def forecasts_since(self, start_date: date) -> DataFrame:
        """Read the forecasts for `start_date` and later, pruning earlier month partitions."""
        return (
            self.forecasts()
            .read(F.col("kst_month") >= start_date.replace(day=1))
            .filter(F.col("kst_date") >= start_date)
        )

    def live_bars(self, width: str) -> KeyedTable:
        """Return the table of live bars, in which every message counts as a tick."""
        return self._tick_table(
            f"bars_{width}", schemas.LIVE_BARS, schemas.BAR_KEY, "bar_start"
        )

    def aggregates(self, width: str) -> KeyedTable:
        """Return the table of close, price sum and tick count per interval of the given width."""
        return self._tick_table(
            f"aggregates_{width}", schemas.AGGREGATES, schemas.BAR_KEY, "bar_start"
        )

    def bar_minutes(self) -> KeyedTable:
        """Return the table of one-minute partial bars from which the published bars are rolled up."""
        return self._tick_table(
            "bar_minutes", schemas.PARTIAL_BARS, schemas.BAR_KEY, "bar_start"
        )

    def published_bars(self) -> KeyedTable:
        """Return the table with the latest version of every bar, of any width, written to since publishing began."""
        return self._tick_table(
            "published_bars",
            schemas.PUBLISHED_BARS,
            ("width", *schemas.BAR_KEY),
            "bar_start",
        )

    def publication(self) -> PublishedTables:
        return PublishedTables(
            self.daily_closes(), self.bar_minutes(), self.published_bars()
        )

    def quarantine(self, stream_name: str) -> KeyedTable:
        """Return the table of a stream's rejected messages, deduplicated across redeliveries."""
        partitions = {"seq_range": F.shiftright("seq", _QUARANTINE_BITS)}
        return self._table(
            f"quarantine/{stream_name}",
            schemas.REJECTED_MESSAGES,
            schemas.QUARANTINE_KEY,
            partitions,
        )

    def inventory(self) -> Inventory:
        return Inventory(
            self.spark, self.path("archive/inventory"), self.archive_shards
        )

    def quote_archive(self) -> QuoteArchive:
        return QuoteArchive(self.spark, self.path("archive/quotes"), self.inventory())

    def forecast_archive(self, layout: str = "full") -> ForecastArchive:
        path = self.path(f"archive/forecasts_{layout}")
        return ForecastArchive(
            self.spark, path, self.inventory(), layout, self.archive_shards
        )

    def close_export(self) -> CloseExport:
        return CloseExport(self.spark, self.path("exports/daily_closes"))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a new version of a report, log its row count and path, and return the saved DataFrame."""
        version_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )
        path = self.path(f"reports/{name}/{version_id}")
        observation = Observation()
        stored_df = materialise(
            df.observe(observation, F.count("*").alias("rows")), path
        )
        log.info("%s: %d rows in %s", name, observation.get["rows"], path)
        return stored_df

    def _table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partitions: Mapping[str, Column],
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, partitions)

    def _tick_table(
        self, name: str, schema: StructType, key: Sequence[str], ts_col: str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            schema,
            key,
            **self._tick_layout(name, key, ts_col),
        )

    def _tick_layout(
        self, name: str, key: Sequence[str], ts_col: str
    ) -> dict[str, object]:
        period = self.tick_period
        ranges = self.tick_ranges
        shards = self.tick_shards
        if partition_cols := self._stored_levels(name):
            period = get_partition_setting(partition_cols, layouts.PERIOD)
            ranges, shards = (
                int(get_partition_setting(partition_cols, prefix) or 1)
                for prefix in (layouts.RANGE, layouts.SHARD)
            )
        # A daily bar starts at midnight and is updated all day, so it must not share a partition with minute bars.
        width_spec = (
            {"width": F.col("width")} if "width" in (partition_cols or key) else {}
        )
        return {
            "partitions": width_spec
            | layouts.time_partitions(ts_col, period, ranges)
            | layouts.shard_partition(shards, *key),
            "instant": ts_col,
            "order": list(dict.fromkeys([ts_col, *key])),
            "grain": layouts.range_duration(period, ranges),
        }

    def _day_levels(self, name: str) -> layouts.PartitionSpec:
        if partition_cols := self._stored_levels(name):
            first_open_day = get_partition_setting(partition_cols, layouts.OPEN_DAY)
            return layouts.get_day_partition_levels(
                "kst_date", first_open_day and date.fromisoformat(first_open_day)
            )
        return layouts.get_day_partition_levels("kst_date", self.settled_before)

    def _stored_levels(self, name: str) -> list[str]:
        return HadoopPath(self.spark, self.path(name)).partition_levels()


def filter_since_day(table: KeyedTable, start_date: date | None) -> DataFrame:
    """Read a tick or bar table from `start_date` (Seoul time), pruning older partitions. None reads the whole table."""
    if start_date is None:
        return table.read()
    period = get_partition_setting(list(table.partitions), layouts.PERIOD)
    start_ts = instant(seoul_midnight(start_date))
    partition_filter = F.col(f"{layouts.PERIOD}{period}") >= PERIODS[period](start_ts)
    return table.read(partition_filter).filter(F.col(table.instant) >= start_ts)


# Tables that can be loaded from a data directory and are registered in the catalog.
CORE_TABLES = {
    "rates": Warehouse.rates,
    "market_features": Warehouse.market_features,
    "point_predictions": Warehouse.point_predictions,
    "daily_series": Warehouse.daily_series,
    "forecasts": Warehouse.forecasts,
}
