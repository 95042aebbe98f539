"""CSV archives of quotes and forecasts, and the CSV export of daily closes.

Archives are partitioned by run date (Seoul time), with a subpartition per collector run for quotes. A forecast object
(one model's forecast for one pair) is a group of rows with a logical key rather than a file, so each day needs only a
few large files regardless of the number of pairs. These files are sharded by a hash of the pair, and a rerun rewrites
only the affected shards. Every write is recorded in the `Inventory`, which tracks each object's write time and current
layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.functions.archive_keys import (
    clock_digits,
    forecast_key,
    parse_pair_from_key,
    quote_key,
)
from tickloom.functions.numbers import format_price, nan_to_null
from tickloom.functions.times import local_date
from tickloom.operators.common import (
    with_columns_evaluated_once,
    filter_pairs,
    filter_max_per_group,
)
from tickloom.operators.merge import replace_groups
from tickloom.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    FORECASTS,
    TIMESTAMP,
    PRICE,
    STRING,
    required,
)
from tickloom.sources.folders import HadoopPath
from tickloom.sources.inventory import Inventory
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.layouts import shard_partition, get_shard_count

# The columns of a forecast file in each layout. 'rounded' writes predictions with six decimals.
LAYOUTS = {
    "full": ("kst_date", "pair", "model", "y_true", "y_pred"),
    "rounded": ("kst_date", "pair", "y_pred", "model"),
    "legacy": ("kst_date", "pair", "model", "y_pred"),
}
QUOTE_LAYOUT = "quotes"
QUOTE_COLUMNS = ("ts_utc", "pair", "price")

# Number of shards per export. A single-pair lookup reads only one shard.
EXPORT_SHARDS = 16


class CsvTable(KeyedTable):
    """A keyed table stored as CSV files with headers. Strings and numbers round-trip exactly."""

    file_format = "csv"
    options = {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    }

    def _load(self, paths: list[str]) -> DataFrame:
        """Load the files and restore empty strings in non-nullable columns, which the CSV reader parses as null."""
        return (
            super()
            ._load(paths)
            .fillna("", [field.name for field in self.schema if not field.nullable])
        )


class _ForecastFiles(CsvTable):
    """A CSV table that matches rows on the object key, which is derived rather than stored as a column."""

    def _with_keys_of(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        matched = _with_object_key(stored).join(
            _with_object_key(rows), "object_key", "left_semi"
        )
        return matched.select(*self.schema.names)


class QuoteArchive:
    """The quotes of every collector run, partitioned by the run's local date and time."""

    def __init__(self, spark: SparkSession, path: str, inventory: Inventory) -> None:
        schema = StructType(
            required(
                ts_utc=TIMESTAMP,
                pair=STRING,
                price=DOUBLE,
                run_time=STRING,
                run_date=DATE,
            )
        )
        partitions = {name: F.col(name) for name in ("run_date", "run_time")}
        self._table = CsvTable(
            spark,
            path,
            schema,
            list(partitions),
            partitions,
            order=["ts_utc"],
            distribute=_repartition_by_quote_hour,
        )
        self._inventory = inventory
        self._object_key = quote_key(F.col("run_date"), F.col("run_time"))

    def write(self, quotes: DataFrame, zone: str | None = None) -> None:
        """Archive quotes with a non-null price. If several runs start in the same second, keep only the last one."""
        rows = quotes.filter(F.col("price").isNotNull()).withColumns(
            {
                "ts_utc": F.col("ts"),
                "run_date": local_date("run_ts", zone),
                "run_time": clock_digits("run_ts", zone),
            }
        )
        rows = filter_max_per_group(rows, self._table.key, "run_id").withColumn(
            "object_key", self._object_key
        )
        self._inventory.record(
            _build_inventory_entries(rows, QUOTE_LAYOUT, QUOTE_COLUMNS),
            [partial(self._table.upsert, rows)],
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Return archived quotes with their run's object key, optionally for a single run date."""
        rows = self._table.read(folder=day and f"run_date={day}")
        return rows.select(self._object_key.alias("object_key"), *QUOTE_COLUMNS)


class ForecastArchive:
    """Forecasts in one of the `LAYOUTS`, with one object per run date (Seoul time), pair and model."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: Inventory,
        layout: str,
        shards: int,
    ) -> None:
        self.layout, self._inventory = layout, inventory
        schema = StructType(
            [FORECASTS[name] for name in LAYOUTS[layout]] + required(run_date=DATE)
        )
        pair_shard = shard_partition(
            get_shard_count(HadoopPath(spark, path), shards),
            parse_pair_from_key(_forecast_key()),
        )
        partitions = {"run_date": F.col("run_date"), **pair_shard}
        key = ("run_date", "pair", "model")
        self._table = _ForecastFiles(
            spark, path, schema, key, partitions, order=("pair", "model", "kst_date")
        )

    def write(self, rows: DataFrame, copies: Sequence[ForecastArchive] = ()) -> None:
        """Archive forecast rows by `run_ts`, replacing matching objects in full and leaving all others unchanged.

        The inventory records the objects under this layout, regardless of their previous one. The same rows are also
        written to each archive in `copies`, in its own layout.
        """
        entries = _build_inventory_entries(
            _with_object_key(self._as_written(rows)), self.layout, LAYOUTS[self.layout]
        )
        self._inventory.record(
            entries,
            [partial(archive._write_files, rows) for archive in (self, *copies)],
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Return this layout's rows, optionally for a single run date. `y_true` is null if the layout omits it."""
        rows = _with_object_key(self._table.read(folder=day and f"run_date={day}"))
        if "y_true" not in LAYOUTS[self.layout]:
            rows = rows.withColumn("y_true", F.lit(None).cast(DOUBLE))
        return rows.select(
            F.lit(self.layout).alias("layout"),
            "object_key",
            "run_date",
            *LAYOUTS["full"],
        )

    def objects(self, day: date | None = None) -> DataFrame:
        """Return the inventory entries of objects that were last written in this layout."""
        return self._inventory.read(day).filter(F.col("layout") == self.layout)

    def _as_written(self, rows: DataFrame) -> DataFrame:
        numeric_columns = {name: nan_to_null(name) for name in ("y_true", "y_pred")}
        rows = rows.withColumns({"run_date": local_date("run_ts"), **numeric_columns})
        return (
            rows.withColumn("y_pred", format_price(F.col("y_pred")))
            if self.layout == "rounded"
            else rows
        )

    def _write_files(self, rows: DataFrame) -> None:
        table, rows = self._table, self._as_written(rows)
        if self.layout == "rounded":
            fields = [
                StructField("y_pred", STRING) if field.name == "y_pred" else field
                for field in table.schema
            ]
            table = replace(table, schema=StructType(fields))
        table.merge(
            rows,
            lambda old, new: replace_groups(
                _with_object_key(old), _with_object_key(new), ["object_key"]
            ),
        )


class CloseExport:
    """Daily closes as CSV, partitioned by export date. Each pair is stored in a single file, sorted by date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            required(pair=STRING, kst_date=DATE, price=PRICE, as_of=DATE)
        )
        partitions = {"as_of": F.col("as_of"), "shard": _shard(F.col("pair"))}
        self._table = CsvTable(
            spark,
            path,
            schema,
            ("as_of", "pair"),
            partitions,
            order=DAY_KEY,
            distribute=_repartition_by_pair,
        )

    def write(self, closes: DataFrame, as_of: date) -> None:
        """Export closes. Exporting a pair again for the same date replaces its rows."""
        # Spark drops the sort within files if the optimizer detects that a partition column is constant.
        self._table.upsert(with_columns_evaluated_once(closes, as_of=F.lit(as_of)))

    def read(self, as_of: date, pair: str | None = None) -> DataFrame:
        """Return the export for `as_of`, optionally filtered to a single pair."""
        partition_filter = F.col("as_of") == as_of
        if pair is not None:
            partition_filter &= F.col("shard") == _shard(F.lit(pair))
        return filter_pairs(self._table.read(partition_filter), pair).drop("as_of")


def deduplicate_by_object_key(rows: DataFrame, priority_column: str) -> DataFrame:
    """For each archive object key, keep the rows with the highest value of `priority_column`."""
    keyed_rows = _with_object_key(rows.withColumn("run_date", local_date("run_ts")))
    return filter_max_per_group(keyed_rows, ["object_key"], priority_column).select(
        *rows.columns
    )


def _build_inventory_entries(
    rows: DataFrame, layout: str, columns: Sequence[str]
) -> DataFrame:
    """Build one entry per object, with its run's start as `modified_ts` and its size as a standalone CSV file."""
    header = ",".join(columns)
    line = F.to_csv(F.struct(*columns), CsvTable.options)
    return rows.groupBy("object_key", F.col("run_date").alias("folder_date")).agg(
        F.lit(layout).alias("layout"),
        F.lit(header).alias("header"),
        F.max("run_ts").alias("modified_ts"),
        F.count("*").alias("n_rows"),
        (F.sum(F.octet_length(line) + 1) + len(header) + 1).alias("size_bytes"),
    )


def _forecast_key() -> Column:
    return forecast_key(F.col("run_date"), F.col("pair"), F.col("model"))


def _with_object_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("object_key", _forecast_key())


def _shard(pair: Column) -> Column:
    return F.pmod(F.hash(pair), EXPORT_SHARDS)


def _repartition_by_pair(closes: DataFrame) -> DataFrame:
    """Repartition so that each pair's rows (at most one per day) are written to a single file."""
    return closes.repartition("pair")


def _repartition_by_quote_hour(quotes: DataFrame) -> DataFrame:
    """Repartition by quote hour so that all cores write the many small files of a backfill.

    A run's quotes are timestamped one second apart, so a long run is split across partitions.
    """
    num_partitions = quotes.sparkSession.sparkContext.defaultParallelism
    return quotes.repartition(num_partitions, F.floor(F.unix_seconds("ts_utc") / 3600))
