"""The archive inventory: one metadata row per object, so that listing and retention never read the objects."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.archive_keys import parse_pair_from_key
from tickloom.operators.archive import describe_objects, detect_store_changes
from tickloom.schemas import INVENTORY
from tickloom.session import concurrently, materialise
from tickloom.sources.folders import HadoopPath
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.layouts import shard_partition, get_shard_count
from tickloom.sources.turns import TableLockManager

# Partition value for objects whose key has no date.
_UNDATED_PARTITION_DATE = date(1970, 1, 1)


class Inventory:
    """Each object's write time, layout, header, row count and size, partitioned by its key's date and pair hash.

    `is_new` marks objects written by the warehouse. The others were imported from an existing store.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int) -> None:
        root = HadoopPath(spark, path)
        self._shards = get_shard_count(root, shards)
        self._turns = TableLockManager(root / "_turns")
        partitions = {
            "folder_day": F.coalesce("folder_date", F.lit(_UNDATED_PARTITION_DATE)),
            **self._shard(parse_pair_from_key("object_key")),
        }
        self._table = KeyedTable(
            spark, path, INVENTORY, ["object_key"], partitions, version=["is_new"]
        )

    def record(self, entries: DataFrame, writes: Sequence[Callable[[], None]]) -> None:
        """Run the object `writes`, then upsert their `entries` by object key.

        Writers hold a lock, so each entry reflects its key's last write. Retry an interrupted write to complete it.
        """
        with self._turns.take():
            concurrently(self._table.spark, writes)
            self._table.upsert(entries.withColumn("is_new", F.lit(True)))

    def adopt(self, objects: DataFrame) -> None:
        """Scan an existing store's objects once and register them, skipping keys that the warehouse has written."""
        with self._turns.take():
            self._table.upsert(
                describe_objects(objects).withColumn("is_new", F.lit(False))
            )

    def reconcile(self, objects: DataFrame) -> DataFrame:
        """Sync the imported entries with the full current store and return the result of `detect_store_changes`.

        Objects deleted from the store, e.g. by an expiry rule, are tombstoned and excluded from all listings. Only
        objects at least as recent as the oldest added or rewritten one are read. An unchanged store updates no entries.
        """
        with self._turns.take():
            self._table.create()
            entries = self.read()
            changes = materialise(detect_store_changes(entries, objects))
            min_modified_micros = changes.agg(
                F.min(F.unix_micros("modified_ts"))
            ).first()[0]
            recent_objects = objects.filter(
                F.col("modified_ts")
                >= F.timestamp_micros(F.lit(min_modified_micros).cast("long"))
            )
            changed_entries = (
                describe_objects(recent_objects)
                .join(changes, "object_key", "left_semi")
                .withColumn("is_new", F.lit(False))
            )
            removed_entries = entries.join(
                changes.filter("change = 'removed'"), "object_key", "left_semi"
            )
            self._table.upsert(
                changed_entries.unionByName(
                    removed_entries.withColumn("is_gone", F.lit(True)),
                    allowMissingColumns=True,
                )
            )
        return changes

    def read(self, day: date | None = None, pair: str | None = None) -> DataFrame:
        """Return entries, optionally filtered to one day or one pair's forecasts. Other partitions are pruned."""
        predicate = F.col("is_gone").isNull()
        if day is not None:
            predicate &= (F.col("folder_day") == day) & (F.col("folder_date") == day)
        if pair is not None:
            predicate &= parse_pair_from_key("object_key") == pair
            for partition_column, shard in self._shard(F.lit(pair)).items():
                predicate &= F.col(partition_column) == shard
        return self._table.read(predicate, day and f"folder_day={day}").drop("is_gone")

    def _shard(self, pair: Column) -> dict[str, Column]:
        return shard_partition(self._shards, pair)
