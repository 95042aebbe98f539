"""Upserts into a plain partitioned dataset: new keys are appended, and partitions with changed rows are rewritten."""

from __future__ import annotations

import math
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial, reduce
from operator import and_, or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import DAY, to_micros
from tickloom.operators.merge import diff_rows, replace_groups, upsert
from tickloom.session import cached, materialise
from tickloom.sources.folders import HadoopPath
from tickloom.sources.layouts import SHARD
from tickloom.sources.turns import check_locks_held

_STAGING_DIR = "_staged"
_READY_MARKER = "ready"
_RECOVERED_MARKER = "recovered"
_CATALOG_NAMES = "_catalog_names"

# Partition values that Spark writes to a directory name without escaping.
_PLAIN_VALUE_PATTERN = "[A-Za-z0-9_+-]+"

# Maximum number of time ranges in a scan filter. Beyond this, neighbouring ranges are merged.
_MAX_SCAN_RANGES = 16


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A single-writer Parquet table with one row per key, readable by any Parquet reader.

    `partitions` maps each partition column to an expression over the key; a merge reads only the partitions that its
    batch touches. Partition values are calendar periods or small fixed sets, which bounds the partition count.
    `instant` names a timestamp column in the key, which a merge also uses to skip files and row groups, and `grain` is
    the time span of one partition. `version` is passed to `upsert`. Files are sorted by `order`, defaulting to the key,
    and `distribute` overrides how rows are repartitioned across write tasks. With `all_or_nothing`, inserts also
    rewrite their partitions, so a crash never leaves a partially written batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitions: Mapping[str, Column]
    version: Sequence[str] = ()
    instant: str | None = None
    order: Sequence[str] = ()
    distribute: Callable[[DataFrame], DataFrame] | None = None
    grain: timedelta = DAY
    all_or_nothing: bool = False

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[Mapping[str, str]] = {}

    def create(self) -> None:
        """Create the table if it does not exist, and recover any merge that was interrupted while publishing."""
        self._root.make_folder()
        self._recover()

    def companion(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return a side table with the same partitioning, stored in a subdirectory that this table's readers ignore."""
        path = f"{self.path}/_{name}"
        return KeyedTable(
            self.spark,
            path,
            schema,
            key,
            self.partitions,
            instant=self.instant,
            grain=self.grain,
        )

    def read(
        self, predicate: Column | None = None, folder: str | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        `predicate` may reference partition columns for pruning. With `folder`, other partitions are not even listed.
        """
        self._require_whole()
        if not ((self._root / folder).exists() if folder else self._has_partitions()):
            return self.no_rows()
        df = self._load([f"{self.path}/{folder}" if folder else self.path])
        return (df if predicate is None else df.filter(predicate)).select(
            *self.schema.names
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that could match a key in `df`, pruned to its partitions and time ranges."""
        return self._read_spans(self._spans(df, self._folder))

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`."""
        return self._with_keys_of(self.read_around(df), df)

    def read_intervals(
        self, df: DataFrame, start_col: str, width: timedelta
    ) -> DataFrame:
        """Read all shards, pruned to the ranges that cover the clock-aligned intervals starting at `start_col`."""
        first = F.col("first")
        last = F.col("first") + to_micros(width) - 1
        step = F.lit(to_micros(self.grain))
        starts_df = df.select(F.unix_micros(start_col).alias("first"))
        steps_df = starts_df.withColumn(
            "step", F.explode(F.array_append(F.sequence(first, last, step), last))
        )
        folder = F.concat_ws(
            "/",
            *[
                segment
                for name, segment in self._levels.items()
                if not name.startswith(SHARD)
            ],
        )
        bounds = self._spans(
            steps_df.withColumn(self.instant, F.timestamp_micros("step")),
            folder,
            (first, last),
        )
        return self._read_spans(bounds)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's columns."""
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._write(self._placed(self._conform(df)), "append")
        self._tell_catalog()

    def upsert(self, batch_df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Upsert a batch with one row per key. Columns in `keep` retain their stored values on update."""
        self.merge(
            batch_df, partial(upsert, key=self.key, version=self.version, keep=keep)
        )

    def insert_missing(self, batch_df: DataFrame) -> None:
        """Insert the rows whose keys are not yet in the table, leaving existing rows unchanged."""
        self.merge(
            batch_df,
            lambda stored_df, new_df: replace_groups(new_df, stored_df, self.key),
        )

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the stored rows that match a key in the batch with `merge_fn(matched_df, batch_df)`.

        Only partitions in which a stored row changes are rewritten. Other new rows are appended, and replaying a batch
        writes nothing. When there are no stored rows, `merge_fn` must return the batch.
        """
        self.create()
        if not (self._has_partitions() or self.all_or_nothing):
            self.append(batch_df)
            return
        with cached(
            self._conform(batch_df)
        ) as batch_df, self._staging_folder() as staging_dir:
            partition_bounds = self._spans(batch_df, self._folder)
            with cached(
                self._with_keys_of(self._read_spans(partition_bounds), batch_df)
            ) as matched_df:
                # Materialise the diff, because its source files are about to be overwritten.
                changes_df = materialise(
                    diff_rows(
                        matched_df, self._conform(merge_fn(matched_df, batch_df))
                    ),
                    (staging_dir / "changes").path,
                )
            self._apply(changes_df)
        self._tell_catalog(list(partition_bounds))

    def compact(self, df: DataFrame) -> None:
        """Compact the partitions that `df` touches. Streaming appends leave many small files."""
        self.create()
        self._compact(self._spans(df, self._folder))

    def keep_current(self, catalog_name: str) -> None:
        """Register a catalog table so that every later merge adds its partitions to it and refreshes it."""
        (self._root / _CATALOG_NAMES / catalog_name).touch()
        self._tell_catalog()

    def _apply(self, changes_df: DataFrame) -> None:
        modified_by_folder = dict(
            changes_df.groupBy(self._folder).agg(F.max(F.col("n_before") > 0)).collect()
        )
        rewrite_folders = [
            folder
            for folder, modified in modified_by_folder.items()
            if modified or self.all_or_nothing
        ]
        added_df = changes_df.select(
            F.inline(F.array_repeat(F.struct(*self.schema.names), F.col("n_after")))
        )
        removed_df = changes_df.filter("n_before > 0").select(
            F.struct("*").alias("old")
        )
        join_condition = reduce(
            and_,
            [F.col(name).eqNullSafe(F.col("old")[name]) for name in self.schema.names],
        )
        unchanged_df = self._read_folders(self._existing(rewrite_folders)).join(
            removed_df, join_condition, "left_anti"
        )
        self._store(unchanged_df, added_df, rewrite_folders, list(modified_by_folder))

    def _store(
        self,
        unchanged_df: DataFrame,
        added_df: DataFrame,
        rewrite_folders: list[str],
        affected_folders: list[str],
    ) -> None:
        """Rewrite `rewrite_folders` from both DataFrames, and append to the remaining `affected_folders`."""
        if rewrite_folders:
            self._rewrite(
                added_df.filter(self._folder.isin(rewrite_folders)).unionByName(
                    unchanged_df
                )
            )
        if set(affected_folders) - set(rewrite_folders):
            self._write(
                self._placed(added_df.filter(~self._folder.isin(rewrite_folders))),
                "append",
            )

    def _compact(self, folders: Iterable[str]) -> None:
        if existing_folders := self._existing(folders):
            self._rewrite(self._read_folders(existing_folders))

    def _recover(self) -> None:
        for staging_dir in self._unpublished():
            self._publish(staging_dir)
            (staging_dir / _RECOVERED_MARKER).touch()
            self._tell_catalog()

    def _staging_folder(self) -> AbstractContextManager[HadoopPath]:
        return (self._root / _STAGING_DIR).temporary_folder()

    def _conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Cast to the table schema. Missing columns become null, and a null in a required column fails the write."""
        select_exprs = []
        for field in self.schema:
            expr = f"CAST({field.name if field.name in df.columns else 'NULL'} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
            select_exprs.append(f"{expr} AS {field.name}")
        return df.selectExpr(*select_exprs, *[f"`{name}`" for name in extra_columns])

    def _with_keys_of(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return stored_df.join(
            keys_df.select(*self.key), list(self.key), "left_semi"
        ).select(*self.schema.names)

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that `df` touches, via a staging directory.

        Partition overwrite is not atomic, so staging lets `create` recover after a crash. The rows are staged already
        distributed for the final write, so publishing them needs no second shuffle.
        """
        with self._staging_folder() as staging_dir:
            self._sorted(self._placed(df)).write.parquet((staging_dir / "rows").path)
            check_locks_held()
            with staging_dir.temporary_marker(_READY_MARKER):
                self._publish(staging_dir)

    def _publish(self, staging_dir: HadoopPath) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").path
        )
        self._write(staged_df.withColumns(dict(self.partitions)), "overwrite")

    def _unpublished(self) -> list[HadoopPath]:
        staging_dirs = [
            self._root / _STAGING_DIR / name
            for name in (self._root / _STAGING_DIR).children()
        ]
        return [
            path
            for path in staging_dirs
            if (path / _READY_MARKER).exists()
            and not (path / _RECOVERED_MARKER).exists()
        ]

    def _require_whole(self) -> None:
        if self._unpublished():
            raise RuntimeError(
                f"{self.path} is in the middle of a merge; wait for its writer, or call create()"
            )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add partition columns and distribute rows. Rebalancing avoids small files and splits large partitions."""
        df = df.withColumns(dict(self.partitions))
        return (
            self.distribute(df)
            if self.distribute
            else df.hint("rebalance", *self.partitions)
        )

    def _sorted(self, partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(
            *self.partitions, *(self.order or self.key)
        )

    def _write(self, partitioned_df: DataFrame, mode: str) -> None:
        check_locks_held()
        # With the default attempt ID, an append would also commit task output left behind by a killed job.
        writer = self._sorted(partitioned_df).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.options(partitionOverwriteMode="DYNAMIC", **self.options).save(
            self.path, self.file_format, mode, list(self.partitions)
        )

    def _tell_catalog(self, folders: Sequence[str] | None = None) -> None:
        """Add `folders` (by default all partitions) to the registered tables in this session's catalog."""
        catalog = self.spark.catalog
        for table_name in filter(
            catalog.tableExists, (self._root / _CATALOG_NAMES).children()
        ):
            if folders is None:
                catalog.recoverPartitions(table_name)
            elif folders:
                specs = [
                    re.sub(f"=({_PLAIN_VALUE_PATTERN})", r"='\1'", folder).replace(
                        "/", ", "
                    )
                    for folder in folders
                ]
                partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
                )
            catalog.refreshTable(table_name)

    @cached_property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _has_partitions(self) -> bool:
        return self._root.any_partition() is not None

    @cached_property
    def _levels(self) -> dict[str, Column]:
        return {
            name: F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in self.partitions.items()
        }

    @cached_property
    def _folder(self) -> Column:
        return F.concat_ws("/", *self._levels.values())

    def _spans(
        self, df: DataFrame, folder: Column, bound_cols: Sequence[Column] = ()
    ) -> dict[str, tuple[int, int]]:
        """Map each partition that `df` touches to the min and max of `instant` (or `bound_cols`), in microseconds."""
        first, last = (
            bound_cols
            or [F.unix_micros(self.instant) if self.instant else F.lit(0)] * 2
        )
        partition_bounds = dict(
            df.groupBy(folder).agg(F.struct(F.min(first), F.max(last))).collect()
        )
        path_pattern = "/?".join(
            f"({name}={_PLAIN_VALUE_PATTERN})?" for name in self.partitions
        )
        if invalid_folders := [
            name for name in partition_bounds if not re.fullmatch(path_pattern, name)
        ]:
            raise ValueError(
                f"not a valid partition of {self.path}: {invalid_folders[0]!r}"
            )
        return partition_bounds

    def _read_spans(self, partition_bounds: Mapping[str, tuple[int, int]]) -> DataFrame:
        self._require_whole()
        existing_folders = self._existing(partition_bounds)
        df = self._read_folders(existing_folders)
        ranges = sorted(partition_bounds[folder] for folder in existing_folders)
        if not self.instant or not ranges:
            return df
        group_size = math.ceil(len(ranges) / _MAX_SCAN_RANGES)
        groups = [ranges[i : i + group_size] for i in range(0, len(ranges), group_size)]
        merged_ranges = [
            (group[0][0], max(last for _, last in group)) for group in groups
        ]
        return df.filter(
            reduce(or_, [self._during(first, last) for first, last in merged_ranges])
        )

    def _existing(self, folders: Iterable[str]) -> list[str]:
        return [folder for folder in folders if (self._root / folder).exists()]

    def _during(self, first: int, last: int) -> Column:
        """Build a time range predicate with no bound earlier than 1970.

        Spark converts pushed-down bounds through the Julian calendar, in which some historical dates do not exist.
        """
        upper_bound = F.col(self.instant) <= F.timestamp_micros(F.lit(max(last, 0)))
        return (
            upper_bound
            if first < 0
            else upper_bound & (F.col(self.instant) >= F.timestamp_micros(F.lit(first)))
        )

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self._load(paths).select(*self.schema.names) if paths else self.no_rows()

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self.options
        )
