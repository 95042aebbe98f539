"""Table utilities shared by the corpus operators: staging, shard sizing, sampling and skewed joins."""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import temp_column_name
from tickloom.session import new_scratch_path, get_shared_dir
from tickloom.sources.folders import HadoopPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Staged rows can be megabytes each, so the writer checks the row group size starting from the first row.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}
# For tables dominated by large values that are already compressed.
_FAST_WRITE_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}
# Custom completion marker, because clusters may disable Spark's _SUCCESS file.
_FINISHED = "_FINISHED"

BROADCAST_BYTES = 32 * 2**20
_LOOKUP_ROW_BYTES = 128
_NUM_SALTS = 64

# Each session's original shuffle cleanup setting, stored once per write in progress as a reference count.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise `rows` as Parquet in the shared directory, or in the new directory `path`, to survive executor loss.

    The upstream shuffle files are never read again, so Spark is asked to clean them up as soon as the write finishes.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by its key and partitioned on disk by the `part` column."""

    spark: SparkSession
    name: str
    folder: HadoopPath

    def read(self, *parts: str) -> DataFrame:
        return self.spark.table(self.name).filter(F.col("part").isin(*parts))

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, matching columns by name and filling missing columns with null."""
        columns = [
            name if name in rows.columns else F.lit(None)
            for name in self.spark.table(self.name).columns
        ]
        with _shuffle_cleanup_enabled(self.spark):
            rows.select(columns).write.insertInto(self.name)

    @contextmanager
    def temporary_part(self, part: str) -> Iterator[None]:
        """Create a temporary partition that is dropped when the `with` block exits."""
        with self.folder.temporary_folder(f"part={part}"):
            yield
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (part = '{part}')"
            )


class StagingArea(ExitStack):
    """Manage staged tables that are deleted on release or when the `with` block exits. Nothing else is ever deleted."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def stage(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        folder = cleanup_stack.enter_context(
            HadoopPath(spark, get_shared_dir(spark)).temporary_folder()
        )
        table = stage(rows, (folder / "rows").path)
        self._folders[table] = cleanup_stack
        return table

    def bucketed(
        self, spark: SparkSession, schema: str, key: str, num_buckets: int
    ) -> BucketedTable:
        """Create an empty bucketed table.

        Spark stores bucketing metadata in the catalog, so the table is temporarily registered in the current database.
        """
        folder = self.enter_context(
            HadoopPath(spark, get_shared_dir(spark)).temporary_folder()
        )
        name = f"scratch{temp_column_name()}"
        location = re.sub(r"(['\\])", r"\\\1", folder.qualified())
        options = ", ".join(
            f"'{option}' = '{value}'"
            for option, value in (_STAGING_WRITE_OPTIONS | _FAST_WRITE_OPTIONS).items()
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema}, part string) USING parquet OPTIONS ({options}) PARTITIONED BY (part) "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        self.callback(spark.sql, f"DROP TABLE {name}")
        return BucketedTable(spark, name, folder)

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).close()


def stage_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Stage the result of `compute` under `folder` and return its path, reusing a completed earlier run if one exists.

    Each attempt writes to its own subdirectory, so partial output is never read or overwritten.
    """
    base_dir = HadoopPath(spark, folder)
    for name in sorted(base_dir.children()):
        if (base_dir / name / _FINISHED).exists():
            return (base_dir / name).path
    attempt_dir = base_dir / f"attempt-{uuid.uuid4().hex}"
    stage(compute(), attempt_dir.path)
    (attempt_dir / _FINISHED).touch()
    return attempt_dir.path


def compute_shard_count(rows: DataFrame, total_size: int, shard_size: int) -> int:
    """Return the number of shards of about `shard_size` needed for `total_size`, at least one per shuffle partition."""
    return max(
        math.ceil(total_size / shard_size),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def shard_id(num_shards: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int")


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows, independent of partitioning. Only about twice as many are shuffled."""
    sample_key = uniform(*rows.columns)
    return (
        rows.filter(sample_key < 2 * limit / max(rows.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    spread_by: str = "doc_id",
) -> DataFrame:
    """Left join `rows` to `lookup`, which has one narrow row per string `key`. The join is null-safe.

    The lookup is scanned to estimate its size, so it should be cheap to read. A small lookup is broadcast. A large one
    uses a salted join, so that a hot key in `rows` is still spread over many tasks.
    """
    estimated_bytes = (
        lookup.agg(
            F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + _LOOKUP_ROW_BYTES)
        ).first()[0]
        or 0
    )
    lookup_col = temp_column_name()
    salt_col = temp_column_name()
    packed_lookup = lookup.select(F.struct(*lookup.columns).alias(lookup_col))
    join_condition = F.col(key).eqNullSafe(F.col(lookup_col)[key])
    if estimated_bytes <= broadcast_bytes:
        joined = rows.join(F.broadcast(packed_lookup), join_condition, "left")
    else:
        salted_lookup = packed_lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        joined = rows.join(
            salted_lookup,
            join_condition & (F.col(salt_col) == shard_id(_NUM_SALTS, spread_by)),
            "left",
        )
    return joined.withColumns(
        {name: F.col(lookup_col)[name] for name in lookup.columns if name != key}
    ).drop(lookup_col, salt_col)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the first of several concurrent writes saves it and the last restores it.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            original_value = saved_values.pop()
            if not saved_values:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
                del _saved_settings[spark]
