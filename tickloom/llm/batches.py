"""Helpers for running vectorised Python on Arrow batch slices that are bounded by byte size rather than row count."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import runs

# Intermediate arrays use about 30x the input text size. Texts are never split, so a long one can exceed this limit.
SLICE_BYTES = 3 * 2**20
_ROW_OVERHEAD_BYTES = 64
# A large corpus has millions of shards, far more than a shuffle can track as separate partitions.
MAX_TASKS = 2**16

Columns = Mapping[str, object]
SliceFunction = Callable[[pa.RecordBatch], Columns]


def with_batch_columns(
    df: DataFrame,
    func: SliceFunction,
    inputs: Mapping[str, Column],
    output_ddl: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `output_ddl` columns, which `func` computes one row per input row. Only `inputs` are sent to Python."""
    return_type = StructType.fromDDL(output_ddl)
    schema = to_arrow_schema(return_type)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(map(pa.RecordBatch.from_struct_array, structs), size):
            yield to_record_batch(func(batch), schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    batch_udf = F.arrow_udf(run, return_type).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(
        temp_col,
        batch_udf(F.struct(*[column.alias(name) for name, column in inputs.items()])),
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in return_type.names}
    ).drop(temp_col)


def map_slices(
    df: DataFrame, func: SliceFunction, output_ddl: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to each slice of `df`. It may return any number of rows."""
    schema = arrow_schema(output_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(batch), schema) for batch in iter_slices(batches, size)
        )

    return df.mapInArrow(run, output_ddl)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    output_ddl: str,
    shards: int,
    most_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Apply `func` to each of the `shards` groups identified by the `shard` column.

    Shards are distributed evenly over at most `most_tasks` tasks, or `spark.sql.shuffle.partitions` if that is larger.
    Each task processes its shards sequentially, so `func` holds only one in memory at a time.
    """
    num_partitions = min(
        shards,
        max(most_tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    return map_groups(
        df.repartitionById(num_partitions, "shard"), "shard", func, output_ddl
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], output_ddl: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller is responsible for bounding the group size."""
    schema = arrow_schema(output_ddl)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(group), schema)])

    return df.groupBy(key).applyInArrow(run, output_ddl)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    output_ddl: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key` and apply `func` to each pair of groups."""
    schema = arrow_schema(output_ddl)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(func(left_group, right_group), schema)]
        )

    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(run, output_ddl)
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive non-empty slices of about `size` bytes of text each."""
    for batch in batches:
        row_bytes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.binary()):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, length in zip(*runs(np.cumsum(row_bytes) // size)):
            yield batch.slice(start, length)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert named arrays or lists to a record batch with the given schema."""

    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
