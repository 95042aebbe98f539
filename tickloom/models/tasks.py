"""Helpers for partitioning rows that each hold a block of a series and applying NumPy functions to them."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Input rows per output batch. Output can be a thousand times larger than its input, so batches are kept small.
_ROWS_PER_BATCH = 48

# Training tasks per core for large and small workloads. Starting a Python task takes about 0.1 s.
_TRAINING_WAVES = 12
_MIN_WAVES = 3

# Narrow buckets colocate rows of equal cost, which can often be batched together, in the same tasks.
_COST_BUCKETS_PER_OCTAVE = 64

# Fraction of tasks at the end of the stage that receive progressively less work.
_TAPER_FRACTION = 1 / 3


def map_blocks(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
    keep: Sequence[str],
    stacked_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to every row and emit one row per yielded tuple, along with the `keep` columns.

    Input columns are selected by the names of the function's positional parameters. Arrays are passed as NumPy views
    of Arrow memory. `result_ddl` is the schema of the yielded fields.

    With `stacked_columns`, adjacent rows are batched into one call if those columns have equal lengths and the other
    inputs have equal values. The stacked columns gain a leading row axis, and each yielded tuple must start with its
    index on that axis.
    """
    parameters = inspect.signature(func).parameters.values()
    input_columns = [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.POSITIONAL_OR_KEYWORD
    ]

    def apply_per_row(batch: list[SimpleNamespace]) -> Iterator[tuple]:
        return (
            (row_idx, *result)
            for row_idx, row in enumerate(batch)
            for result in func(**vars(row))
        )

    def get_group_key(row: SimpleNamespace) -> dict:
        return {
            name: np.shape(value) if name in stacked_columns else value
            for name, value in vars(row).items()
        }

    def apply_stacked(batch: list[SimpleNamespace]) -> Iterator[tuple]:
        for group_key, group in groupby(
            range(len(batch)), lambda row_idx: get_group_key(batch[row_idx])
        ):
            indices = list(group)
            arrays = {
                name: np.stack([getattr(batch[row_idx], name) for row_idx in indices])
                for name in stacked_columns
            }
            yield from (
                (indices[stack_idx], *result)
                for stack_idx, *result in func(**group_key | arrays)
            )

    return map_batches(
        df,
        apply_stacked if stacked_columns else apply_per_row,
        input_columns,
        result_ddl,
        keep,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[list[SimpleNamespace]], Iterable[tuple]],
    input_columns: Sequence[str],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like `map_blocks`, but apply `func` to batches of rows. Each tuple must start with its input row's index."""
    df = df.select(*dict.fromkeys([*keep, *input_columns]))
    result_schema = StructType.fromDDL(result_ddl)
    result_fields = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                rows = zip(*[_column_to_list(chunk[name]) for name in input_columns])
                if results := list(
                    func(
                        [
                            SimpleNamespace(**dict(zip(input_columns, row)))
                            for row in rows
                        ]
                    )
                ):
                    row_indices, *columns = zip(*results)
                    output = chunk.select(list(keep)).take(list(row_indices))
                    for field, column in zip(result_fields, columns):
                        output = output.append_column(
                            field, pa.array(column, field.type)
                        )
                    yield output

    return df.mapInArrow(
        process_partition,
        StructType([df.schema[name] for name in keep] + result_schema.fields),
    )


def spread(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` across all cores. AQE would otherwise coalesce these small but compute-heavy partitions.

    The key is hashed so that Spark does not reuse an existing partitioning on it, which AQE could still coalesce.
    """
    return df.repartition(_task_count(df, waves=1), F.xxhash64(*key))


def repartition_by_cost(
    df: DataFrame, cost: Column, key: Sequence[str], min_task_cost: float = 1.0
) -> DataFrame:
    """Repartition into many tasks of similar total `cost`, with the most expensive rows first to avoid stragglers.

    Rows are bucketed by log cost, and each bucket is hashed across a number of tasks proportional to its total cost.
    The final tasks get progressively smaller so that all cores finish together. Fewer tasks are used if the average
    task would cost less than `min_task_cost`. `df` is scanned twice, so it should be cheap to compute.
    """
    cost = F.greatest(cost, F.lit(1.0))
    bucket = -F.floor(_COST_BUCKETS_PER_OCTAVE * F.log2(cost))
    buckets, bucket_costs = zip(
        *sorted(df.groupBy(bucket).agg(F.sum(cost)).collect() or [(0, 1.0)])
    )
    min_tasks = _MIN_WAVES * df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(_task_count(df, _TRAINING_WAVES), int(sum(bucket_costs) / min_task_cost)),
        min_tasks,
    )
    bounds = F.lit(
        [
            cumulative_cost / sum(bucket_costs)
            for cumulative_cost in accumulate(bucket_costs, initial=0.0)
        ]
    )
    bucket_pos = F.array_position(F.lit(list(buckets)), bucket).cast("int")
    lower = F.element_at(bounds, bucket_pos)
    upper = F.element_at(bounds, bucket_pos + 1)
    cost_fraction = lower + (upper - lower) * F.pmod(F.xxhash64(*key), 2**20) / 2**20
    return df.repartitionById(
        n_tasks, (n_tasks * _tapered_task_fraction(cost_fraction)).cast("int")
    )


def _tapered_task_fraction(cost_fraction: Column) -> Column:
    """Map a cumulative fraction of the total cost to the fraction of tasks that process it."""
    untapered = cost_fraction * (1 - _TAPER_FRACTION / 2)
    remaining = F.greatest(1 - cost_fraction, F.lit(0.0)) * (1 - _TAPER_FRACTION / 2)
    return F.when(untapered < 1 - _TAPER_FRACTION, untapered).otherwise(
        1 - F.sqrt(2 * _TAPER_FRACTION * remaining)
    )


def _task_count(df: DataFrame, waves: int) -> int:
    """Return `waves` tasks per core, but at least the configured number of shuffle partitions.

    The lower bound is needed because an autoscaling cluster starts with few cores.
    """
    spark = df.sparkSession
    return max(
        waves * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [cell.values.to_numpy() for cell in column]
    return column.to_pylist()
