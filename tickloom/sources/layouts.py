"""Table partition layouts. Partition column names encode their settings, so a table's layout can be inferred."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    SEOUL_OFFSET,
    to_local_time,
    local_date,
    to_micros,
)
from tickloom.sources.folders import HadoopPath

PartitionSpec = dict[str, Column]

# Partition periods (Seoul time) for tick-level tables, each with a function from timestamp to partition value.
PERIODS = {
    "hour": lambda ts: F.concat(
        local_date(ts), F.lit("-"), F.lpad(F.hour(to_local_time(ts)), 2, "0")
    ),
    "day": local_date,
    "month": lambda ts: F.trunc(local_date(ts), "month"),
}
_MAX_PERIOD_LENGTH = {"hour": timedelta(hours=1), "day": DAY, "month": 31 * DAY}

# Partition column name prefixes, as in `kst_day=2025-10-15/range_of_48=19/shard_of_4=3`.
PERIOD = "kst_"
RANGE = "range_of_"
SHARD = "shard_of_"
OPEN_DAY = "day_from_"


def get_partition_setting(partition_cols: Sequence[str], prefix: str) -> str | None:
    """Return the suffix of the first partition column that starts with `prefix`, or None if there is none."""
    return next(
        (
            name.removeprefix(prefix)
            for name in partition_cols
            if name.startswith(prefix)
        ),
        None,
    )


def time_partitions(ts_col: str, period: str, ranges: int) -> PartitionSpec:
    """Partition by `period`, then split each period into `ranges` equal time ranges."""
    period_length = _MAX_PERIOD_LENGTH[period]
    elapsed = F.pmod(
        F.unix_micros(ts_col) + to_micros(SEOUL_OFFSET),
        to_micros(min(period_length, DAY)),
    )
    if period == "month":
        elapsed += (F.dayofmonth(local_date(ts_col)) - 1) * to_micros(DAY)
    range_spec = (
        {f"{RANGE}{ranges}": F.floor(elapsed * ranges / to_micros(period_length))}
        if ranges > 1
        else {}
    )
    return {f"{PERIOD}{period}": PERIODS[period](ts_col), **range_spec}


def range_duration(period: str, ranges: int) -> timedelta:
    return _MAX_PERIOD_LENGTH[period] // ranges


def shard_partition(num_shards: int, *columns: Column | str) -> PartitionSpec:
    """Hash-partition by `columns` into `num_shards` shards."""
    return (
        {f"{SHARD}{num_shards}": F.pmod(F.hash(*columns), num_shards)}
        if num_shards > 1
        else {}
    )


def get_shard_count(table_path: HadoopPath, default: int) -> int:
    partition_cols = table_path.partition_levels()
    return (
        int(get_partition_setting(partition_cols, SHARD) or 1)
        if partition_cols
        else default
    )


def month_partition(date_col: Column | str) -> PartitionSpec:
    return {f"{PERIOD}month": F.trunc(date_col, "month")}


def get_day_partition_levels(
    date_col: str, first_open_day: date | None
) -> PartitionSpec:
    """Partition by month, then by day from `first_open_day` onwards. Earlier days share day partition 0."""
    if first_open_day is None:
        return month_partition(date_col)
    day_partition = F.when(
        F.unix_date(date_col) >= (first_open_day - date(1970, 1, 1)).days,
        F.dayofmonth(date_col),
    ).otherwise(0)
    return {
        **month_partition(date_col),
        f"{OPEN_DAY}{first_open_day.isoformat().replace('-', '')}": day_partition,
    }
