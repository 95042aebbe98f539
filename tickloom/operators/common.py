"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import split_lines

Pairs = str | Sequence[str] | None


def filter_pairs(rows: DataFrame, pairs: Pairs) -> DataFrame:
    """Filter to one pair or a list of pairs by exact match. Return all rows when `pairs` is None."""
    if pairs is None:
        return rows
    return rows.filter(
        F.col("pair").isin([pairs] if isinstance(pairs, str) else list(pairs))
    )


def filter_dates(rows: DataFrame, as_of: date, lookback_days: int = 0) -> DataFrame:
    """Filter to rows dated on or after `as_of` minus `lookback_days`. There is no upper bound."""
    return rows.filter(F.col("kst_date") >= as_of - timedelta(days=lookback_days))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines an ordinary column's expression into every filter that references it. Generator output is not
    inlined, so the columns are emitted through a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def with_csv_lines(files_df: DataFrame, **columns: str) -> DataFrame:
    """Split each file's CSV `body` into data `lines`, and add the header's field count as `width`.

    Each keyword argument adds a column with the 1-based position of the given header name, or null if it is missing.
    """
    split_df = files_df.withColumn("all_lines", split_lines("body")).withColumn(
        "header", F.split(F.get("all_lines", 0), ",")
    )
    positions = {
        alias: F.nullifzero(F.array_position("header", name)).cast("int")
        for alias, name in columns.items()
    }
    lines = F.slice("all_lines", 2, F.size("all_lines"))
    return (
        with_columns_evaluated_once(split_df, width=F.size("header"), **positions)
        .withColumn("lines", lines)
        .drop("all_lines", "header")
    )


def explode_literals(values: Iterable[int]) -> Column:
    """Explode each row into one row per distinct value in a small list of literals."""
    return F.explode(F.lit(sorted(set(values))))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def filter_max_per_group(
    rows: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Keep the rows with the maximum `order_column` in each group. Ties are kept and nulls never match.

    Uses an aggregate and a join rather than a window, so skewed groups are partially aggregated before the shuffle
    and AQE can split skewed partitions in the join.
    """
    max_df = rows.groupBy(*group_columns).agg(F.max(order_column).alias(order_column))
    return rows.join(max_df, [*group_columns, order_column], "left_semi").select(
        *rows.columns
    )
