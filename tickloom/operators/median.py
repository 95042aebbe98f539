"""An exact median that, unlike Spark's built-in `median`, does not collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram bins per doubling of the value, which makes a bin about 0.02% wide.
BINS_PER_OCTAVE = 4096


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` of a non-negative, non-null column per group; an even count averages the middle two values.

    A histogram locates the one or two narrow bins that contain the middle ranks, and only the distinct values in
    those bins are sorted.
    """
    value = F.col(value_col)
    bin_index = F.when(value > 0, F.rint(F.log2(value) * BINS_PER_OCTAVE)).otherwise(
        float("-inf")
    )
    binned = df.select(*group_cols, value_col, bin_index.alias("bin"))

    histogram = binned.groupBy(*group_cols, "bin").count()
    cumulative_histogram = histogram.withColumns(
        {
            "total": F.sum("count").over(Window.partitionBy(*group_cols)),
            "before": _cumulative_count_before(group_cols, "bin"),
        }
    )
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    middle_bins = cumulative_histogram.filter(
        _contains_rank(lower_rank) | _contains_rank(upper_rank)
    ).drop("count")

    candidates = (
        binned.join(middle_bins, [*group_cols, "bin"])
        .groupBy(*middle_bins.columns, value_col)
        .count()
    )
    ranked = candidates.withColumn(
        "before",
        F.col("before") + _cumulative_count_before([*group_cols, "bin"], value_col),
    )
    lower_value, upper_value = (
        F.max(F.when(_contains_rank(rank), value)) for rank in (lower_rank, upper_rank)
    )
    return ranked.groupBy(*group_cols).agg(
        ((lower_value + upper_value) / 2).alias("median")
    )


def _cumulative_count_before(group_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    return (F.col("before") < rank) & (rank <= F.col("before") + F.col("count"))
