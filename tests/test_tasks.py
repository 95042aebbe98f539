"""Tests for cost-based partitioning of model fits across Spark tasks."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql import functions as F

from tickloom.models import recurrent_fit
from tickloom.models.tasks import repartition_by_cost


def test_expensive_fits_are_scheduled_first_without_partition_skew(spark):
    fits_df = spark.range(10_000).withColumn(
        "cost", F.when(F.col("id") < 300, 200.0).otherwise(1.0)
    )
    by_partition = repartition_by_cost(fits_df, F.col("cost"), ["id"]).groupBy(
        F.spark_partition_id()
    )
    _, total_costs, max_costs = zip(
        *sorted(by_partition.agg(F.sum("cost"), F.max("cost")).collect())
    )
    assert (
        sum(total_costs) == 69_700
        and max(total_costs) < 2 * sum(total_costs) / len(total_costs) + 1_000
    )
    assert list(max_costs) == sorted(max_costs, reverse=True)


def test_handles_empty_input_and_null_or_non_positive_costs(spark):
    assert repartition_by_cost(spark.range(0), F.col("id"), ["id"]).collect() == []
    assert (
        len(
            repartition_by_cost(
                spark.range(3), F.nullif(-F.col("id"), F.lit(-1)), ["id"]
            ).collect()
        )
        == 3
    )


def test_last_partitions_are_small_to_avoid_stragglers(spark):
    partitioned_df = repartition_by_cost(
        spark.range(100_000), F.col("id") * 0.0 + 5, ["id"]
    )
    _, row_counts = zip(
        *sorted(partitioned_df.groupBy(F.spark_partition_id()).count().collect())
    )
    assert sum(row_counts) == 100_000 and row_counts[-1] < row_counts[0] / 5


def test_single_window_fit_cost_is_not_underestimated(spark):
    settings = {"base": "gru", "ctx": 4, "h": 1, "epochs": 1, "lr": 0.1, "seed": 0}
    fits_df = (
        spark.range(600)
        .toDF("pair")
        .withColumns({name: F.lit(value) for name, value in settings.items()})
    )
    fits_df = fits_df.withColumn(
        "z", F.array_repeat(F.lit(0.5), F.when(F.col("pair") < 300, 104).otherwise(5))
    )
    with patch.object(
        recurrent_fit,
        "map_blocks",
        lambda df, *_: df.withColumn("task", F.spark_partition_id()),
    ):
        partitioned_df = recurrent_fit.fit(fits_df, recurrent_fit.NetworkSize())
    task_counts = dict(
        partitioned_df.groupBy(F.size("z")).agg(F.count_distinct("task")).collect()
    )
    assert task_counts[5] > task_counts[104] / 4
