"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import StagingArea, stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) for undirected edges (a, b), where root is the component's smallest node and has no row.

    Each step is an aggregation and a join, so no task collects a node's adjacency list and the edge count never grows.
    Each iteration's staged output replaces the previous one. The iteration count is roughly logarithmic in the length
    of the longest path.
    """
    edges_df = pairs_df.filter(F.col("a") != F.col("b"))
    edges_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with StagingArea() as staging:
        edges_df = staging.stage(edges_df.distinct())
        while True:
            previous_df, edges_df = edges_df, staging.stage(
                _small_star(_large_star(edges_df))
            )
            staging.release(previous_df)
            if edges_df.filter("moved").isEmpty():
                return stage(edges_df.drop("moved"))


def _min_neighbours(edges_df: DataFrame, key_alias: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    return edges_df.join(
        _min_neighbours(edges_df, "via"), F.col("root") == F.col("via"), "left"
    ).select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    needs_relink = F.col("root") != F.col("lowest")
    relinked_df = edges_df.join(_min_neighbours(edges_df, "node"), "node").select(
        F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        (F.col("moved") | needs_relink).alias("moved"),
    )
    return relinked_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
