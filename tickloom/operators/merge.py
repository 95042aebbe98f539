"""Upserts as DataFrame transformations that take the stored rows and a batch, and return the merged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str = "seq", *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_col` for each key, plus any `extra_aggs` computed over the key's rows."""
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*key, order_col)
    ]
    return df.groupBy(*key).agg(
        *latest_values, F.max(order_col).alias(order_col), *extra_aggs
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert the batch's new keys and update existing ones. Both inputs must have one row per key.

    A stored row that is newer than the batch row on the `version` columns is left unchanged, which makes the result
    independent of batch order. A version column that is null in either row is skipped. Columns in `keep` retain their
    stored values on update.
    """
    if not version and not keep:
        return replace_groups(stored, batch, key)

    value_cols = [name for name in stored.columns if name not in key]
    old, new = F.col("old"), F.col("new")
    joined = stored.select(*key, F.struct(*value_cols).alias("old")).join(
        batch.select(*key, F.struct(*value_cols).alias("new")), list(key), "full_outer"
    )
    stored_is_newer = F.lit(False)
    for name in reversed(version):
        stored_is_newer = F.when(
            old[name] != new[name], old[name] > new[name]
        ).otherwise(stored_is_newer)

    def merge_column(name: str) -> Column:
        use_stored = old.isNotNull() if name in keep else new.isNull() | stored_is_newer
        return F.when(use_stored, old[name]).otherwise(new[name]).alias(name)

    return joined.select(
        *[name if name in key else merge_column(name) for name in stored.columns]
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two tables, with `n_before` and `n_after`."""
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    conditions = {"n_before": ~F.col("is_after"), "n_after": F.col("is_after")}
    counts = combined.groupBy(*before.columns).agg(
        *[F.count_if(cond).cast("int").alias(n) for n, cond in conditions.items()]
    )
    return counts.filter("n_before != n_after")


def replace_groups(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop every stored row whose key is in the batch, then append the batch. A key may have multiple rows."""
    unmatched = stored.join(batch.select(*key), list(key), "left_anti")
    return unmatched.select(*stored.columns).unionByName(batch.select(*stored.columns))
