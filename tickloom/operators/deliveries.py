"""Upsert conflict resolution for keys written by multiple deliveries.

A row's version consists of its `source`, its sequence number `seq` within that source, and the `stamp` that orders
deliveries across all sources. Within a source, the highest `seq` wins regardless of delivery order. Sequence numbers
are not comparable across sources, so in that case the later delivery wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import VERSION_COLUMNS

OUTCOMES = ("inserted", "updated", "resent", "repeated", "stale")


def classify_upserts(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    priority_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the matching stored row (`old`) and an upsert `outcome` to `batch_df`. Both inputs must be unique on `key`.

    - 'inserted': no stored row exists;
    - 'updated': the incoming row wins and has different values;
    - 'resent': the incoming row wins with the same values, so only the version advances;
    - 'repeated': the incoming row is a duplicate of the stored message;
    - 'stale': the stored row wins.

    A row with greater `priority_columns` values wins regardless of version. The winning row's stamp is raised to at
    least the stored stamp, so a key's version increases monotonically even when an old delivery completes late.
    """
    non_key_columns = [name for name in stored_df.columns if name not in key]
    joined_df = batch_df.join(
        stored_df.select(*key, F.struct(*non_key_columns).alias("old")),
        list(key),
        "left",
    )
    old = F.col("old")

    def is_unchanged(*names: str) -> Column:
        return F.struct(*names) == F.struct(*[old[name].alias(name) for name in names])

    stale_by_seq = F.when(
        is_unchanged("source") & (old["seq"] != F.col("seq")), old["seq"] > F.col("seq")
    )
    stale_by_priority = [
        F.when(old[name] != F.col(name), old[name] > F.col(name))
        for name in priority_columns
    ]
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(
            F.coalesce(*stale_by_priority, stale_by_seq, old["stamp"] > F.col("stamp")),
            "stale",
        )
        .when(
            ~is_unchanged(
                *[name for name in non_key_columns if name not in VERSION_COLUMNS]
            ),
            "updated",
        )
        .when(is_unchanged("source", "seq"), "repeated")
        .otherwise("resent")
    )
    return joined_df.withColumns(
        {"outcome": outcome, "stamp": F.greatest("stamp", old["stamp"])}
    )


def value_after_upsert(name: str) -> Column:
    """Return a column's value in the table after a row from `classify_upserts` has been applied."""
    return F.when(F.col("outcome") == "stale", F.col("old")[name]).otherwise(
        F.col(name)
    )


def with_latest_versions(
    stored_df: DataFrame,
    resends_df: DataFrame,
    key: Sequence[str],
    priority_columns: Sequence[str],
) -> DataFrame:
    """Update each stored row's version to that of its latest resend, if the resend is newer."""
    version = _version_struct(priority_columns)
    joined_df = stored_df.join(
        get_latest_resends(resends_df, key, priority_columns).select(
            *key, version.alias("resent")
        ),
        list(key),
        "left",
    )
    return joined_df.withColumns(
        {name: F.greatest(version, "resent")[name] for name in VERSION_COLUMNS}
    ).drop("resent")


def get_latest_resends(
    resends_df: DataFrame, key: Sequence[str], priority_columns: Sequence[str]
) -> DataFrame:
    """Return the highest-version resend for each key. Older resends can no longer affect an upsert."""
    return (
        resends_df.groupBy(*key)
        .agg(F.max(_version_struct(priority_columns)).alias("last"))
        .select(*key, "last.*")
    )


def deduplicate_by_version(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows across deliveries by `key`: highest `seq` within each source, then latest `stamp`."""
    for group_columns, order_column in ([*key, "source"], "seq"), (key, "stamp"):
        struct_fields = dict.fromkeys(
            [order_column, *[name for name in df.columns if name not in group_columns]]
        )
        df = (
            df.groupBy(*group_columns)
            .agg(F.max(F.struct(*struct_fields)).alias("last"))
            .select(*group_columns, "last.*")
        )
    return df


def _version_struct(priority_columns: Sequence[str]) -> Column:
    return F.struct(*priority_columns, "stamp", "seq", "source")
