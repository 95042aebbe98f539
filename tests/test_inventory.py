"""Test the archive inventory: write precedence, rerun scope and partition pruning. All files are synthetic."""

from __future__ import annotations

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import list_data_files, day, make_df, collect_sorted, utc
from tests.compare import assert_same_table, run_sql
from tests.odd_snapshot import write_edge_case_snapshot
from tickloom.operators.archive import summarise_archive_retention, list_archive
from tickloom.plans import history
from tickloom.plans.saving import archive_forecasts
from tickloom.queries import archive, archive_sql
from tickloom.schemas import ARCHIVE_OBJECTS, FORECAST_BATCHES
from tickloom.sources.inputs import read_archive_objects

FORECAST_KEY = "2025/01/10/forecast_A_gru.csv"


def write(
    warehouse, layout: str, run_ts: str, model: str = "gru", **forecasts: list[float]
) -> None:
    rows = [
        (i, pair, model, 1, day(9), 1.0, predictions)
        for i, (pair, predictions) in enumerate(forecasts.items())
    ]
    archive_forecasts(
        warehouse,
        make_df(warehouse.spark, rows, FORECAST_BATCHES),
        utc(run_ts),
        [layout],
    )


@pytest.mark.parametrize("odd", [False, True])
def test_inventory_matches_reference_sql(spark, snapshot, tmp_path, odd):
    write_edge_case_snapshot(tmp_path)
    data_dir = str(tmp_path) if odd else snapshot
    inventory_df = archive.archive_inventory(spark, data_dir)
    assert inventory_df.filter(
        "is_new AND size_bytes <= length(header) + n_rows"
    ).isEmpty()
    masked_df = inventory_df.withColumn(
        "size_bytes", F.when(~F.col("is_new"), F.col("size_bytes"))
    )
    assert_same_table(masked_df, run_sql(data_dir, archive_sql.INVENTORY_ENTRIES))


def test_last_write_wins_per_key_across_layouts(warehouse):
    warehouse = replace(warehouse, archive_shards=1)
    write(warehouse, "legacy", "2025-01-10T03:00", A=[1.0, 1.0], B=[1.0])
    write(warehouse, "full", "2025-01-10T01:00", A=[2.0])
    write(warehouse, "legacy", "2025-01-10T05:00", B=[3.0])

    assert collect_sorted(history.forecast_lines(warehouse), "pair", "y_pred") == [
        ("A", 2),
        ("B", 3),
    ]
    assert collect_sorted(history.read_object(warehouse, FORECAST_KEY)) == [
        (day(10), "A", "gru", 1, 2)
    ]
    (single_object_file,) = list_data_files(warehouse.path("archive/forecasts_full"))
    assert collect_sorted(
        warehouse.inventory().read(pair="A"),
        "layout",
        "modified_ts",
        "n_rows",
        "size_bytes",
    ) == [("full", utc("2025-01-10T01:00"), 1, single_object_file.stat().st_size)]
    with pytest.raises(KeyError):
        history.read_object(warehouse, FORECAST_KEY.replace("A", "C"))


def test_single_pair_rerun_rewrites_one_shard_and_preserves_other_modified_times(
    warehouse,
):
    write(
        warehouse,
        "full",
        "2025-01-10T01:00",
        **{f"P{i}_x": [1.0, 2.0] for i in range(200)},
    )
    archive_files, inventory_files = (
        list_data_files(warehouse.path(f"archive/{name}"))
        for name in ("forecasts_full", "inventory")
    )
    # A different pair and model that produce the same object key.
    write(
        replace(warehouse, archive_shards=3),
        "full",
        "2025-01-10T09:00",
        "x_gru",
        P7=[3.0],
    )
    for files_before in (archive_files, inventory_files):
        assert [path.exists() for path in files_before].count(False) == 1 and len(
            files_before
        ) == 16
    assert warehouse.forecast_archive().read().count() == 399
    assert collect_sorted(
        warehouse.inventory().read().groupBy("modified_ts", "n_rows").count()
    ) == [
        (utc("2025-01-10T01:00"), 2, 199),
        (utc("2025-01-10T09:00"), 1, 1),
    ]


def test_listing_and_retention_read_only_inventory_and_listing_prunes_partitions(
    spark, warehouse, capsys
):
    write(warehouse, "full", "2025-01-09T01:00", A=[1.0, 2.0, 3.0])
    write(warehouse, "rounded", "2025-01-10T01:00", A=[1.0, 2.0], B=[1.0])
    existing = [
        (FORECAST_KEY, utc("2025-01-01"), 9, "hidden"),
        ("notes.csv", utc("2025-01-01"), 9, "a\r\nb\r\n\r\nc"),
    ]
    warehouse.inventory().adopt(make_df(spark, existing, ARCHIVE_OBJECTS))
    for path in list_data_files(warehouse.path("archive")):
        if path.suffix == ".csv":
            path.unlink()

    retention_df = summarise_archive_retention(
        warehouse.inventory().read(), day(12), days=2
    )
    assert collect_sorted(
        retention_df, "run_date", "status", "n_objects", "n_rows"
    ) == [
        (day(1), "expired", 1, 2),
        (day(9), "expired", 1, 3),
        (day(10), "kept", 2, 3),
    ]
    listing_df = list_archive(
        history.list_objects(warehouse, day=day(10), pair="A"), day(10), "A"
    )
    assert collect_sorted(listing_df, "object_key", "modified_ts") == [
        (FORECAST_KEY, utc("2025-01-10T01:00"))
    ]
    assert all("folder_day=2025-01-10" in path for path in listing_df.inputFiles())
    listing_df.explain("formatted")
    (partition_filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert (
        re.search(r"folder_day#\d+ = 2025-01-10", partition_filters)
        and "shard_of_16" in partition_filters
    )


def test_external_bucket_is_listed_by_date_prefix(spark, tmp_path):
    bodies = {
        FORECAST_KEY: "kst_date",
        "2025/01/10/forecast_B_gru.csv": "",
        "2025/01/11/forecast_A_gru.csv": "kst_date",
    }
    for key, body in bodies.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(body)
    objects_df = read_archive_objects(spark, str(tmp_path), day(10))
    assert collect_sorted(list_archive(objects_df, day(10)), "pair", "size_bytes") == [
        ("A", 8),
        ("B", 0),
    ]
    assert all("/2025/01/10/" in path for path in objects_df.inputFiles())
    assert read_archive_objects(spark, str(tmp_path), day(12)).isEmpty()


def test_reconcile_syncs_external_changes_and_preserves_warehouse_objects(
    spark, warehouse, tmp_path
):
    bucket = tmp_path / "bucket"
    inventory = warehouse.inventory()

    def upload(pair: str, n_rows: int, mtime: int) -> None:
        path = bucket / FORECAST_KEY.replace("A", pair)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("kst_date\n" + "2025-01-11\n" * n_rows)
        os.utime(path, (mtime, mtime))

    def reconcile() -> list[tuple]:
        changes_df = inventory.reconcile(read_archive_objects(spark, str(bucket)))
        return [
            (key.split("_")[1], change) for key, change, _ in collect_sorted(changes_df)
        ]

    def list_row_counts() -> list[tuple]:
        return collect_sorted(
            list_archive(inventory.read(day(10)), day(10), None, "n_rows"),
            "pair",
            "n_rows",
        )

    write(warehouse, "full", "2025-01-10T01:00", A=[1.0], Z=[1.0])
    for pair in "ABCD":
        upload(pair, n_rows=2, mtime=1000)
    assert reconcile() == [("B", "added"), ("C", "added"), ("D", "added")]

    (bucket / FORECAST_KEY.replace("A", "B")).unlink()
    upload("C", n_rows=3, mtime=2000)
    upload("E", n_rows=4, mtime=500)
    assert reconcile() == [("B", "removed"), ("C", "rewritten"), ("E", "added")]
    assert list_row_counts() == [("A", 1), ("C", 3), ("D", 2), ("E", 4), ("Z", 1)]

    files_before = list_data_files(warehouse.path("archive/inventory"))
    assert (
        reconcile() == []
        and list_data_files(warehouse.path("archive/inventory")) == files_before
    )
    upload("B", n_rows=5, mtime=3000)
    assert reconcile() == [("B", "added")] and ("B", 5) in list_row_counts()
