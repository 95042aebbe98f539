"""Test upserts into partitioned Parquet: which files are rewritten, and recovery from interrupted writes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.builders import list_data_files, make_df, collect_sorted, utc
from tickloom.schemas import RATES, with_seq_field
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.layouts import PERIODS
from tickloom.sources.warehouse import Warehouse


def ticks(spark, *rows: tuple):
    """Build a ticks DataFrame from (day of January, pair, price) tuples with an optional sequence number."""
    typed_rows = [
        (utc(f"2025-01-{day:02}"), pair, Decimal(price), *seq)
        for day, pair, price, *seq in rows
    ]
    return make_df(spark, typed_rows, with_seq_field(RATES))


def content(table: KeyedTable) -> list[tuple]:
    return [
        (ts.day, pair, price) for ts, pair, price, *_ in collect_sorted(table.read())
    ]


def test_missing_table_reads_as_empty_and_empty_upsert_is_noop(spark, warehouse):
    table = warehouse.rates()
    assert table.read().columns == ["ts", "pair", "price", "seq", "source", "stamp"]
    table.upsert(ticks(spark))
    assert content(table) == list_data_files(table.path) == []
    table.upsert(ticks(spark, (1, "A", 1)))
    files_before = list_data_files(table.path)
    table.upsert(ticks(spark))
    assert list_data_files(table.path) == files_before


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.rates()
    table.upsert(ticks(spark, (1, "A", 1), (2, "A", 2), (2, "B", 3)))
    unrelated_file = Path(table.path, "_notes.txt")
    unrelated_file.write_text("not the table's own")
    first_day_files = list_data_files(f"{table.path}/kst_day=2025-01-01")

    table.upsert(ticks(spark, (2, "A", 20), (3, "A", 30)))

    assert content(table) == [(1, "A", 1), (2, "A", 20), (2, "B", 3), (3, "A", 30)]
    assert list_data_files(f"{table.path}/kst_day=2025-01-01") == first_day_files
    assert unrelated_file.exists()
    assert not list(Path(table.path, "_staged").iterdir())


def test_inserts_and_replays_do_not_rewrite_files(spark, warehouse):
    table = warehouse.rates()
    table.upsert(ticks(spark, (1, "A", 1, 5), (2, "A", 2)))
    insert_partition_file, update_partition_file = list_data_files(table.path)
    batch_df = ticks(spark, (1, "LATE", 5), (2, "A", 20))

    table.upsert(batch_df)
    assert insert_partition_file.exists() and not update_partition_file.exists()
    files_before_replay = list_data_files(table.path)
    table.upsert(batch_df.union(ticks(spark, (1, "A", 9, 4))))
    assert list_data_files(table.path) == files_before_replay
    assert content(table) == [(1, "A", 1), (1, "LATE", 5), (2, "A", 20)]

    table.compact(ticks(spark, (1, "A", 1)))
    assert len(list_data_files(table.path)) == 2 and len(content(table)) == 3


def test_update_rewrites_one_shard_and_pushes_down_time_filter(
    spark, warehouse, capsys
):
    replace(warehouse, tick_shards=4).rates().upsert(
        ticks(spark, *[(1, f"P{i}", 1) for i in range(40)])
    )
    table = warehouse.rates()
    update_df = ticks(spark, (1, "P7", 2))
    files_before = list_data_files(table.path)
    table.upsert(update_df)
    assert sorted(path.exists() for path in files_before) == [False, True, True, True]
    assert [price for *_, price in content(table)].count(1) == 39 and len(
        content(table)
    ) == 40
    table.read_around(update_df).explain("formatted")
    assert "GreaterThanOrEqual(ts," in capsys.readouterr().out


@settings(max_examples=2)
@given(
    st.permutations(
        [
            [(1, "A", 1, 1), (1, "B", 2, 6)],
            [(1, "A", 3, 5)],
            [(1, "A", 4, 3), (1, "B", 5, 4)],
        ]
    )
)
def test_highest_seq_wins_regardless_of_batch_order(spark, tmp_path_factory, batches):
    table = Warehouse(spark, str(tmp_path_factory.mktemp("order"))).rates()
    for batch in [*batches, batches[0]]:
        table.upsert(ticks(spark, *batch))
    assert content(table) == [(1, "A", 3), (1, "B", 2)]


def test_null_key_is_rejected_and_table_is_unchanged(spark, warehouse):
    table = warehouse.rates()
    table.upsert(ticks(spark, (1, "A", 1)))
    with pytest.raises(PySparkException, match="pair must not be null"):
        table.upsert(ticks(spark, (1, "A", 2)).drop("pair"))
    assert content(table) == [(1, "A", 1)]


def test_interrupted_partition_overwrite_loses_no_data(spark, warehouse, monkeypatch):
    table = warehouse.rates()
    table.upsert(ticks(spark, (1, "A", 1), (1, "B", 2)))

    def delete_partition_and_fail(self, staged):
        shutil.rmtree(f"{self.path}/kst_day=2025-01-01")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_publish", delete_partition_and_fail)
        table.upsert(ticks(spark, (1, "A", 10)))

    with pytest.raises(RuntimeError, match="middle of a merge"):
        table.read()
    table.upsert(ticks(spark, (1, "C", 3)))
    table.create()
    assert content(table) == [(1, "A", 10), (1, "B", 2), (1, "C", 3)]


def test_uncommitted_files_from_aborted_append_are_never_published(spark, warehouse):
    aborted_table = warehouse.rates("elsewhere")
    table = warehouse.rates()
    aborted_table.upsert(ticks(spark, (1, "A", 1)))
    shutil.copytree(
        aborted_table.path, f"{table.path}/_temporary/0/task_202501010000_0001_m_000000"
    )
    table.upsert(ticks(spark, (1, "A", 1)))
    assert content(table) == [(1, "A", 1)]


def test_existing_table_keeps_its_partition_period(spark, warehouse):
    replace(warehouse, tick_period="month").rates().upsert(
        ticks(spark, (1, "A", 1), (2, "A", 2))
    )
    warehouse.rates().upsert(ticks(spark, (2, "A", 20)))
    assert {path.parent.name for path in list_data_files(warehouse.rates().path)} == {
        "kst_month=2025-01-01"
    }
    assert content(warehouse.rates()) == [(1, "A", 1), (2, "A", 20)]


@pytest.mark.parametrize("period", PERIODS)
def test_rates_since_prunes_older_partitions(spark, warehouse, period):
    warehouse = replace(warehouse, tick_period=period)
    warehouse.rates().upsert(ticks(spark, (1, "A", 1), (2, "A", 2)))
    warehouse.rates().upsert(
        make_df(spark, [(utc("2024-12-01"), "A", Decimal(0))], RATES)
    )
    list_data_files(warehouse.rates().path)[0].write_text("made up to be unreadable")
    assert collect_sorted(warehouse.rates_since(date(2025, 1, 2)), "price") == [(2,)]
