"""Tests that upsert cost is roughly proportional to the data changed in the default layout. All ticks are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    list_data_files,
    day,
    write_topic_file,
    numbered,
    rewritten_files,
    collect_sorted,
)
from tickloom.functions.times import DAY, MINUTE, seoul_midnight
from tickloom.operators.bars import get_distinct_intervals
from tickloom.operators.rates import daily_latest
from tickloom.plans.maintenance import compact_since
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.topics import read_file_stream
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import bars

MIDNIGHT = seoul_midnight(day(20))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def ticks(spark, seconds: range, price: int = 1, seq: int = 1):
    """Build a DataFrame with one tick at each offset in `seconds` from `MIDNIGHT`."""
    ts = F.timestamp_seconds(F.col("id") + int(MIDNIGHT.timestamp()))
    columns = {"ts": ts, "pair": F.lit("A"), "price": F.lit(price), "seq": F.lit(seq)}
    return (
        spark.range(seconds.start, seconds.stop, seconds.step)
        .withColumns(columns)
        .drop("id")
    )


def test_recent_resends_rewrite_no_rows_and_corrections_rewrite_few(spark, warehouse):
    rates = warehouse.rates()
    last_seconds = range(79_970, 80_000)
    rates.upsert(ticks(spark, range(80_000)))
    with rewritten_files(rates.path) as resend_rewrites:
        rates.upsert(ticks(spark, last_seconds, seq=2))
    with rewritten_files(rates.path) as correction_rewrites:
        rates.upsert(ticks(spark, last_seconds, price=2, seq=3))
    assert not resend_rewrites and 30 <= sum(correction_rewrites.values()) <= 1_800
    assert collect_sorted(rates.read().groupBy("price").count()) == [
        (1, 79_970),
        (2, 30),
    ]


@pytest.mark.parametrize("key", [("ts",), ("ts", "pair")])
def test_lower_seq_is_ignored_after_resend_and_compaction(spark, warehouse, key):
    rates = warehouse.rates("ticks", key)
    rates.upsert(ticks(spark, range(2), seq=1))
    with rewritten_files(rates.path) as rewrites:
        for price, seq in [(1, 5), (1, 9), (2, 7)]:
            rates.upsert(ticks(spark, range(1), price, seq))
    assert not rewrites
    rates.compact(ticks(spark, range(1)))
    assert len(list_data_files(rates.path)) == 2
    (resends_file,) = list_data_files(f"{rates.path}/_resends")
    assert collect_sorted(spark.read.parquet(str(resends_file)), "seq") == [(9,)]
    rates.upsert(ticks(spark, range(2), price=3, seq=8))
    assert collect_sorted(spark.read.parquet(rates.path), "price") == [(1,), (3,)]


def test_compaction_merges_recent_rate_and_bar_files_and_skips_older_days(
    spark, warehouse
):
    rates = warehouse.rates()
    published_bars = warehouse.published_bars()
    rates.start_following()
    for second in (0, 600):
        rates.upsert(ticks(spark, range(second - 86_400, second + 1, 86_400)))
    bars_before = collect_sorted(published_bars.read())
    compact_since(warehouse, day(20))

    files = [
        path
        for table in (rates, warehouse.bar_minutes(), published_bars)
        for path in list_data_files(table.path)
    ]
    assert [
        sum(f"kst_day={day(day_number)}" in path.parts for path in files)
        for day_number in (19, 20)
    ] == [9, 5]
    assert (
        collect_sorted(published_bars.read()) == bars_before
        and rates.read().count() == 4
    )


def test_updating_open_minute_does_not_rewrite_older_bars(spark, warehouse):
    rates = warehouse.rates()
    published_tables = warehouse.publication()
    rates.start_following()
    rates.upsert(ticks(spark, range(0, 4 * 3600, 30)))
    with rewritten_files(
        rates.path, published_tables.minutes.path, published_tables.bars.path
    ) as rewrites:
        rates.upsert(ticks(spark, range(4 * 3600 - 1, 4 * 3600), price=2))
    assert sorted(rewrites.values()) == [1, 6, 30, 30]
    assert {path.parent.name for path in rewrites if "width=1d" not in path.parts} == {
        "range_of_48=7"
    }
    updated_bars_df = published_tables.bars.read().filter("close_price = 2")
    assert collect_sorted(updated_bars_df, "width", "n_ticks") == [
        ("1d", 481),
        ("1m", 3),
        ("5m", 11),
    ]


def test_bar_update_aggregates_stored_minutes_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, str(tmp_path))
    original_upsert = KeyedTable.upsert

    def explain_and_upsert(table, batch):
        if "width" in table.key:
            batch.explain()
        original_upsert(table, batch)

    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    warehouse.rates().upsert(ticks(session, range(0, 900, 30)))
    warehouse.rates().start_following()
    warehouse.rates().upsert(ticks(session, range(1, 2)))
    assert collect_sorted(warehouse.published_bars().read(), "width", "n_ticks") == [
        ("1d", 31),
        ("1m", 3),
        ("5m", 11),
    ]
    plan_lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "Exchange" in line
    ]
    assert (
        shuffle_inputs and sum("Aggregate" not in line for line in shuffle_inputs) <= 1
    )


def test_updating_open_live_bar_does_not_rewrite_older_hours(
    spark, warehouse, tmp_path
):
    table = warehouse.live_bars("1m")

    def process_ticks(hours: range, first_seq: int) -> None:
        messages = [
            json.dumps({"pair": "A", "price": 1, "ts": f"2025-01-02T0{hour}:00Z"})
            for hour in hours
        ]
        write_topic_file(tmp_path / "topic", numbered(messages, first_seq))
        stream_df = read_file_stream(spark, str(tmp_path / "topic"))
        bars.start_live_bars_stream(
            stream_df, table, warehouse.checkpoint("bars")
        ).awaitTermination()

    process_ticks(range(5), first_seq=1)
    with rewritten_files(table.path) as rewrites:
        process_ticks(range(4, 5), first_seq=10)
    assert list(rewrites.values()) == [1] and collect_sorted(
        table.read(), "n_ticks"
    ) == [(1,)] * 4 + [(2,)]


@pytest.mark.parametrize(("period", "ranges"), [("hour", 7), ("day", 7), ("month", 50)])
def test_reads_complete_intervals_across_range_partitions(
    spark, warehouse, period, ranges
):
    seconds = (
        range(0, 7_200, 20) if period == "hour" else range(11 * 86_400, 13 * 86_400, 20)
    )
    replace(
        warehouse, tick_period=period, tick_ranges=ranges, tick_shards=2
    ).rates().upsert(ticks(spark, seconds))
    rates = warehouse.rates()
    assert list(rates.partitions) == [
        f"kst_{period}",
        f"range_of_{ranges}",
        "shard_of_2",
    ]
    for width in (5 * MINUTE, timedelta(hours=1) if period == "hour" else DAY):
        intervals_df = get_distinct_intervals(ticks(spark, seconds[20:21]), width)
        assert (
            rates.read_intervals(intervals_df, "bar_start", width).count()
            == width.total_seconds() / 20
        )
