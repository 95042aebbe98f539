"""Tests for detecting and repairing drift of published bars and closes from the rates table. All ticks are synthetic."""

from __future__ import annotations

import re
from decimal import Decimal

from tests.builders import (
    list_data_files,
    day,
    make_df,
    rewritten_files,
    stopping_at,
    collect_sorted,
    utc,
)
from tickloom.operators.drift import bar_drift
from tickloom.plans.audit import audit_bars
from tickloom.schemas import PUBLISHED_BARS, RATES
from tickloom.sources.derived import DailyCloseTables
from tickloom.sources.warehouse import filter_since_day


def ticks(spark, *rows: tuple[str, str, int]):
    """Build a rates DataFrame from (UTC day and time in January 2025, pair, price) tuples."""
    return make_df(
        spark,
        [
            (utc(f"2025-01-{day_time}"), pair, Decimal(price))
            for day_time, pair, price in rows
        ],
        RATES,
    )


def test_classifies_each_drift_type(spark):
    pairs = [
        "right",
        "unpublished",
        "other_mean",
        "no_close",
        "old_close",
        "wrong_close",
        "later_close",
    ]
    rates_df = ticks(
        spark,
        *[(f"02T00:0{price}", pair, price) for pair in pairs for price in (1, 2, 6)],
    )
    bars = [
        (
            "1d",
            pair,
            utc("2025-01-01T15:00"),
            *map(Decimal, (1, 6, 1, 6)),
            3.0 + (pair == "other_mean"),
            3,
        )
        for pair in pairs
        if pair != "unpublished"
    ]
    closes = [
        ("02T00:06", "right", 6),
        ("02T00:02", "old_close", 2),
        ("02T00:06", "wrong_close", 7),
    ]
    drift_df = bar_drift(
        rates_df,
        make_df(spark, bars, PUBLISHED_BARS),
        ticks(spark, *closes, ("02T00:09", "later_close", 9)),
    )
    assert collect_sorted(
        drift_df.filter("width = '1d'"), "pair", "problem", "old_n_ticks"
    ) == [
        ("no_close", "close", 3),
        ("old_close", "close", 3),
        ("other_mean", "stale", 3),
        ("unpublished", "missing", None),
        ("wrong_close", "close", 3),
    ]
    assert collect_sorted(
        drift_df.filter("width <> '1d'").groupBy("width").count()
    ) == [("1m", 21), ("5m", 14)]


def test_unpublished_append_is_detected_and_repair_rewrites_only_its_partition(
    spark, warehouse
):
    rates_table = warehouse.rates()
    bars_table = warehouse.published_bars()
    assert audit_bars(warehouse, repair=True).isEmpty()
    rates_table.start_following()
    rates_table.upsert(ticks(spark, ("01T00:00", "A", 1), ("02T00:00", "A", 2)))
    rates_table.append(ticks(spark, ("02T00:01", "A", 9)))

    files_before = list_data_files(bars_table.path)
    expected_drift = [("1d", "stale", 2), ("1m", "missing", None), ("5m", "stale", 2)]
    assert (
        collect_sorted(audit_bars(warehouse), "width", "problem", "old_close_price")
        == expected_drift
    )
    assert (
        audit_bars(warehouse, day(3), repair=True).isEmpty()
        and list_data_files(bars_table.path) == files_before
    )

    with rewritten_files(bars_table.path) as rewritten_paths:
        audit_bars(warehouse, day(2), repair=True)
    assert {path.parent.name for path in rewritten_paths} == {"kst_day=2025-01-02"}
    assert collect_sorted(warehouse.daily_series().read(), "price") == [(1,), (9,)]
    assert audit_bars(warehouse).isEmpty()


def test_interrupted_repair_is_completed_on_retry(spark, warehouse, capsys):
    warehouse.rates().upsert(ticks(spark, ("02T00:00", "A", 2)))
    with stopping_at(DailyCloseTables, "upsert"):
        audit_bars(warehouse, repair=True)
    assert collect_sorted(audit_bars(warehouse, repair=True), "width", "problem") == [
        ("1d", "close")
    ]
    assert collect_sorted(warehouse.daily_series().read()) == [("A", day(2), 2)]

    recent_dfs = [
        filter_since_day(table, day(2))
        for table in (warehouse.rates(), warehouse.published_bars())
    ]
    bar_drift(*recent_dfs, warehouse.daily_closes().read(day(2))).explain("formatted")
    plan = capsys.readouterr().out.partition("===== Subqueries =====")[0]
    assert (
        len(re.findall(r"PartitionFilters: .*kst_\w+#\d+ >= 2025-01-0", plan))
        == plan.count("ReadSchema")
        == 3
    )


def test_audit_with_sort_merge_joins_shuffles_each_table_once(spark, capsys):
    rates_df = ticks(spark, ("02T00:00", "A", 2))
    published_df = make_df(
        spark,
        [("1m", "A", utc("2025-01-02T00:00"), *[Decimal(2)] * 4, 2.0, 1)],
        PUBLISHED_BARS,
    )
    bar_drift(
        rates_df,
        published_df.hint("merge"),
        ticks(spark, ("02T00:00", "A", 2)).hint("merge"),
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
