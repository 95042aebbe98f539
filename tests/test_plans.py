"""Test the physical plan properties that determine query scalability."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from tickloom.functions.times import MINUTE, interval_start
from tickloom.operators import bars, rates, ticks
from tickloom.queries import all_queries
from tickloom.session import new_scratch_path, get_shared_dir
from tickloom.sources.inputs import read_table


@pytest.fixture
def plan(spark, snapshot, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        all_queries()[name](spark, snapshot).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        *[
            (name, 0)
            for name in (
                "parse_ticks",
                "last_valid_close",
                "read_forecast_archive",
                "forecast_rows",
            )
        ],
        *[
            (name, 1)
            for name in (
                "daily_latest",
                "ohlc_bars_intraday",
                "forecast_coverage",
                "table_counts",
            )
        ],
        *[
            (name, 1)
            for name in (
                "zscore_series",
                "multi_step_windows",
                "validation_metrics",
                "recursive_rollout",
            )
        ],
    ],
)
def test_plan_has_single_scan_minimal_shuffles_and_no_python_udfs(plan, name, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_text)


def test_daily_closes_are_partially_aggregated_before_shuffle(plan):
    plan_text = plan("daily_latest")
    assert "partial_max_by" in plan_text and "Sort" not in plan_text


def test_streamed_ticks_are_aggregated_without_sort(spark, snapshot, capsys):
    parsed_df = ticks.parse_ticks(read_table(spark, snapshot, "tick_lines"))
    bars.build_partial_bars(parsed_df, interval_start("ts", MINUTE)).explain()
    rates.get_closing_ticks(parsed_df).explain()
    assert "Sort" not in capsys.readouterr().out


def test_roll_up_aggregates_only_affected_intervals(spark, snapshot, capsys):
    rates_df = read_table(spark, snapshot, "rates")
    bars.roll_up(
        bars.ticks_to_aggregates(rates_df),
        MINUTE,
        bars.get_distinct_intervals(rates_df.limit(1), MINUTE),
    ).explain()
    plan_text = capsys.readouterr().out
    assert plan_text.index("partial_sum") < plan_text.index("LeftSemi")


def test_filter_does_not_duplicate_split_expression(plan):
    assert plan("parse_ticks", "formatted").count("split(value") == 1


@pytest.mark.parametrize("name", ["recent_runs", "show_forecasts"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(kst_date",
        plan("latest_run", "formatted"),
    )
    listing_plan = plan("list_archive", "formatted")
    assert "StringStartsWith(object_key" in listing_plan and "body" not in listing_plan


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "stage").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
