"""Tests for dashboard views, health checks and accuracy metrics against hand-computed results."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import (
    INF,
    NAN,
    make_daily_series_df,
    day,
    make_df,
    collect_sorted,
    utc,
)
from tickloom.operators import accuracy, dashboard
from tickloom.operators.median import exact_median
from tickloom.schemas import FORECASTS

TODAY = day(10)


def forecasts(spark, bucket: str, *rows: tuple):
    """Build forecasts from (day, model, prediction, January run time) rows for one pair with a last price of 1400."""
    records = [
        (
            bucket,
            day(day_number),
            "A",
            model,
            1400.0,
            y_pred,
            None,
            None,
            utc(f"2025-01-{run_time}") if run_time else None,
        )
        for day_number, model, y_pred, run_time in rows
    ]
    return make_df(spark, records, FORECASTS)


@pytest.fixture(scope="module")
def five_day(spark):
    return forecasts(
        spark,
        "h5",
        (9, "gruh5", 1390.0, "10T00:30"),
        (10, "lstmh5", 1400.0, "09T00:08"),
        (11, "lstmh5", 1401.0, "10T00:08"),
        (11, "arimah5", 1402.0, "10T00:09"),
        (12, "arimah5", 1414.0, "10T00:09"),
        (12, "arimah5", 1414.0, "10T00:09"),
        (13, "dlinear", 1404.0, "10T00:07"),
        (11, "gruh5", 1405.0, None),
    )


def test_latest_run_considers_only_upcoming_days(five_day):
    assert collect_sorted(
        dashboard.list_latest_run(five_day, TODAY), "row_no", "y_pred"
    ) == [(1, 1402), (2, 1414)]
    assert collect_sorted(
        dashboard.get_latest_run_per_model(five_day, TODAY), "y_pred"
    ) == [(1401,), (1402,), (1404,), (1414,)]


def test_pivot_keeps_dates_with_only_unlisted_models(five_day):
    assert collect_sorted(
        dashboard.pivot_latest_run_per_model(five_day, TODAY).drop("bucket", "pair")
    ) == [
        (day(11), None, None, 1401, 1402),
        (day(12), None, None, None, 1414),
        (day(13), None, None, None, None),
    ]


def test_summarises_forecast_paths(five_day):
    summary_df = dashboard.summarise_forecast_paths(five_day, TODAY).filter(
        "model = 'arimah5'"
    )
    assert collect_sorted(summary_df) == [
        ("h5", "A", "arimah5", 2, 1402, 1414, 12, 1.0)
    ]


def test_accuracy_is_measured_against_observed_price(spark):
    predictions = [110.0, 110.0, 5.0, INF, 1.0, 1.0]
    forecasts_df = forecasts(
        spark,
        "daily",
        *[
            (max(1, day_number), "gru", y, None)
            for day_number, y in enumerate(predictions)
        ],
    )
    errors_df = accuracy.compute_forecast_errors(
        forecasts_df, make_daily_series_df(spark, A=[100.0, 0.0, 1.0, NAN])
    )
    assert collect_sorted(errors_df, "kst_date", "sq_error", "pct_error") == [
        (day(1), 100, 10),
        (day(2), 25, None),
    ]
    assert collect_sorted(
        accuracy.compute_model_accuracy(errors_df), "n", "mae", "mape"
    ) == [(2, 7.5, 10)]


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    values = np.sort(np.random.default_rng(4).lognormal(size=60_000))
    schema = "bucket string, model string, spot double, pct_error double"
    errors_df = make_df(
        spark, [("h5", "gru", 1.0, value) for value in values], schema
    ).repartition(7)
    (row,) = accuracy.compute_error_quantiles(errors_df).collect()
    assert row.n == len(values)
    for name, probability in accuracy.QUANTILES.items():
        assert np.searchsorted(values, row[name]) / len(values) == pytest.approx(
            probability, abs=0.001
        )


_LEVELS = st.one_of(
    st.floats(0, 1e300), st.floats(1, 1.0001), st.sampled_from([0.0, 1.0, INF])
)


@given(st.lists(st.lists(_LEVELS, min_size=1, max_size=12), min_size=15))
def test_distributed_median_is_exact(spark, groups):
    df = make_df(
        spark,
        [(group_id, x) for group_id, group in enumerate(groups) for x in group],
        "name int, x double",
    )
    assert collect_sorted(exact_median(df, ["name"], "x")) == list(
        enumerate(map(statistics.median, groups))
    )
