"""Tests for price series, scalers and sliding windows against hand-computed results."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_daily_series_df, day, collect_sorted
from tickloom.models import lengths, naive
from tickloom.operators import series, windows

ONE_TO_TEN = [float(price) for price in range(1, 11)]


@pytest.fixture(scope="module")
def counting(spark):
    """Return a series of prices 1 to 10 with the standardised column `z` set to the raw price."""
    return series.load_series(make_daily_series_df(spark, A=ONE_TO_TEN)).withColumn(
        "z", F.col("price")
    )


def test_series_keeps_only_finite_prices(spark):
    daily_df = make_daily_series_df(
        spark, A=[0.0, None, -2.0, NAN, INF], a=[5.0], B=[NAN]
    )
    assert collect_sorted(series.load_series(daily_df, ["A", "B"])) == [
        ("A", day(1), 1, 0.0, 2),
        ("A", day(3), 2, -2.0, 2),
    ]
    assert collect_sorted(series.get_series_anchor(daily_df)) == [
        ("A", day(3), -2.0, 2),
        ("a", day(1), 5.0, 1),
    ]
    assert collect_sorted(series.get_series_lengths(daily_df)) == [
        ("A", 2),
        ("B", 0),
        ("a", 1),
    ]


def test_fits_full_and_train_scalers(spark):
    daily_df = make_daily_series_df(spark, A=ONE_TO_TEN, B=[3.0, 3.0])
    assert collect_sorted(series.fit_full_scaler(daily_df)) == [
        ("A", 10, 5.5, pytest.approx(2.872281)),
        ("B", 2, 3.0, 1e-8),
    ]
    assert collect_sorted(series.fit_train_scaler(series.load_series(daily_df))) == [
        ("A", 10, 8, 4.5, pytest.approx(2.449490))
    ]


def test_constant_series_standardises_to_exact_zeros(spark):
    scaled_df = series.zscore_series(
        series.load_series(make_daily_series_df(spark, A=[1234.1] * 333))
    )
    assert collect_sorted(scaled_df.select("scaler", "z").distinct()) == [
        ("full", 0.0),
        ("train", 0.0),
    ]


@given(st.lists(st.floats(-1e6, 1e6), min_size=3, max_size=40))
def test_scaling_is_invertible(spark, prices):
    rows = series.zscore_series(
        series.load_series(make_daily_series_df(spark, A=prices))
    ).collect()
    assert len(rows) == 2 * len(prices)
    assert [row.restored_price for row in rows] == pytest.approx(
        [row.price for row in rows], abs=1e-8
    )


def test_builds_one_step_and_multi_step_sliding_windows(counting):
    one_step = collect_sorted(
        windows.build_one_step_windows(counting, ctx=3), "i", "target_date", "x", "y"
    )
    assert one_step == [(i, day(i + 3), [i, i + 1, i + 2], i + 3) for i in range(1, 8)]
    two_steps = collect_sorted(
        windows.multi_step_windows(counting, ctx=3, horizons=[2, 8]), "h", "i", "x", "y"
    )
    assert two_steps == [(2, i, [i, i + 1, i + 2], [i + 3, i + 4]) for i in range(1, 7)]


def test_last_context_flags_whether_window_is_full(counting):
    assert collect_sorted(windows.get_last_context(counting, ctx=3)) == [
        ("A", day(8), day(10), [8, 9, 10], True)
    ]
    assert collect_sorted(windows.get_last_context(counting, ctx=11)) == [
        ("A", day(1), day(10), ONE_TO_TEN, False)
    ]


def test_train_validation_split_is_chronological(counting):
    split_df = windows.chronological_split(counting, ctx=3, horizons=[2])
    assert collect_sorted(
        split_df.groupBy("scheme", "split").agg(F.min("i"), F.max("i"))
    ) == [
        ("direct", "train", 1, 4),
        ("direct", "validation", 5, 6),
        ("recursive", "train", 1, 5),
        ("recursive", "validation", 6, 7),
    ]


def test_only_direct_scheme_trains_on_single_window(counting):
    split_df = windows.chronological_split(counting, ctx=9, horizons=[1])
    assert collect_sorted(split_df, "scheme", "split") == [
        ("direct", "train"),
        ("recursive", "validation"),
    ]


def test_direct_model_requires_thirty_extra_observations(spark):
    daily_df = make_daily_series_df(spark, A=[1.0] * 126 + [NAN], B=[1.0] * 127)
    min_lengths = {("dlinear", 1): lengths.min_direct_linear_length(96, 1)}
    assert collect_sorted(lengths.too_short(daily_df, min_lengths)) == [
        ("A", "dlinear", 1, 126, 127)
    ]


def test_forecast_dates_include_weekends(spark):
    forecast_df = naive.forecast(
        make_daily_series_df(spark, A=[*ONE_TO_TEN, None]), horizons=[2]
    )
    assert collect_sorted(forecast_df) == [
        ("A", 2, 1, day(11), 10, 10),
        ("A", 2, 2, day(12), 10, 10),
    ]
    assert day(11).isoweekday() == 6
