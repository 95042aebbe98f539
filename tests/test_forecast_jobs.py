"""Tests for what each forecast job writes, preserves, archives and reports."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from tests.builders import (
    NAN,
    make_daily_series_df,
    day,
    make_df,
    random_walk,
    collect_sorted,
    utc,
)
from tickloom.models import recurrent
from tickloom.models.training import Training
from tickloom.operators import requests
from tickloom.operators.series import load_series
from tickloom.plans import saving
from tickloom.schemas import FORECAST_BATCHES, FORECAST_REQUESTS, FORECASTS

FAST_TRAINING = Training(ctx=12, epochs=4, lr=0.01)
EARLIER = utc("2025-02-01T00:07")
RUN = utc("2025-03-02T00:07")
PREDICTION_COLUMNS = "pair", "model", "kst_date", "y_pred"


@pytest.fixture(scope="module")
def daily(spark):
    return make_daily_series_df(
        spark,
        USDKRW=random_walk(60, seed=1),
        SHORT=random_walk(11, seed=2),
        EMPTY=[NAN],
    )


@pytest.fixture
def table(spark, warehouse):
    """Return a forecasts table seeded with prediction intervals for the day after the last price, plus a row no job writes."""
    rows = [
        ("daily", day(61), "USDKRW", model, 1.0, 1400.0, 1390.0, 1410.0, EARLIER)
        for model in ("dlinear", "gru")
    ]
    warehouse.forecasts().upsert(
        make_df(
            spark, [*rows, ("daily", day(61), "OTHER", "gru", None, 5.0)], FORECASTS
        )
    )
    return warehouse.forecasts()


def get_stored_row(table, model: str) -> tuple:
    matching_df = table.read().filter(
        f"bucket = 'daily' AND pair = 'USDKRW' AND model = '{model}' AND kst_date = '{day(61)}'"
    )
    (row,) = collect_sorted(matching_df, "y_pred", "yhat_lo", "run_ts")
    return row


@pytest.mark.parametrize(
    ("save", "options", "usable", "unusable"),
    [
        (saving.upsert_forecasts, {}, (1410, 1390, RUN), (1400, 1390, EARLIER)),
        (saving.replace_forecasts, {}, (1410, None, RUN), (None, None, RUN)),
        (
            saving.replace_forecasts,
            {"touch_run_ts": False},
            (1410, None, EARLIER),
            (None, None, EARLIER),
        ),
    ],
)
def test_upsert_and_replace_semantics_for_valid_and_nan_predictions(
    spark, table, save, options, usable, unusable
):
    batch_rows = [
        (1, "USDKRW", "dlinear", 1, day(60), 1.0, [1410.0]),
        (2, "USDKRW", "GRU", 1, day(60), 1.0, [NAN]),
    ]
    save(table, make_df(spark, batch_rows, FORECAST_BATCHES), RUN, **options)
    assert (get_stored_row(table, "dlinear"), get_stored_row(table, "gru")) == (
        usable,
        unusable,
    )


def test_model_label_parsing_and_bucket_routing(spark):
    cases = {
        ("arima", 1): ("arima", "daily", "daily", "daily", "daily"),
        ("LSTMH5", 1): ("lstmh5", "daily", "daily", "h5", "h5"),
        ("gruh7", 5): ("gruh7", "h5", "h5", "h7", "h5"),
        (None, 10): ("dlinearh10", "long", None, "long", "daily"),
        ("lstmh10", None): (None, "daily", "daily", "daily", "daily"),
        ("gru", 0): (None, "long", None, "long", "daily"),
    }
    requests_df = make_df(
        spark,
        [(request_id, None, *case) for request_id, case in enumerate(cases)],
        FORECAST_REQUESTS,
    )
    label_routed_df = requests.route_by_label(
        requests.parse_model_label(requests_df)
    ).withColumnRenamed("bucket", "older")
    columns = (
        "request_id",
        "standard_label",
        "bucket",
        "strict_bucket",
        "resolved_bucket",
        "older",
    )
    assert [
        row[1:]
        for row in collect_sorted(requests.route_by_horizon(label_routed_df), *columns)
    ] == list(cases.values())
