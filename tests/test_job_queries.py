"""Test training jobs with default settings against reference SQL, which covers all but the fitted values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql, run_concurrently
from tickloom.functions.numbers import is_finite
from tickloom.queries import forecasting, forecasting_sql

EXPECTED_SQL = {
    forecasting.forecast_all_horizons: forecasting_sql.ALL_HORIZONS_EXPECTED_ROWS,
    forecasting.resume_forecast_batch: forecasting_sql.RESUMED_EXPECTED_ROWS,
    forecasting.legacy_forecast_job: forecasting_sql.LEGACY_EXPECTED_ROWS,
    forecasting.direct_linear_job: forecasting_sql.DIRECT_LINEAR_EXPECTED_ROWS,
    forecasting.run_forecast_requests: forecasting_sql.REQUEST_EXPECTED_ROWS,
    forecasting.ticks_to_dashboard: forecasting_sql.DASHBOARD_EXPECTED_ROWS,
    forecasting.daily_cycle: forecasting_sql.DAILY_CYCLE_EXPECTED_ROWS,
    forecasting.backfill_forecasts: forecasting_sql.BACKFILL_EXPECTED_ROWS,
}


@pytest.fixture(scope="module")
def results(spark, small_snapshot) -> dict:
    return run_concurrently(lambda job: job(spark, small_snapshot), EXPECTED_SQL)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_returns_expected_rows(results, small_snapshot, job):
    result_df = results[job].result().drop("weights", "bias")
    prediction_cols = {
        "y_pred",
        "yhat_dlinear",
        "yhat_gru",
        "yhat_lstm",
        "yhat_arima",
    }.intersection(result_df.columns)
    finite_flags_df = result_df.withColumns(
        {name: F.coalesce(is_finite(name), F.lit(False)) for name in prediction_cols}
    )
    expected = run_sql(small_snapshot, EXPECTED_SQL[job])
    assert expected.num_rows > 0
    assert_same_table(finite_flags_df, expected)
