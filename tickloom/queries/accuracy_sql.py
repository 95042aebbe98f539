"""DuckDB reference SQL for the exact (non-approximate) queries in `accuracy`."""

from tickloom.queries.archive_sql import READ_FORECAST_ARCHIVE, score_by_lead_sql
from tickloom.queries.snapshot_sql import DISTINCT_FORECASTS, FORECAST_KEY

FORECAST_ERRORS = f"""
    SELECT {FORECAST_KEY}, y_pred, price AS spot, abs(y_pred - price) AS abs_error, pow(y_pred - price, 2) AS sq_error,
           100 * abs(y_pred - price) / nullif(abs(price), 0) AS pct_error
    FROM {DISTINCT_FORECASTS} JOIN daily_series USING (pair, kst_date)
    WHERE isfinite(y_pred) AND isfinite(price)"""

MODEL_ACCURACY = f"""
    SELECT bucket, pair, model, count(*) AS n, avg(abs_error) AS mae, avg(pct_error) AS mape
    FROM ({FORECAST_ERRORS}) GROUP BY ALL"""

MODEL_RANKING = f"""
    SELECT bucket, base, count(*) AS n_pairs, avg(mape) AS mean_mape, median(mape) AS median_mape,
           CAST(row_number() OVER (PARTITION BY bucket ORDER BY avg(mape), base) AS INTEGER) AS place
    FROM (
        SELECT bucket, pair, regexp_replace(model, 'h[57]$', '') AS base, avg(pct_error) AS mape
        FROM ({FORECAST_ERRORS}) WHERE spot <> 0 GROUP BY ALL)
    GROUP BY bucket, base"""

ACCURACY_BY_LEAD = score_by_lead_sql(READ_FORECAST_ARCHIVE)
