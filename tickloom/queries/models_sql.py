"""DuckDB reference SQL for the queries in `models` that require no training."""

from tickloom.queries.series_sql import (
    SCALER_FULL,
    SCALER_TRAIN,
    SERIES_ANCHOR,
    series_arrays_sql,
    windows,
)

FORECAST_NAIVE = f"""
    SELECT pair, h, step, last_date + step AS kst_date, last_true AS y_true, last_true AS y_pred
    FROM (
        SELECT *, CAST(unnest(generate_series(1, h)) AS INTEGER) AS step
        FROM (SELECT *, unnest([1, 5, 7]) AS h FROM ({SERIES_ANCHOR})))"""

RECURSIVE_ROLLOUT = f"""
    WITH RECURSIVE rolled AS (
        SELECT pair, mu, sigma, dates[n] AS last_date, 0 AS step, zs[n - 95 :] AS x
        FROM {series_arrays_sql(SCALER_TRAIN)} WHERE n >= 96
        UNION ALL
        SELECT pair, mu, sigma, last_date, step + 1,
               list_append(x[2:], 0.01 + list_sum(list_transform(x, lambda z, j: z * j / 4656)))
        FROM rolled WHERE step < 7)
    SELECT pair, step, last_date + step AS kst_date, x[96] * sigma + mu AS y_pred FROM rolled WHERE step > 0"""

VALIDATION_METRICS = f"""
    SELECT pair, h, count(DISTINCT i) AS n_windows, avg(pow((p - y) / sigma, 2)) AS mse, avg(abs(p - y)) AS mae,
           100 * avg(abs((p - y) / nullif(y + 1e-8, 0))) AS mape
    FROM (
        SELECT pair, h, i, sigma, prices[i + 95] AS p, unnest(prices[i + 96 : i + 95 + h]) AS y
        FROM {windows(SCALER_FULL)} WHERE n >= 126 + h AND i > (n - 95 - h) * 4 // 5)
    GROUP BY pair, h"""
