"""DuckDB reference SQL for the queries in `dashboard`."""

from tickloom.queries.snapshot_sql import DISTINCT_FORECASTS, latest_rows
from tickloom.queries.ticks_sql import DAILY_LATEST, RATES_ENRICHED


def _pivot_columns_sql(label_suffix: str = "''", column_suffix: str = "") -> str:
    return ", ".join(
        f"max(y_pred) FILTER (model = '{base}' || {label_suffix}) AS yhat_{base}{column_suffix}"
        for base in ("dlinear", "gru", "lstm", "arima")
    )


LATEST_RUN = f"SELECT * FROM {latest_rows(DISTINCT_FORECASTS, 'bucket, pair')}"

LATEST_RUN_PER_MODEL = (
    f"SELECT * FROM {latest_rows(DISTINCT_FORECASTS, 'bucket, pair, model')}"
)

LATEST_PIVOT_H5 = f"""
    SELECT pair, {_pivot_columns_sql("bucket", "h5")}, kst_date FROM ({LATEST_RUN}) WHERE bucket = 'h5' GROUP BY pair, kst_date"""

LATEST_PIVOT_H7 = f"""
    SELECT pair, {_pivot_columns_sql("bucket", "h7")}, kst_date FROM ({LATEST_RUN}) WHERE bucket = 'h7' GROUP BY pair, kst_date"""

LATEST_PIVOT_PER_MODEL = f"""
    SELECT bucket, pair, kst_date, {_pivot_columns_sql("bucket")} FROM ({LATEST_RUN_PER_MODEL}) GROUP BY bucket, pair, kst_date"""

LIST_LATEST = f"""
    SELECT bucket, pair,
           CAST(row_number() OVER (PARTITION BY bucket, pair ORDER BY kst_date, model) AS INTEGER) AS row_no,
           kst_date, model, y_pred
    FROM ({LATEST_RUN})"""

FORECAST_WITH_SPOT = f"""
    SELECT kst_date, pair, model, y_pred, price AS spot
    FROM {DISTINCT_FORECASTS} LEFT JOIN daily_series USING (pair, kst_date) WHERE bucket = 'daily'"""

SPOT_FORECAST_CHART = f"""
    SELECT pair, kst_date, spot, {_pivot_columns_sql()} FROM ({FORECAST_WITH_SPOT}) GROUP BY pair, kst_date, spot"""

FORECAST_PATH_SHAPE = f"""
    SELECT * EXCLUDE (origin),
           CASE WHEN isfinite(origin) AND origin <> 0 THEN 100 * (last_pred - origin) / abs(origin) END AS drift_pct
    FROM (
        SELECT bucket, pair, model, count(*) AS n_days, first(y_pred ORDER BY kst_date) AS first_pred,
               last(y_pred ORDER BY kst_date) AS last_pred, max(y_pred) - min(y_pred) AS spread,
               last(y_true ORDER BY kst_date) AS origin
        FROM ({LATEST_RUN_PER_MODEL}) WHERE isfinite(y_pred) GROUP BY bucket, pair, model)"""

_TABLES = ("rates", "market_features", "point_predictions", "daily_series", "forecasts")
_VIEWS = {
    "rates_enriched": RATES_ENRICHED,
    "daily_latest": DAILY_LATEST,
    "forecast_with_spot": FORECAST_WITH_SPOT,
    "horizon_counts": "SELECT DISTINCT bucket, model FROM forecasts WHERE bucket IN ('h5', 'h7')",
    "h5_latest": f"{LATEST_RUN} WHERE bucket = 'h5'",
    "h7_latest": f"{LATEST_RUN} WHERE bucket = 'h7'",
    "h5_latest_pivot": LATEST_PIVOT_H5,
    "h7_latest_pivot": LATEST_PIVOT_H7,
}

REGISTER_CATALOG = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS n_rows FROM ({query})"
    for kind, objects in (
        ("table", {name: f"SELECT DISTINCT * FROM {name}" for name in _TABLES}),
        ("view", _VIEWS),
    )
    for name, query in objects.items()
)
