"""DuckDB reference SQL for the queries in `health`."""

from tickloom.queries.archive_sql import LIST_ARCHIVE
from tickloom.queries.dashboard_sql import LATEST_RUN
from tickloom.queries.snapshot_sql import AS_OF

_STANDARD_BUCKET_FORECASTS = (
    "(SELECT * FROM forecasts WHERE bucket IN ('daily', 'h5', 'h7'))"
)
_PAIRS = "(SELECT DISTINCT pair FROM forecasts)"
_COUNT_AND_DATE_RANGE = (
    "count(*) AS n_rows, min(kst_date) AS min_d, max(kst_date) AS max_d"
)


def _row_number_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS row_no"


TABLE_COUNTS = f"""
    SELECT pair, bucket, count(kst_date) AS n_rows
    FROM (SELECT pair, unnest(['daily', 'h5', 'h7']) AS bucket FROM {_PAIRS}) LEFT JOIN forecasts USING (pair, bucket)
    GROUP BY pair, bucket"""

HORIZON_COUNTS = f"SELECT bucket, model, {_COUNT_AND_DATE_RANGE} FROM forecasts WHERE bucket IN ('h5', 'h7') GROUP BY ALL"

MODEL_SPANS = f"SELECT bucket, pair, model, {_COUNT_AND_DATE_RANGE} FROM {_STANDARD_BUCKET_FORECASTS} GROUP BY ALL"

RECENT_RUNS = f"""
    SELECT bucket, pair, {_row_number_sql("bucket, pair", "run_ts DESC NULLS FIRST, kst_date, model")},
           run_ts, kst_date, model, y_pred
    FROM {_STANDARD_BUCKET_FORECASTS} QUALIFY row_no <= 20"""

SHOW_FORECASTS = f"""
    SELECT bucket, pair, {_row_number_sql("bucket, pair", "kst_date DESC, model")}, kst_date, model,
           CASE WHEN bucket = 'daily' THEN y_true END AS y_true, y_pred, run_ts
    FROM {_STANDARD_BUCKET_FORECASTS} QUALIFY row_no <= 50"""

DUPLICATE_KEYS = f"""
    SELECT bucket, pair, kst_date, model, count(*) AS dup_cnt FROM {_STANDARD_BUCKET_FORECASTS} GROUP BY ALL HAVING count(*) > 1"""

FORECAST_COVERAGE = f"""
    SELECT pair, kst_date, max(if(model = 'dlinear', 1, 0)) AS has_dlinear, max(if(model = 'arima', 1, 0)) AS has_arima,
           max(if(model = 'lstm', 1, 0)) AS has_lstm, max(if(model = 'gru', 1, 0)) AS has_gru
    FROM (SELECT pair, 'daily' AS bucket, {AS_OF} - CAST(unnest(range(14)) AS INTEGER) AS kst_date FROM {_PAIRS})
    LEFT JOIN forecasts USING (pair, bucket, kst_date)
    GROUP BY pair, kst_date"""

MODEL_FRESHNESS = f"""
    SELECT pair, model, {_row_number_sql("pair", "max(run_ts) DESC NULLS LAST, model")}, max(run_ts) AS last_run_ts,
           max(kst_date) AS last_kst_date, count(*) FILTER (kst_date >= {AS_OF} - 14) AS rows_14d
    FROM forecasts WHERE bucket = 'daily' GROUP BY pair, model"""

FORECAST_HEALTH_REPORT = f"""
    SELECT pair,
           (SELECT count(*) FROM forecasts WHERE pair = p.pair AND bucket = 'daily') AS daily_rows,
           (SELECT count(*) FROM forecasts WHERE pair = p.pair AND bucket = 'h5') AS h5_rows,
           (SELECT count(*) FROM forecasts WHERE pair = p.pair AND bucket = 'h7') AS h7_rows,
           (SELECT count(DISTINCT model) FROM {_STANDARD_BUCKET_FORECASTS} WHERE pair = p.pair) AS n_models,
           (SELECT max(run_ts) FROM {_STANDARD_BUCKET_FORECASTS} WHERE pair = p.pair) AS last_run_ts,
           (SELECT count(*) FROM ({DUPLICATE_KEYS}) WHERE pair = p.pair) AS duplicate_keys,
           (SELECT count(*) FROM ({FORECAST_COVERAGE})
            WHERE pair = p.pair AND has_dlinear + has_arima + has_lstm + has_gru = 4) AS covered_days,
           (SELECT count(*) FROM ({LATEST_RUN}) WHERE pair = p.pair) AS latest_rows,
           (SELECT count(*) FROM ({LIST_ARCHIVE}) WHERE pair = p.pair) AS files_today
    FROM {_PAIRS} p"""
