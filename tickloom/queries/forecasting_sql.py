"""DuckDB reference SQL for the queries in `forecasting`.

For training jobs, `*_EXPECTED_ROWS` gives the expected output with each prediction replaced by an is-finite flag.
"""

from tickloom.queries.models_sql import FORECAST_NAIVE
from tickloom.queries.quotes_sql import COLLECT_DAILY_QUOTES
from tickloom.queries.series_sql import SERIES_ANCHOR
from tickloom.queries.snapshot_sql import (
    AS_OF,
    DISTINCT_FORECASTS,
    FORECAST_KEY,
    NEXT_RUN_TS,
    to_seoul_date,
    nan_to_null,
)
from tickloom.queries.ticks_sql import MERGED_RATES, PARSE_TICKS, closes

_REQUESTS = """(
    SELECT request_id, lower(coalesce(model, 'dlinear')) AS model, coalesce(h, 1) AS h,
           nullif(regexp_extract(lower(model), 'h[57]$'), '') AS suffix
    FROM forecast_requests)"""

_BUCKET_BY_HORIZON = (
    "CASE h WHEN 1 THEN 'daily' WHEN 5 THEN 'h5' WHEN 7 THEN 'h7' ELSE 'long' END"
)
_BUCKET_BY_LABEL = """
    CASE WHEN model LIKE '%h5' OR h = 5 THEN 'h5' WHEN model LIKE '%h7' OR h = 7 THEN 'h7' ELSE 'daily' END"""
_HAS_MIN_OBSERVATIONS = (
    "n >= CASE base WHEN 'dlinear' THEN 126 + h WHEN 'arima' THEN 10 ELSE 98 END"
)

PARSE_MODEL_LABEL = f"""
    SELECT request_id, model, regexp_replace(model, 'h[57]$', '') AS base,
           coalesce(CAST(suffix[2] AS INTEGER), h) AS horizon,
           base IN ('dlinear', 'lstm', 'gru', 'arima') AND horizon > 0 AS supported,
           CASE WHEN supported THEN if(horizon = 1, base, base || 'h' || horizon) END AS standard_label
    FROM {_REQUESTS}"""

ROUTE_BY_HORIZON = f"""
    SELECT request_id, model, h, {_BUCKET_BY_HORIZON} AS bucket, nullif(bucket, 'long') AS strict_bucket,
           coalesce(suffix, bucket) AS resolved_bucket
    FROM {_REQUESTS}"""

ROUTE_BY_LABEL = (
    f"SELECT request_id, model, h, {_BUCKET_BY_LABEL} AS bucket FROM {_REQUESTS}"
)

EXPLODED_PREDICTIONS = f"""(
    SELECT batch_id, h, step, last_date + step AS kst_date, pair, lower(model) AS model, last_true AS y_true,
           element AS y_pred, CAST(NULL AS DOUBLE) AS yhat_lo, CAST(NULL AS DOUBLE) AS yhat_hi,
           coalesce(run_ts, {NEXT_RUN_TS}) AS run_ts
    FROM (
        SELECT *, unnest(y_pred) AS element, CAST(generate_subscripts(y_pred, 1) AS INTEGER) AS step
        FROM forecast_batches))"""

_VALID_PREDICTIONS = f"(SELECT * FROM {EXPLODED_PREDICTIONS} WHERE NOT isnan(y_pred))"
NULLIFIED_PREDICTIONS = f"(SELECT * REPLACE ({nan_to_null('y_true')} AS y_true, {nan_to_null('y_pred')} AS y_pred) FROM {EXPLODED_PREDICTIONS})"

FORECAST_ROWS = f"SELECT * EXCLUDE (h) FROM {EXPLODED_PREDICTIONS}"

CLEAN_PREDICTIONS = " UNION ALL ".join(
    f"SELECT '{policy}' AS policy, batch_id, step, kst_date, pair, model, y_true, y_pred FROM {source}"
    for policy, source in (
        ("skip", _VALID_PREDICTIONS),
        ("nullify", NULLIFIED_PREDICTIONS),
    )
)


def _latest_per_key_sql(source: str, bucket_expr: str) -> str:
    return f"""
        SELECT *, {bucket_expr} AS bucket FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {FORECAST_KEY} ORDER BY batch_id DESC) = 1"""


def _upsert_sql(updates: str, bounds_and_run_ts: str) -> str:
    """Build SQL for the forecast table after upserting `updates` (alias `n`) into the existing rows (alias `o`)."""
    return f"""
        WITH n AS ({updates})
        SELECT * FROM {DISTINCT_FORECASTS} ANTI JOIN n USING ({FORECAST_KEY})
        UNION ALL
        SELECT {FORECAST_KEY}, n.y_true, n.y_pred, {bounds_and_run_ts}
        FROM n LEFT JOIN {DISTINCT_FORECASTS} o USING ({FORECAST_KEY})"""


UPSERT_FORECASTS = _upsert_sql(
    _latest_per_key_sql(_VALID_PREDICTIONS, _BUCKET_BY_HORIZON),
    "o.yhat_lo, o.yhat_hi, n.run_ts",
)

REPLACE_FORECASTS = _upsert_sql(
    _latest_per_key_sql(NULLIFIED_PREDICTIONS, _BUCKET_BY_LABEL), "NULL, NULL, n.run_ts"
)

BASELINE_FORECAST_JOB = _upsert_sql(
    f"""SELECT 'daily' AS bucket, last_date + 1 AS kst_date, pair, 'dlinear' AS model, last_true AS y_true,
               last_true AS y_pred
        FROM ({SERIES_ANCHOR})""",
    f"NULL, NULL, if(o.pair IS NULL, {NEXT_RUN_TS}, o.run_ts)",
)

PENDING_FORECAST_RUNS = f"""
    WITH runs AS (
        SELECT *, unnest([1, 5, 7]) AS h
        FROM (SELECT pair, n, unnest(['dlinear', 'lstm', 'gru', 'arima']) AS base FROM ({SERIES_ANCHOR}))),
    due AS (
        SELECT pair, {_BUCKET_BY_HORIZON} AS bucket, if(h = 1, base, base || 'h' || h) AS model, h
        FROM runs WHERE {_HAS_MIN_OBSERVATIONS})
    SELECT pair, bucket, model, h, max(run_ts) AS last_run_ts
    FROM due LEFT JOIN forecasts USING (pair, bucket, model)
    GROUP BY pair, bucket, model, h
    HAVING coalesce({to_seoul_date("max(run_ts)")} < {AS_OF}, true)"""


def _expected_rows_sql(
    base_models: list[str],
    label_expr: str,
    bounds: str = "yhat_lo, yhat_hi",
    where: str = "true",
) -> str:
    return f"""
        SELECT {FORECAST_KEY}, due.y_true, true AS y_pred, {bounds}, {NEXT_RUN_TS} AS run_ts
        FROM (
            SELECT *, {_BUCKET_BY_HORIZON} AS bucket, {label_expr} AS model
            FROM (SELECT *, unnest({base_models}) AS base FROM ({FORECAST_NAIVE}) JOIN ({SERIES_ANCHOR}) USING (pair))
            WHERE {where} AND {_HAS_MIN_OBSERVATIONS}) due
        LEFT JOIN {DISTINCT_FORECASTS} USING ({FORECAST_KEY})"""


ALL_HORIZONS_EXPECTED_ROWS = _expected_rows_sql(
    ["dlinear", "lstm", "gru", "arima"], "if(h = 1, base, base || 'h' || h)"
)

RESUMED_EXPECTED_ROWS = f"""
    WITH made AS (
        SELECT * REPLACE (run_ts - INTERVAL 24 HOUR AS run_ts)
        FROM ({ALL_HORIZONS_EXPECTED_ROWS}) SEMI JOIN ({PENDING_FORECAST_RUNS}) USING (pair, bucket, model))
    SELECT *, 'updated' AS outcome FROM made SEMI JOIN forecasts USING ({FORECAST_KEY})
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome FROM made ANTI JOIN forecasts USING ({FORECAST_KEY})
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(isfinite(y_pred), false) AS y_pred), 'kept' AS outcome
    FROM {DISTINCT_FORECASTS} ANTI JOIN made USING ({FORECAST_KEY})"""

LEGACY_EXPECTED_ROWS = _expected_rows_sql(
    ["gru", "lstm", "arima"], "base", "NULL::DOUBLE AS yhat_lo, NULL::DOUBLE AS yhat_hi"
)

DIRECT_LINEAR_EXPECTED_ROWS = _expected_rows_sql(["dlinear"], "base", where="h = 1")

REQUEST_EXPECTED_ROWS = f"""
    WITH reviewed AS (
        SELECT request_id, coalesce(r.pair, 'USDKRW') AS pair, l.model, bucket, horizon, last_date, last_true,
               CASE WHEN base NOT IN ('dlinear', 'lstm', 'gru', 'arima') THEN 'bad_model'
                    WHEN horizon <= 0 OR ctx <= 0 OR epochs <= 0 OR lr <= 0 OR NOT isfinite(lr) THEN 'bad_setting'
                    WHEN coalesce(n, 0) < if(base = 'arima', 10, coalesce(ctx, 96) + 2) THEN 'too_short'
                    ELSE 'ok' END AS status
        FROM forecast_requests r
        JOIN ({PARSE_MODEL_LABEL}) l USING (request_id)
        JOIN ({ROUTE_BY_HORIZON}) USING (request_id)
        LEFT JOIN ({SERIES_ANCHOR}) a ON a.pair = coalesce(r.pair, 'USDKRW'))
    SELECT request_id, step, status, pair, model, bucket, if(step > 0, last_date + step, NULL) AS kst_date,
           if(step > 0, last_true, NULL) AS y_true, step > 0 AS y_pred
    FROM (SELECT *, unnest(if(status = 'ok', generate_series(1, horizon), [0]))::INTEGER AS step FROM reviewed)"""

DASHBOARD_EXPECTED_ROWS = f"""
    WITH anchors AS (
        SELECT pair, count(*) AS n, max(kst_date) AS last_date, arg_max(price, ts) AS last_close, unnest([5, 7]) AS h
        FROM ({closes(f"({MERGED_RATES})")}) GROUP BY pair)
    SELECT 'h' || h AS bucket, pair, kst_date, n AS n_closes, last_close, n >= 126 + h AS yhat_dlinear,
           n >= 98 AS yhat_gru, n >= 98 AS yhat_lstm, true AS yhat_arima
    FROM (SELECT *, last_date + unnest(generate_series(1, h))::INTEGER AS kst_date FROM anchors)
    WHERE n >= 10 AND kst_date > {AS_OF}"""

BACKFILL_EXPECTED_ROWS = f"""
    WITH due AS (
        SELECT *, unnest(['dlinear', 'lstm', 'gru', 'arima']) AS model, 'daily' AS bucket
        FROM (SELECT DISTINCT pair, {AS_OF} - unnest(range(14))::INTEGER AS kst_date FROM daily_series)),
    gaps AS (
        SELECT g.pair, model, model AS base, 1 AS h, g.kst_date, count(price) AS n,
               max(price) FILTER (d.kst_date = g.kst_date - 1) AS previous
        FROM (SELECT * FROM due ANTI JOIN forecasts USING ({FORECAST_KEY})) g
        LEFT JOIN daily_series d ON d.pair = g.pair AND d.kst_date < g.kst_date AND isfinite(price)
        GROUP BY ALL)
    SELECT pair, model, kst_date,
           CASE WHEN previous IS NULL THEN 'no_close' WHEN {_HAS_MIN_OBSERVATIONS} THEN 'filled' ELSE 'too_short' END AS status,
           n AS n_prices, if(status = 'filled', previous, NULL) AS y_true, status = 'filled' AS y_pred
    FROM gaps"""

DAILY_CYCLE_EXPECTED_ROWS = f"""
    WITH final AS (
        SELECT ts, pair, price FROM (SELECT * FROM ({COLLECT_DAILY_QUOTES}) UNION ALL BY NAME {PARSE_TICKS})
        QUALIFY row_number() OVER (PARTITION BY ts, pair ORDER BY seq DESC NULLS LAST) = 1),
    merged AS (
        SELECT pair, kst_date, coalesce(c.price::DOUBLE, d.price) AS price
        FROM ({closes("final")}) c FULL JOIN daily_series d USING (pair, kst_date)),
    anchors AS (
        SELECT pair, count(*) AS n, max(kst_date) AS last_date, arg_max(price, kst_date) AS y_true,
               unnest([1, 5, 7]) AS h
        FROM merged WHERE isfinite(price) GROUP BY pair),
    written AS (
        SELECT {_BUCKET_BY_HORIZON} AS bucket, last_date + unnest(generate_series(1, h))::INTEGER AS kst_date, pair,
               if(h = 1, base, base || 'h' || h) AS model, y_true, true AS y_pred, {NEXT_RUN_TS} AS run_ts
        FROM (SELECT *, unnest(['dlinear', 'lstm', 'gru', 'arima']) AS base FROM anchors) WHERE {_HAS_MIN_OBSERVATIONS})
    SELECT stored.*, price AS spot
    FROM (
        SELECT * FROM written
        UNION ALL
        SELECT {FORECAST_KEY}, y_true, coalesce(isfinite(y_pred), false), run_ts
        FROM {DISTINCT_FORECASTS} ANTI JOIN written USING ({FORECAST_KEY})) stored
    LEFT JOIN merged USING (pair, kst_date)"""
