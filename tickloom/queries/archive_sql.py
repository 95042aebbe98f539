"""DuckDB reference SQL for the queries in `archive`."""

from tickloom.queries.forecasting_sql import NULLIFIED_PREDICTIONS
from tickloom.queries.quotes_sql import ARCHIVE_QUOTES, ARCHIVED_RUNS
from tickloom.queries.snapshot_sql import (
    AS_OF,
    DISTINCT_FORECASTS,
    csv_field,
    csv_lines,
    instant,
    parse_iso_date,
    number,
    to_seoul_date,
)
from tickloom.queries.ticks_sql import DAILY_LATEST, EXPORT_RECENT_DAILY

_OBJECT_KEY = f"strftime({to_seoul_date('run_ts')}, '%Y/%m/%d/forecast_') || pair || '_' || model || '.csv'"
_DATE_IN_KEY = "replace(regexp_extract(object_key, '^(..../../..)/', 1), '/', '-')"

ARCHIVE_FORECASTS = f"""
    WITH winners AS (
        SELECT *, {_OBJECT_KEY} AS object_key FROM {NULLIFIED_PREDICTIONS}
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY object_key))
    SELECT layout, object_key, kst_date, pair, model, CASE WHEN layout = 'full' THEN y_true END AS y_true,
           if(layout = 'rounded', CAST(printf('%.6f', y_pred) AS DOUBLE), y_pred) AS y_pred
    FROM (SELECT *, unnest(['full', 'rounded', 'legacy']) AS layout FROM winners)"""


def _todays_files_sql(objects: str, columns: str) -> str:
    return f"""
        SELECT object_key, regexp_extract(object_key, '(?s)^2025/10/15/forecast_(.*)_', 1) AS pair,
               object_key[12:] AS file_name, {columns}
        FROM {objects} WHERE regexp_matches(object_key, '(?s)^2025/10/15/forecast_.*_')"""


LIST_ARCHIVE = _todays_files_sql("archive_objects", "size_bytes, modified_ts")

ARCHIVE_RETENTION = rf"""
    SELECT run_date, CAST({AS_OF} - run_date AS INTEGER) AS age_days,
           if({AS_OF} - run_date > 180, 'expired', 'kept') AS status, count(*) AS n_objects,
           CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           CAST(coalesce(sum(n_lines) FILTER (object_key LIKE '%.csv'), 0) AS BIGINT) AS n_rows
    FROM (
        SELECT *, {to_seoul_date("modified_ts")} AS run_date,
               len([line FOR line IN regexp_split_to_array(body, '\r?\n')[2:] IF line <> '']) AS n_lines
        FROM archive_objects)
    GROUP BY run_date"""


def _complete_lines_sql(prefix: str) -> str:
    return rf"""(
        SELECT *, {parse_iso_date("replace(object_key[:10], '/', '-')")} AS run_date FROM {csv_lines("archive_objects")}
        WHERE regexp_full_match(object_key, '(?s)\d\d\d\d/\d\d/\d\d/{prefix}.*\.csv')
          AND len(fields) = len(header) AND run_date IS NOT NULL)"""


READ_FORECAST_ARCHIVE = f"""
    SELECT object_key, line_no, run_date, {parse_iso_date(csv_field("kst_date"))} AS kst_date, {csv_field("pair")} AS pair,
           {csv_field("model")} AS model, {number(csv_field("y_true"), "DOUBLE")} AS y_true,
           {number(csv_field("y_pred"), "DOUBLE")} AS y_pred
    FROM {_complete_lines_sql("forecast_")}
    WHERE kst_date IS NOT NULL AND pair <> '' AND model <> ''"""


def score_by_lead_sql(history_sql: str) -> str:
    return f"""
        SELECT model, CAST(kst_date - run_date AS INTEGER) AS lead_days, count(*) AS n,
               100 * avg(abs((y_pred - price) / price)) AS mape, count(*) FILTER (isfinite(y_true)) AS n_naive,
               100 * avg(abs((y_true - price) / price)) FILTER (isfinite(y_true)) AS naive_mape
        FROM ({history_sql}) JOIN daily_series USING (pair, kst_date)
        WHERE isfinite(y_pred) AND isfinite(price) AND price <> 0 AND pair <> '' AND model <> ''
        GROUP BY ALL"""


ARCHIVE_AND_SCORE = score_by_lead_sql(f"""
    WITH written AS (SELECT * FROM ({ARCHIVE_FORECASTS}) WHERE layout = 'full')
    SELECT *, CAST(strptime(object_key[:10], '%Y/%m/%d') AS DATE) AS run_date FROM written
    UNION ALL BY NAME
    SELECT * FROM ({READ_FORECAST_ARCHIVE}) ANTI JOIN written USING (object_key)""")

READ_QUOTE_ARCHIVE = f"""
    SELECT object_key, line_no, run_date, {instant(csv_field("ts_utc"))} AS ts_utc, {csv_field("pair")} AS pair,
           {number(csv_field("price"), "DOUBLE")} AS price
    FROM {_complete_lines_sql("yf_daily_")}
    WHERE ts_utc IS NOT NULL AND pair <> '' AND price IS NOT NULL"""

RESTORE_RATES = f"""
    WITH written AS ({ARCHIVE_QUOTES}),
    remaining AS (
        SELECT ts_utc AS ts, pair, object_key, 0 AS line_no, {number("price::VARCHAR", "DECIMAL(12, 6)")} AS price
        FROM written WHERE strptime(object_key[:10], '%Y/%m/%d') >= {AS_OF} - 180
        UNION ALL
        SELECT {instant(csv_field("ts_utc"))}, {csv_field("pair")}, object_key, line_no,
               {number(csv_field("price"), "DECIMAL(12, 6)")}
        FROM {_complete_lines_sql("yf_daily_")} ANTI JOIN written USING (object_key)
        WHERE {to_seoul_date("modified_ts")} >= {AS_OF} - 180)
    SELECT ts, pair, object_key, line.price, rates.price AS stored_price,
           CASE WHEN rates.price IS NULL THEN 'restored' WHEN rates.price = line.price THEN 'same' ELSE 'differs' END
               AS outcome
    FROM remaining line LEFT JOIN rates USING (ts, pair)
    WHERE ts IS NOT NULL AND pair <> '' AND line.price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts, pair ORDER BY object_key DESC, line_no DESC) = 1"""

# `size_bytes` is left null for new objects because it depends on number formatting.
INVENTORY_ENTRIES = rf"""
    WITH results AS (
        SELECT *, {_OBJECT_KEY} AS object_key FROM {NULLIFIED_PREDICTIONS}
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY object_key)),
    written AS (
        SELECT object_key, run_ts AS modified_ts, count(*) AS n_rows,
               CASE WHEN isfinite(y_true) IS NOT TRUE THEN 'kst_date,pair,model,y_pred'
                    WHEN model LIKE 'dlinear%' THEN 'kst_date,pair,y_pred,model'
                    ELSE 'kst_date,pair,model,y_true,y_pred' END AS header
        FROM results GROUP BY ALL
        UNION ALL
        SELECT object_key, run_ts, count(*), 'ts_utc,pair,price' FROM ({ARCHIVED_RUNS}) GROUP BY ALL),
    adopted AS (
        SELECT *, lines[1] AS header, coalesce(len([line FOR line IN lines[2:] IF line <> '']), 0) AS n_rows
        FROM (
            SELECT *, regexp_split_to_array(if(object_key LIKE '%.csv', nullif(body, ''), NULL), '\r?\n') AS lines
            FROM archive_objects ANTI JOIN written USING (object_key)))
    SELECT object_key, {parse_iso_date(_DATE_IN_KEY)} AS folder_date, is_new, modified_ts, header, n_rows, size_bytes,
           if({to_seoul_date("modified_ts")} < {AS_OF} - 180, 'expired', 'kept') AS status
    FROM (SELECT *, true AS is_new FROM written UNION ALL BY NAME SELECT *, false AS is_new FROM adopted)"""

INVENTORY_OF_DAY = _todays_files_sql(
    f"({INVENTORY_ENTRIES})", "modified_ts, is_new, n_rows"
)

EXPIRED_OBJECTS = f"""
    SELECT object_key, is_new, modified_ts, CAST({AS_OF} - {to_seoul_date("modified_ts")} AS INTEGER) AS age_days, n_rows
    FROM ({INVENTORY_ENTRIES}) WHERE status = 'expired'"""

MISSING_UPLOADS = f"""
    SELECT pair, model, object_key, if(size_bytes IS NULL, 'absent', 'empty') AS problem, count(*) AS n_rows
    FROM (SELECT *, {_OBJECT_KEY} AS object_key FROM {DISTINCT_FORECASTS} WHERE {to_seoul_date("run_ts")} = {AS_OF})
    LEFT JOIN archive_objects USING (object_key)
    WHERE coalesce(size_bytes, 0) = 0
    GROUP BY ALL"""

_OBJECT_DAYS = f"SELECT {to_seoul_date('modified_ts')} AS kst_date FROM archive_objects"

DAILY_MAINTENANCE = " UNION ALL ".join(
    f"SELECT '{item}' AS item, count(*) AS n_rows, min(kst_date) AS min_d, max(kst_date) AS max_d FROM ({query})"
    for item, query in {
        "daily_closes": DAILY_LATEST,
        "exported_closes": EXPORT_RECENT_DAILY,
        "kept_objects": f"{_OBJECT_DAYS} WHERE kst_date >= {AS_OF} - 180",
        "expired_objects": f"{_OBJECT_DAYS} WHERE kst_date < {AS_OF} - 180",
    }.items()
)
