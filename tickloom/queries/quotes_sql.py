"""DuckDB reference SQL for the queries in `quotes`."""

from tickloom.queries.snapshot_sql import (
    csv_field,
    csv_lines,
    parse_iso_date,
    number,
    to_seoul_time,
    trim_whitespace,
)

PROVIDER_SYMBOLS = f"""
    SELECT run_id, idx, pair, if(pair = 'USDKRW', 'KRW=X', pair || '=X') AS primary_symbol,
           lower(pair) AS secondary_symbol
    FROM (
        SELECT run_id, unnest(entries) AS pair, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS idx
        FROM (
            SELECT run_id,
                   [{trim_whitespace("e")} FOR e IN string_split(coalesce(pair_list, 'USDKRW'), ',') IF {trim_whitespace("e")} <> '']
                       AS entries
            FROM collector_runs))"""

_BARS = f"""(
    SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INTEGER) AS bar_no,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) AS from_end,
           {number("close_text", "DOUBLE")} AS close_price
    FROM (
        SELECT *, {parse_iso_date(csv_field("Date"))} AS bar_date, {csv_field("Close")} AS close_text
        FROM {csv_lines("quote_files")})
    WHERE bar_date IS NOT NULL AND list_contains(header, 'Close'))"""

READ_QUOTE_HISTORY = (
    f"SELECT file_id, bar_no, provider, symbol, bar_date, close_price FROM {_BARS}"
)

_FILE_QUOTES = f"""(
    SELECT f.* EXCLUDE (body), bar_date, close_price, close_text
    FROM quote_files f LEFT JOIN (
        SELECT * FROM {_BARS}
        WHERE if(provider = 'primary', from_end <= 5 AND close_price IS NOT NULL, from_end = 1)
        QUALIFY from_end = min(from_end) OVER (PARTITION BY file_id)) USING (file_id))"""

_QUOTE_COLUMNS = "file_id, run_id, symbol, bar_date, close_price"

LAST_VALID_CLOSE = (
    f"SELECT {_QUOTE_COLUMNS} FROM {_FILE_QUOTES} WHERE provider = 'primary'"
)

LAST_CLOSE = f"SELECT {_QUOTE_COLUMNS} FROM {_FILE_QUOTES} WHERE provider = 'secondary'"

_SELECTED_QUOTES = f"""(
    SELECT e.run_id, run_ts, idx, pair, provider, file_id,
           CASE WHEN file_id IS NOT NULL THEN run_ts + to_seconds(idx) END AS ts, close_price AS price, close_text
    FROM ({PROVIDER_SYMBOLS}) e
    JOIN collector_runs USING (run_id)
    LEFT JOIN (SELECT * FROM {_FILE_QUOTES} WHERE close_price IS NOT NULL) q
      ON q.run_id = e.run_id
     AND symbol = CASE provider WHEN 'primary' THEN primary_symbol WHEN 'secondary' THEN secondary_symbol END
    QUALIFY row_number() OVER (PARTITION BY e.run_id, idx ORDER BY provider, file_id) = 1)"""

QUOTES_WITH_FALLBACK = (
    f"SELECT run_id, idx, pair, provider, file_id, ts, price FROM {_SELECTED_QUOTES}"
)

COLLECTOR_HEALTH = f"""
    SELECT run_id, run_ts, count(idx) AS n_listed, count(*) FILTER (provider = 'primary') AS n_primary,
           count(*) FILTER (provider = 'secondary') AS n_secondary, count(idx) - count(price) AS n_missing,
           CASE WHEN count(idx) = 0 THEN 'idle' WHEN count(price) = 0 THEN 'failed'
                WHEN count(price) < count(idx) THEN 'partial' ELSE 'ok' END AS status
    FROM collector_runs LEFT JOIN ({QUOTES_WITH_FALLBACK}) USING (run_id)
    GROUP BY run_id, run_ts"""

ARCHIVED_RUNS = f"""
    SELECT *, strftime({to_seoul_time("run_ts")}, '%Y/%m/%d/yf_daily_%H%M%S.csv') AS object_key
    FROM {_SELECTED_QUOTES} WHERE price IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY object_key)"""

ARCHIVE_QUOTES = f"SELECT object_key, ts AS ts_utc, pair, price FROM ({ARCHIVED_RUNS})"

QUOTED_RATES = f"""SELECT ts, pair, {number("close_text", "DECIMAL(12, 6)")} AS price, run_id FROM {_SELECTED_QUOTES}"""

COLLECT_DAILY_QUOTES = f"""
    SELECT ts, pair, price
    FROM (SELECT * FROM rates UNION ALL BY NAME {QUOTED_RATES})
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts, pair ORDER BY run_id DESC NULLS LAST) = 1"""
