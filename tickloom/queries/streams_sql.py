"""DuckDB reference SQL for the output of the jobs in `streams` after they have processed all available data.

DuckDB parses JSON more leniently than the streaming jobs do, so JSON edge cases are tested separately.
"""

from tickloom.queries.forecasting_sql import UPSERT_FORECASTS
from tickloom.queries.snapshot_sql import (
    interval_start,
    latest_rows,
    to_seoul_date,
    trim_whitespace,
)
from tickloom.queries.ticks_sql import (
    MERGED_RATES,
    PARSE_TICKS,
    bar_aggregates_sql,
    validate_fields_sql,
    closes,
)


def _json_field_sql(name: str) -> str:
    is_scalar = (
        f"json_type(message, '$.{name}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    return trim_whitespace(
        f"CASE WHEN {is_scalar} THEN json_extract_string(message, '$.{name}') END"
    )


_VALIDATED_JSON = validate_fields_sql(
    f"""
    SELECT seq, value, {_json_field_sql("pair")} AS pair_text, {_json_field_sql("price")} AS price_text, {_json_field_sql("ts")} AS ts_text,
           CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN pair_text || price_text || ts_text IS NULL THEN 'missing_field' END AS malformed
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS message FROM tick_json)"""
)

INGEST_TICK_STREAM = MERGED_RATES

INGEST_TICK_STREAM_BY_TS = f"""
    SELECT ts, pair, price FROM ({PARSE_TICKS}) QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1"""

STREAM_DAILY_CLOSE = closes(f"({INGEST_TICK_STREAM})")

STREAM_CLEAN_TICKS = f"""
    SELECT seq, ts, {to_seoul_date("ts")} AS kst_date, pair, price FROM {_VALIDATED_JSON} WHERE reason IS NULL"""

STREAM_REJECTED_TICKS = (
    f"SELECT seq, value, reason FROM {_VALIDATED_JSON} WHERE reason IS NOT NULL"
)

STREAM_OHLC_BARS = f"""
    SELECT pair, {interval_start("ts", 60)} AS bar_start, {bar_aggregates_sql("ts, seq")}
    FROM ({STREAM_CLEAN_TICKS}) GROUP BY ALL"""

# The snapshot is processed in a single micro-batch, so the watermark drops no ticks as late.
STREAM_CLOSED_BARS = f"""
    WITH ticks AS ({STREAM_CLEAN_TICKS})
    SELECT * FROM (
        SELECT pair, {interval_start("ts", 300)} AS bar_start, {bar_aggregates_sql("ts, seq")} FROM ticks GROUP BY ALL)
    WHERE bar_start + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM ticks)"""

STREAM_AGGREGATE_RATES = f"""
    WITH ticks AS (SELECT pair, ts, arg_max(price, seq) AS price FROM ({STREAM_CLEAN_TICKS}) GROUP BY pair, ts)
    SELECT width, pair, {interval_start("ts", "span")} AS bar_start, arg_max(price, ts) AS close_price,
           avg(price) AS avg_price, count(*) AS n_ticks
    FROM (SELECT *, unnest(['1m', '1d']) AS width, unnest([60, 86400]) AS span FROM ticks)
    GROUP BY ALL"""

STREAM_TOPIC_CHAIN = f"""
    WITH final AS (
        SELECT * FROM (SELECT * FROM rates UNION ALL BY NAME {STREAM_CLEAN_TICKS})
        QUALIFY row_number() OVER (PARTITION BY ts, pair ORDER BY seq DESC NULLS LAST) = 1)
    SELECT width, pair, {interval_start("ts", "span")} AS bar_start, {bar_aggregates_sql("ts")}
    FROM (SELECT *, unnest(['1m', '5m', '1d']) AS width, unnest([60, 300, 86400]) AS span FROM final)
    GROUP BY ALL HAVING count(seq) > 0"""

STREAM_LATEST_FORECASTS = f"""
    SELECT * EXCLUDE (yhat_lo, yhat_hi)
    FROM {latest_rows(f"({UPSERT_FORECASTS})", "bucket, pair, model", "DATE '2025-10-16'")}"""
