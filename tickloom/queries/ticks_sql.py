"""DuckDB reference SQL for the queries in `ticks`."""

from tickloom.queries.snapshot_sql import (
    AS_OF,
    instant,
    interval_start,
    number,
    to_seoul_date,
    trim_whitespace,
)


def validate_fields_sql(fields_sql: str) -> str:
    """Build a subquery that parses `pair_text`, `price_text` and `ts_text`, with `malformed` or a parse error as `reason`."""
    return f"""(
        SELECT seq, value, ts, pair, price,
               coalesce(malformed, CASE WHEN ts IS NULL THEN 'bad_ts' WHEN price IS NULL THEN 'bad_price' END) AS reason
        FROM (
            SELECT *, pair_text AS pair, {number("price_text", "DECIMAL(12, 6)")} AS price, {instant("ts_text")} AS ts
            FROM ({fields_sql})))"""


VALIDATED_LINES = validate_fields_sql(f"""
    SELECT seq, value, {trim_whitespace("f[1]")} AS pair_text, {trim_whitespace("f[2]")} AS price_text, {trim_whitespace("f[3]")} AS ts_text,
           CASE WHEN len(f) IS DISTINCT FROM 3 THEN 'field_count' END AS malformed
    FROM (SELECT *, string_split(value, ',') AS f FROM tick_lines)""")

PARSE_TICKS = f"SELECT seq, ts, pair, price FROM {VALIDATED_LINES} WHERE reason IS NULL"

REJECT_TICKS = (
    f"SELECT seq, value, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"
)

MERGED_RATES = f"""
    SELECT ts, pair, price FROM (SELECT * FROM rates UNION ALL BY NAME {PARSE_TICKS})
    QUALIFY row_number() OVER (PARTITION BY ts, pair ORDER BY seq DESC NULLS LAST) = 1"""

UPSERT_RATES = f"""
    SELECT ts, pair, t.price, r.price AS old_price, n_lines,
           CASE WHEN r.price IS NULL THEN 'inserted' WHEN r.price = t.price THEN 'unchanged' ELSE 'updated' END
               AS outcome
    FROM (SELECT ts, pair, arg_max(price, seq) AS price, count(*) AS n_lines FROM ({PARSE_TICKS}) GROUP BY ts, pair) t
    LEFT JOIN rates r USING (ts, pair)"""


def closes(rates_table: str) -> str:
    return f"""
        SELECT {to_seoul_date("ts")} AS kst_date, pair, price, ts FROM {rates_table}
        QUALIFY row_number() OVER (PARTITION BY pair, {to_seoul_date("ts")} ORDER BY ts DESC) = 1"""


def bar_aggregates_sql(order_by: str) -> str:
    return f"""
        first(price ORDER BY {order_by}) AS open_price, max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY {order_by}) AS close_price, avg(price) AS avg_price, count(*) AS n_ticks"""


DAILY_LATEST = closes("rates")

REFRESH_DAILY_SERIES = f"""
    SELECT pair, kst_date, coalesce(CAST(c.price AS DOUBLE), d.price) AS price,
           CASE WHEN c.ts IS NULL THEN 'kept' WHEN d.pair IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM daily_series d FULL JOIN ({DAILY_LATEST}) c USING (pair, kst_date)"""

DAILY_AVG_PRICE = f"""
    SELECT kst_date, count(*) AS n_pairs, avg(price) AS avg_price, avg(price) FILTER (pair = 'USDKRW') AS usdkrw_price
    FROM ({DAILY_LATEST}) GROUP BY kst_date"""

OHLC_BARS_INTRADAY = " UNION ALL ".join(
    f"""SELECT '{minutes}m' AS width, pair, {interval_start("ts", 60 * minutes)} AS bar_start, {bar_aggregates_sql("ts")}
        FROM rates GROUP BY ALL"""
    for minutes in (1, 5)
)

OHLC_BARS_DAILY = f"SELECT pair, {to_seoul_date('ts')} AS kst_date, {bar_aggregates_sql('ts')} FROM rates GROUP BY ALL"

RATES_ENRICHED = """
    SELECT ts, price, dollar_index, nasdaq, us10y, gold, pred_price
    FROM rates LEFT JOIN market_features USING (ts) LEFT JOIN point_predictions USING (ts)"""

EXPORT_RECENT_DAILY = f"SELECT pair, kst_date, price FROM ({DAILY_LATEST}) WHERE kst_date >= {AS_OF} - 180"
