"""DuckDB SQL equivalents of the queries in `writers`."""

from tickloom.queries.quotes_sql import QUOTED_RATES
from tickloom.queries.snapshot_sql import interval_start, number, trim_whitespace
from tickloom.queries.streams_sql import STREAM_CLEAN_TICKS
from tickloom.queries.ticks_sql import (
    MERGED_RATES,
    PARSE_TICKS,
    REJECT_TICKS,
    bar_aggregates_sql,
)

# The latest row per key in each write. `turn` is the write order, with 0 for the initially stored rates.
_WRITES = f"""(
    SELECT * FROM (
        SELECT *, 0 AS turn FROM rates
        UNION ALL BY NAME
        SELECT *, if(2 * seq <= (SELECT min(seq) + max(seq) FROM tick_lines), 1, 4) AS turn, 'tick_lines' AS writer
        FROM ({PARSE_TICKS})
        UNION ALL BY NAME
        SELECT *, 2 AS turn, 'tick_json' AS writer FROM ({STREAM_CLEAN_TICKS})
        UNION ALL BY NAME
        SELECT *, run_id AS seq, 3 AS turn, 'collector' AS writer FROM ({QUOTED_RATES}) WHERE price IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY ts, pair, turn ORDER BY seq DESC) = 1)"""

SHARE_RATE_TABLE = f"""
    WITH final AS (SELECT * FROM {_WRITES} QUALIFY turn = max(turn) OVER (PARTITION BY ts, pair))
    SELECT width, pair, {interval_start("ts", "span")} AS bar_start, {bar_aggregates_sql("ts")}
    FROM (SELECT *, unnest(['1m', '5m', '1d']) AS width, unnest([60, 300, 86400]) AS span FROM final)
    GROUP BY ALL HAVING max(turn) > 0"""

CHANGES_BY_WRITER = f"""
    SELECT writer, count(*) FILTER (earlier IS NULL) AS n_inserted, count(*) FILTER (earlier <> price) AS n_updated,
           count(*) FILTER (earlier = price) AS n_resent
    FROM (SELECT *, lag(price) OVER (PARTITION BY ts, pair ORDER BY turn) AS earlier FROM {_WRITES})
    WHERE turn > 0
    GROUP BY writer"""


def _all_width_bars_sql(rates: str) -> str:
    return f"""(
        SELECT width, pair, {interval_start("ts", "span")} AS bar_start, {bar_aggregates_sql("ts")},
               (open_price, high_price, low_price, close_price, sum(price), n_ticks) AS measures
        FROM (SELECT *, unnest(['1m', '5m', '1d']) AS width, unnest([60, 300, 86400]) AS span FROM {rates})
        GROUP BY width, pair, bar_start)"""


REPAIR_PUBLISHED_BARS = f"""
    SELECT width, pair, bar_start, if(published.n_ticks IS NULL, 'missing', 'stale') AS problem,
           published.close_price AS old_close_price, published.n_ticks AS old_n_ticks,
           due.* EXCLUDE (width, pair, bar_start, measures)
    FROM {_all_width_bars_sql(f"({MERGED_RATES})")} due
    LEFT JOIN {_all_width_bars_sql("rates")} published USING (width, pair, bar_start)
    WHERE due.measures IS DISTINCT FROM published.measures"""

# Only these free-form timestamp formats are parsed here. The library supports many more, which are tested separately.
_FREE_FORM_TS_FORMATS = ["%d %b %Y %H:%M:%S %z", "%m/%d/%Y %I:%M %p %z", "%d %b %Y %z"]

REPLAY_QUARANTINE = f"""
    WITH held AS (SELECT *, string_split(value, ',') AS f, {trim_whitespace("f[3]")} AS written FROM ({REJECT_TICKS})),
    recovered AS (
        SELECT coalesce(try_strptime(written, {_FREE_FORM_TS_FORMATS}), try_strptime(written || ' +00', {_FREE_FORM_TS_FORMATS})) AS ts,
               seq, {trim_whitespace("f[1]")} AS pair, {number(trim_whitespace("f[2]"), "DECIMAL(12, 6)")} AS price
        FROM held WHERE reason = 'bad_ts' AND ts IS NOT NULL AND price IS NOT NULL),
    winners AS (
        SELECT ts, pair, max(seq) AS winner, arg_max(price, seq) AS stored_price
        FROM (SELECT * FROM recovered UNION ALL BY NAME {PARSE_TICKS}) GROUP BY ts, pair),
    ingested AS (SELECT ts, pair, price AS old_price FROM ({MERGED_RATES}))
    SELECT seq, reason, CASE WHEN ts IS NULL THEN 'rejected' WHEN seq = winner THEN 'applied' ELSE 'superseded' END
               AS outcome, ts, pair, price, old_price, stored_price
    FROM held LEFT JOIN recovered USING (seq) LEFT JOIN winners USING (ts, pair) LEFT JOIN ingested USING (ts, pair)"""
