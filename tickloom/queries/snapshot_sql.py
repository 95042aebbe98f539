"""DuckDB SQL fragments shared by the `*_sql` modules, implemented independently of the Spark code they validate."""

AS_OF = "DATE '2025-10-15'"
NEXT_RUN_TS = "TIMESTAMPTZ '2025-10-16 00:07:00+00'"

FORECAST_KEY = "bucket, kst_date, pair, model"
DISTINCT_FORECASTS = "(SELECT DISTINCT * FROM forecasts)"


def to_seoul_time(ts: str) -> str:
    return f"(make_timestamp(epoch_us({ts})) + INTERVAL 9 HOUR)"


def to_seoul_date(ts: str) -> str:
    return f"CAST({to_seoul_time(ts)} AS DATE)"


def interval_start(ts: str, seconds: int | str) -> str:
    return f"to_timestamp((epoch_us({ts}) // 1000000 + 32400) // {seconds} * {seconds} - 32400)"


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def number(text: str, sql_type: str) -> str:
    """Build an expression that parses a finite decimal number as `sql_type`, or yields null if it is invalid."""
    is_numeric = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS {sql_type}) END"


def parse_iso_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def instant(text: str) -> str:
    """Build an expression that parses a timestamp in one of the standard formats, or yields null if it is invalid."""
    pattern = (
        r"^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8})(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?"
        r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?$"
    )
    date_part, hour_minute, seconds, utc_offset = (
        f"nullif(regexp_extract({text}, '{pattern}', {group}), '')"
        for group in range(1, 5)
    )
    return f"""TRY_CAST(
        CAST(try_strptime(translate({date_part}, '-/', ''), '%Y%m%d') AS DATE) || ' ' || coalesce({hour_minute}, '00:00')
        || coalesce({seconds}, ':00') || coalesce({utc_offset}, 'Z') AS TIMESTAMPTZ)"""


def csv_lines(table: str) -> str:
    """Build a subquery that splits each CSV `body` into data rows with `fields`, `line_no` and `header` columns."""
    return rf"""(
        SELECT * EXCLUDE (line), string_split(line, ',') AS fields
        FROM (
            SELECT * EXCLUDE (body, lines), string_split(lines[1], ',') AS header, unnest(lines) AS line,
                   CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
            FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM {table}))
        WHERE line_no > 1)"""


def csv_field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def latest_rows(table: str, partition_by: str, as_of: str = AS_OF) -> str:
    """Build a subquery for the five- and seven-day forecasts from `as_of` onward with the latest `run_ts` per partition."""
    return f"""(
        SELECT * FROM {table}
        WHERE bucket IN ('h5', 'h7') AND kst_date >= {as_of}
        QUALIFY run_ts = max(run_ts) OVER (PARTITION BY {partition_by}))"""
