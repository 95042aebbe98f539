"""DuckDB reference SQL for the queries in `series`."""

SERIES = """(
    SELECT pair, kst_date, CAST(row_number() OVER (PARTITION BY pair ORDER BY kst_date) AS INTEGER) AS obs_no, price,
           count(*) OVER (PARTITION BY pair) AS n
    FROM daily_series WHERE isfinite(price))"""

LOAD_SERIES = f"SELECT pair, kst_date, obs_no, price FROM {SERIES}"

SERIES_ANCHOR = f"SELECT pair, kst_date AS last_date, price AS last_true, n FROM {SERIES} WHERE obs_no = n"

ELIGIBLE_SERIES = """
    SELECT pair, h, n, 126 + h AS n_needed, n >= 126 + h AS eligible
    FROM (
        SELECT pair, count(*) FILTER (isfinite(price)) AS n, unnest([1, 5, 7]) AS h
        FROM daily_series GROUP BY pair)"""

_CLAMPED_MEAN = "least(greatest(avg(price), min(price)), max(price))"

SCALER_TRAIN = f"""
    SELECT pair, n, n * 4 // 5 AS n_train, {_CLAMPED_MEAN} AS mu, stddev_samp(price) + 1e-8 AS sigma
    FROM {SERIES} WHERE obs_no <= n * 4 // 5 AND n >= 3 GROUP BY pair, n"""

SCALER_FULL = f"SELECT pair, n, {_CLAMPED_MEAN} AS mu, stddev_pop(price) + 1e-8 AS sigma FROM {SERIES} GROUP BY pair, n"


def _standardise_sql(scaler_sql: str) -> str:
    return f"(SELECT *, (price - mu) / sigma AS z FROM {SERIES} JOIN ({scaler_sql}) USING (pair, n))"


def series_arrays_sql(scaler_sql: str) -> str:
    """Build a subquery with one row per pair and date-ordered `dates`, `prices` and `zs` arrays."""
    return f"""(
        SELECT pair, n, mu, sigma, list(kst_date ORDER BY obs_no) AS dates, list(price ORDER BY obs_no) AS prices,
               list(z ORDER BY obs_no) AS zs
        FROM {_standardise_sql(scaler_sql)} GROUP BY ALL)"""


def windows(scaler_sql: str, horizons: str = "[1, 5, 7]") -> str:
    """Build a subquery that explodes `series_arrays_sql` into one row per pair, horizon `h` and window index `i`."""
    return f"""(
        SELECT *, CAST(unnest(generate_series(1, n - 95 - h)) AS INTEGER) AS i
        FROM (SELECT *, unnest({horizons}) AS h FROM {series_arrays_sql(scaler_sql)}))"""


ZSCORE_SERIES = " UNION ALL ".join(
    f"SELECT '{name}' AS scaler, pair, kst_date, price, z, z * sigma + mu AS restored_price FROM {_standardise_sql(scaler_sql)}"
    for name, scaler_sql in (("full", SCALER_FULL), ("train", SCALER_TRAIN))
)

ONE_STEP_WINDOWS = f"""
    SELECT pair, i, dates[i + 96] AS target_date, zs[i : i + 95] AS x, zs[i + 96] AS y
    FROM {windows(SCALER_TRAIN, "[1]")}"""

MULTI_STEP_WINDOWS = f"""
    SELECT pair, h, i, dates[i + 96] AS target_date, zs[i : i + 95] AS x, zs[i + 96 : i + 95 + h] AS y
    FROM {windows(SCALER_FULL)}"""

CHRONOLOGICAL_SPLIT = f"""
    SELECT pair, scheme, h, i, dates[i + 96] AS target_date,
           if(i <= (n - 95 - h) * 4 // 5 OR (scheme = 'direct' AND i = 1), 'train', 'validation') AS split
    FROM (SELECT *, unnest(if(h = 1, ['recursive', 'direct'], ['direct'])) AS scheme FROM {windows(SCALER_FULL)})"""

LAST_CONTEXT = f"""
    SELECT pair, min(kst_date) AS first_date, max(kst_date) AS last_date, list(price ORDER BY obs_no) AS x,
           n >= 96 AS complete
    FROM {SERIES} WHERE obs_no > n - 96 GROUP BY pair, n"""
