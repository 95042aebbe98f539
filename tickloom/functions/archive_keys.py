"""Archive object keys: 'YYYY/MM/DD/forecast_<pair>_<model>.csv' and 'YYYY/MM/DD/yf_daily_HHMMSS.csv'."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.times import to_local_time, parse_date

# File name prefixes for forecast and quote objects.
FORECAST_PREFIX = "forecast_"
QUOTE_PREFIX = "yf_daily_"


def day_folder(day: date) -> str:
    return f"{day:%Y/%m/%d}/"


def _object_key(run_date: Column, *name_parts: Column) -> Column:
    return F.concat(
        F.translate(run_date.cast("string"), "-", "/"),
        F.lit("/"),
        *name_parts,
        F.lit(".csv"),
    )


def forecast_key(run_date: Column, pair: Column, model: Column) -> Column:
    """Build the forecast object key for a run date, pair and model."""
    return _object_key(run_date, F.lit(FORECAST_PREFIX), pair, F.lit("_"), model)


def quote_key(run_date: Column, run_time: Column) -> Column:
    """Build the object key for a collector run's quotes; `run_time` comes from `clock_digits`."""
    return _object_key(run_date, F.lit(QUOTE_PREFIX), run_time)


def clock_digits(run_ts: Column | str, zone: str | None = None) -> Column:
    """Format a timestamp as HHMMSS in local time, truncating fractional seconds."""
    local_time = to_local_time(run_ts, zone)
    return F.format_string(
        "%02d%02d%02d", F.hour(local_time), F.minute(local_time), F.second(local_time)
    )


def run_date_of(object_key: Column, prefix: str = FORECAST_PREFIX) -> Column:
    """Extract the run date from the key of a completed CSV file with the given name prefix; null for other keys."""
    date_path = F.regexp_extract(
        object_key, rf"(?s)\A(\d{{4}}/\d\d/\d\d)/{prefix}.*\.csv\z", 1
    )
    return parse_date(F.translate(date_path, "/", "-"))


def parse_folder_date(object_key: Column | str) -> Column:
    """Parse the leading YYYY/MM/DD date of any key; null if it is missing or invalid."""
    return parse_date(
        F.translate(F.regexp_extract(object_key, r"\A(\d{4}/\d\d/\d\d)/", 1), "/", "-")
    )


def parse_pair_from_key(object_key: Column | str) -> Column:
    """Extract the pair from a forecast key, up to the last underscore; empty string for other keys."""
    return F.regexp_extract(
        object_key, rf"(?s)\A\d{{4}}/\d\d/\d\d/{FORECAST_PREFIX}(.*)_", 1
    )
