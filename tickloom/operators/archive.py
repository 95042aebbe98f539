"""Reports on the file archive, represented as a DataFrame with one row per object."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.archive_keys import (
    FORECAST_PREFIX,
    QUOTE_PREFIX,
    day_folder,
    parse_folder_date,
    forecast_key,
    run_date_of,
)
from tickloom.functions.numbers import parse_double
from tickloom.functions.times import (
    DAY,
    instant,
    local_date,
    parse_date,
    parse_timestamp,
    seoul_midnight,
)
from tickloom.operators.common import (
    Pairs,
    with_columns_evaluated_once,
    filter_pairs,
    with_csv_lines,
)
from tickloom.schemas import FORECAST_KEY

RETENTION_DAYS = 180


def list_archive(
    objects_df: DataFrame, as_of: date, pairs: Pairs = None, *extra_columns: str
) -> DataFrame:
    """List the forecast files in one day's folder, including incomplete uploads, with any `extra_columns`."""
    folder = day_folder(as_of)
    file_name = F.substr("object_key", F.lit(len(folder) + 1))
    name_suffix = F.substr(file_name, F.lit(len(FORECAST_PREFIX) + 1))
    files_df = objects_df.filter(
        F.col("object_key").startswith(folder + FORECAST_PREFIX)
        & name_suffix.contains("_")
    )
    pair = F.regexp_extract(name_suffix, r"(?s)\A(.*)_", 1)
    columns = (
        "object_key",
        pair.alias("pair"),
        file_name.alias("file_name"),
        "size_bytes",
        "modified_ts",
    )
    return filter_pairs(files_df.select(*columns, *extra_columns), pairs)


def with_retention_status(
    objects_df: DataFrame, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Mark each object as 'kept' or 'expired' based on its modification date in Seoul time. Nothing is deleted."""
    run_date = local_date("modified_ts")
    age_days = F.datediff(F.lit(as_of), run_date)
    return objects_df.withColumns(
        {
            "run_date": run_date,
            "age_days": age_days,
            "status": F.when(age_days > days, "expired").otherwise("kept"),
        }
    )


def describe_objects(objects_df: DataFrame) -> DataFrame:
    """Replace `body` with `folder_date` and, for CSV files, the `header` and non-empty data line count `n_rows`."""
    text = F.when(
        F.col("object_key").endswith(".csv") & (F.col("body") != ""), F.col("body")
    )
    header = F.get(F.split(text, r"\r?\n", 2), 0)
    n_rows = F.zeroifnull(F.regexp_count(text, F.lit(r"\n(?!\r?\n|\z)"))).cast("long")
    metadata_columns = {
        "folder_date": parse_folder_date("object_key"),
        "header": header,
        "n_rows": n_rows,
    }
    return objects_df.withColumns(metadata_columns).drop("body")


def detect_store_changes(inventory_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return the keys that were 'added', 'rewritten' or 'removed' in the store since the inventory was taken.

    Objects are compared by modification time and size, so no file is read. `modified_ts` comes from the store and is
    null for removed objects. Keys written by the warehouse itself are excluded, regardless of the store's contents.
    """
    metadata = F.struct("modified_ts", "size_bytes")
    previous = F.col("was")
    current = F.col("now")
    previous_df = inventory_df.select("object_key", "is_new", metadata.alias("was"))
    joined_df = previous_df.join(
        objects_df.select("object_key", metadata.alias("now")),
        "object_key",
        "full_outer",
    )
    change = (
        F.when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .when(previous != current, "rewritten")
    )
    changes_df = joined_df.filter("is_new IS NOT TRUE").select(
        "object_key", change.alias("change"), "now.modified_ts"
    )
    return changes_df.dropna(subset="change")


def summarise_archive_retention(
    objects_df: DataFrame, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Summarise retention status, object count, total bytes and CSV row count per archive day.

    `objects_df` holds either inventory entries, which already have `n_rows`, or objects with a `body` to count from.
    """
    return (
        with_retention_status(
            (
                objects_df
                if "n_rows" in objects_df.columns
                else describe_objects(objects_df)
            ),
            as_of,
            days,
        )
        .groupBy("run_date", "age_days", "status")
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def parse_forecast_history(objects_df: DataFrame) -> DataFrame:
    """Parse all archived forecast files using each file's header for its layout, dropping incomplete lines."""
    parsers = {
        "kst_date": parse_date,
        "pair": _name,
        "model": _name,
        "y_true": parse_double,
        "y_pred": parse_double,
    }
    return _parse_csv_lines(objects_df, FORECAST_PREFIX, parsers).dropna(
        subset=["kst_date", "pair", "model"]
    )


def parse_archived_quotes(
    objects_df: DataFrame, number: Callable[[Column], Column] = parse_double
) -> DataFrame:
    """Parse all archived quote files, dropping incomplete lines. The result can be used to restore lost rates."""
    parsers = {"ts_utc": parse_timestamp, "pair": _name, "price": number}
    return _parse_csv_lines(objects_df, QUOTE_PREFIX, parsers).dropna(
        subset=list(parsers)
    )


def find_missing_uploads(
    forecasts_df: DataFrame, objects_df: DataFrame, as_of: date
) -> DataFrame:
    """Find runs that wrote forecasts on `as_of` (Seoul time) but whose archive file is 'absent' or 'empty'."""
    start = seoul_midnight(as_of)
    written_df = forecasts_df.filter(
        (F.col("run_ts") >= instant(start)) & (F.col("run_ts") < instant(start + DAY))
    )
    expected_df = (
        written_df.select(*FORECAST_KEY)
        .distinct()
        .groupBy("pair", "model")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "object_key", forecast_key(F.lit(as_of), F.col("pair"), F.col("model"))
        )
    )
    uploaded_df = objects_df.filter(
        F.col("object_key").startswith(day_folder(as_of) + FORECAST_PREFIX)
    )
    problem = F.when(F.col("size_bytes").isNull(), "absent").when(
        F.col("size_bytes") == 0, "empty"
    )
    return (
        expected_df.join(uploaded_df, "object_key", "left")
        .select("pair", "model", "object_key", problem.alias("problem"), "n_rows")
        .dropna(subset="problem")
    )


def _parse_csv_lines(
    objects_df: DataFrame,
    prefix: str,
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Parse the named columns from lines whose field count matches the header. Missing columns are null."""
    files_df = with_columns_evaluated_once(
        objects_df, run_date=run_date_of(F.col("object_key"), prefix)
    ).dropna(subset="run_date")
    split_df = with_csv_lines(files_df, **{f"{name}_at": name for name in parsers})
    lines_df = split_df.select(
        "*", F.posexplode("lines").alias("place", "line")
    ).withColumn("fields", F.split("line", ","))
    parsed_columns = {
        name: parse(F.try_element_at("fields", f"{name}_at"))
        for name, parse in parsers.items()
    }
    parsed_df = with_columns_evaluated_once(
        lines_df, n_fields=F.size("fields"), **parsed_columns
    )
    complete_df = parsed_df.filter(F.col("n_fields") == F.col("width"))
    return complete_df.select(
        "object_key", (F.col("place") + 2).alias("line_no"), "run_date", *parsers
    )


def _name(text: Column) -> Column:
    return F.when(text != "", text)
