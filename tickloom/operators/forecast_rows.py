"""Flatten trainer results, each holding an array of predictions, into forecast table rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import DEFAULT_MODEL, bucket_by_horizon, bucket_by_label
from tickloom.functions.numbers import nan_to_null
from tickloom.functions.times import instant
from tickloom.operators.merge import get_latest_per_key
from tickloom.schemas import FORECAST_KEY, FORECASTS

BOUND_COLUMNS = ("yhat_lo", "yhat_hi")

# How to handle a null or NaN prediction: drop the row, or store it as null.
INVALID_PREDICTION_POLICIES = ("skip", "nullify")


def explode_forecast_steps(forecast_paths: DataFrame) -> DataFrame:
    """Explode `y_pred` into one row per step, dated `step` calendar days after `last_date`, weekends included.

    `y_true` is a copy of `last_true`: the last price known at run time, not the realised price.
    """
    other_cols = [name for name in forecast_paths.columns if name != "y_pred"]
    step = F.col("step") + 1
    return forecast_paths.select(
        *other_cols, F.posexplode("y_pred").alias("step", "y_pred")
    ).withColumns(
        {
            "step": step,
            "kst_date": F.date_add("last_date", step),
            "y_true": F.col("last_true"),
        }
    )


def fill_defaults(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add any missing `model`, `run_ts` and bound columns with default values, and fill nulls in `run_ts`."""
    null_bound = F.lit(None).cast("double")
    defaults = {
        "run_ts": instant(run_ts),
        "model": F.lit(DEFAULT_MODEL),
        **dict.fromkeys(BOUND_COLUMNS, null_bound),
    }
    with_defaults = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    return with_defaults.withColumn("run_ts", F.coalesce("run_ts", defaults["run_ts"]))


def forecast_rows(batches: DataFrame, run_ts: datetime) -> DataFrame:
    """Return one dated row per prediction in the trainer results, with the model label lower-cased."""
    return explode_forecast_steps(
        fill_defaults(batches, run_ts).withColumn("model", F.lower("model"))
    )


def clean_predictions(df: DataFrame, policy: str) -> DataFrame:
    """Apply one of `INVALID_PREDICTION_POLICIES`. Both keep infinities; 'nullify' also nulls a NaN `y_true`."""
    if policy == "skip":
        return df.dropna(subset="y_pred")
    if policy == "nullify":
        return df.withColumns(
            {name: nan_to_null(name) for name in ("y_true", "y_pred")}
        )
    raise ValueError(
        f"policy must be one of {INVALID_PREDICTION_POLICIES}, not {policy!r}"
    )


def prepare_upsert_rows(batches: DataFrame, run_ts: datetime) -> DataFrame:
    """Apply the current rule: route by horizon and drop invalid predictions, so earlier ones are preserved."""
    df = clean_predictions(forecast_rows(batches, run_ts), "skip")
    return _keep_latest_batch_per_key(
        df.withColumn("bucket", bucket_by_horizon(F.col("h")))
    )


def prepare_replacement_rows(batches: DataFrame, run_ts: datetime) -> DataFrame:
    """Apply the legacy rule: route by label and keep invalid predictions as nulls that overwrite earlier ones."""
    df = clean_predictions(forecast_rows(batches, run_ts), "nullify")
    return _keep_latest_batch_per_key(
        df.withColumn("bucket", bucket_by_label(F.col("model"), F.col("h")))
    )


def filter_buckets(forecasts: DataFrame, buckets: Sequence[str]) -> DataFrame:
    return forecasts.filter(F.col("bucket").isin(*buckets))


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep one row per key. Rows sharing a key are exact duplicates, and are pre-aggregated before the shuffle."""
    return forecasts.dropDuplicates(list(FORECAST_KEY))


def _keep_latest_batch_per_key(df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        df.select(*FORECASTS.names, F.col("batch_id").alias("seq")), FORECAST_KEY
    )
