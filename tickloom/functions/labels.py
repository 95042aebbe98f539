"""Model labels and the mapping from horizons and labels to forecast tables (buckets)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for jobs that do not specify a pair or model.
DEFAULT_PAIR = "USDKRW"
DEFAULT_MODEL = "dlinear"

# Model families, in dashboard column order.
BASE_MODELS = ("dlinear", "gru", "lstm", "arima")

# Bucket for each standard horizon in days. All other horizons map to LONG_BUCKET.
BUCKET_BY_HORIZON = {1: "daily", 5: "h5", 7: "h7"}
LONG_BUCKET = "long"

HORIZONS = tuple(BUCKET_BY_HORIZON)
STANDARD_BUCKETS = tuple(BUCKET_BY_HORIZON.values())
DAILY_BUCKET = "daily"
MULTI_DAY_BUCKETS = ("h5", "h7")


def parse_horizon_suffix(label: Column) -> Column:
    """Return 5 or 7 for a label ending in h5 or h7, otherwise null."""
    return F.when(label.endswith("h5"), 5).when(label.endswith("h7"), 7)


def base_model(label: Column) -> Column:
    """Strip a single h5 or h7 suffix from the label."""
    return F.regexp_replace(label, r"h[57]\z", "")


def model_label(base_name: Column, horizon: Column) -> Column:
    """Build the standard label, e.g. 'gru' for a one-day horizon and 'gruh5' for five days."""
    return F.when(horizon == 1, base_name).otherwise(
        F.concat(base_name, F.lit("h"), horizon.cast("string"))
    )


def bucket_by_horizon(horizon: Column, strict: bool = False) -> Column:
    """Map a horizon to its bucket. With `strict`, non-standard horizons map to null."""
    standard_cases = [
        F.when(horizon == days, bucket) for days, bucket in BUCKET_BY_HORIZON.items()
    ]
    return (
        F.coalesce(*standard_cases)
        if strict
        else F.coalesce(*standard_cases, F.lit(LONG_BUCKET))
    )


def bucket_by_label(label: Column, horizon: Column) -> Column:
    """Apply the legacy bucket rule: match on label suffix or horizon, prefer h5 over h7, and default to daily."""
    return (
        F.when(label.endswith("h5") | (horizon == 5), "h5")
        .when(label.endswith("h7") | (horizon == 7), "h7")
        .otherwise(DAILY_BUCKET)
    )
