"""Resolve the model, horizon and target table of each forecast request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import (
    BASE_MODELS,
    DEFAULT_MODEL,
    base_model,
    bucket_by_horizon,
    bucket_by_label,
    model_label,
    parse_horizon_suffix,
)


def parse_model_label(requests: DataFrame) -> DataFrame:
    """Add `base`, `horizon`, `supported` and `standard_label`. A label's horizon suffix overrides `h`.

    Unsupported requests are flagged instead of raising an error, so they do not block the others.
    """
    base = base_model(F.col("model"))
    horizon = F.coalesce(parse_horizon_suffix(F.col("model")), F.col("h"))
    is_supported = base.isin(*BASE_MODELS) & (horizon > 0)
    return _normalise_requests(requests).withColumns(
        {
            "base": base,
            "horizon": horizon,
            "supported": is_supported,
            "standard_label": F.when(is_supported, model_label(base, horizon)),
        }
    )


def route_by_horizon(requests: DataFrame) -> DataFrame:
    """Add `bucket` and `strict_bucket` based on `h`, and `resolved_bucket`, where the label's suffix overrides `h`."""
    h = F.col("h")
    return _normalise_requests(requests).withColumns(
        {
            "bucket": bucket_by_horizon(h),
            "strict_bucket": bucket_by_horizon(h, strict=True),
            "resolved_bucket": bucket_by_horizon(
                F.coalesce(parse_horizon_suffix(F.col("model")), h)
            ),
        }
    )


def route_by_label(requests: DataFrame) -> DataFrame:
    """Add `bucket` using the legacy rule, which depends on both the label and `h`."""
    return _normalise_requests(requests).withColumn(
        "bucket", bucket_by_label(F.col("model"), F.col("h"))
    )


def _normalise_requests(requests: DataFrame) -> DataFrame:
    return requests.fillna({"model": DEFAULT_MODEL, "h": 1}).withColumn(
        "model", F.lower("model")
    )
