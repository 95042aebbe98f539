"""Linear model inference on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def affine(x: Column, weights: Column, bias: Column) -> Column:
    """Return the dot product of `x` and `weights`, plus `bias`."""
    return bias + array_sum(
        F.zip_with(x, weights, lambda value, weight: value * weight)
    )


def shift_context(x: Column, new_value: Column) -> Column:
    """Slide the context window by dropping the oldest value and appending `new_value`."""
    return F.array_append(F.slice(x, 2, F.size(x)), new_value)


def rollout(x: Column, weights: Column, bias: Column, steps: Column) -> Column:
    """Forecast `steps` values autoregressively with a one-step linear model, feeding each prediction back as input."""

    def predict_next(state: Column, _: Column) -> Column:
        predicted = affine(state["x"], weights, bias)
        return F.struct(
            shift_context(state["x"], predicted).alias("x"),
            F.array_append(state["path"], predicted).alias("path"),
        )

    initial_state = F.struct(
        x.alias("x"), F.array().cast("array<double>").alias("path")
    )
    return F.aggregate(
        F.sequence(F.lit(1), steps),
        initial_state,
        predict_next,
        lambda state: state["path"],
    )


def collect_ordered_list(value: Column | str, order_by: str) -> Column:
    """Collect a group's values into an array, sorted ascending by `order_by`. The caller must bound the group size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("value"))))[
        "value"
    ]
