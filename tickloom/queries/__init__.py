"""Reports, models and jobs exposed as functions of `(spark, data_dir)` that run against a snapshot of the tables.

A snapshot is a read-only directory with one `<table>.parquet` per entry in `tickloom.schemas.INPUT_SCHEMAS`. Jobs that
write get an isolated warehouse in the shared directory and return the data they stored there.

Each `*_sql` module holds the equivalent DuckDB SQL for the matching query module, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.queries import (
    accuracy,
    archive,
    dashboard,
    forecasting,
    health,
    models,
    quotes,
    series,
    streams,
    ticks,
    writers,
)

_MODULES = (
    ticks,
    streams,
    writers,
    quotes,
    archive,
    series,
    models,
    forecasting,
    dashboard,
    health,
    accuracy,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
