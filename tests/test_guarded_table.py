"""Test concurrent writes by training jobs to one forecast table. Prices and predictions are synthetic."""

from __future__ import annotations

import threading
from functools import partial

import pytest

from tests.builders import day, make_df, stopping_at, collect_sorted, utc
from tickloom.schemas import FORECASTS
from tickloom.session import concurrently
from tickloom.sources.keyed_table import KeyedTable


def save(warehouse, model: str, y_pred: float, number: int = 2) -> None:
    warehouse.forecasts().upsert(
        make_df(
            warehouse.spark,
            [("daily", day(number), "A", model, 1.0, y_pred)],
            FORECASTS,
        )
    )


def read_stored_forecasts(warehouse) -> list[tuple]:
    return collect_sorted(warehouse.forecasts().read(), "model", "y_pred")


def test_concurrent_upserts_to_same_partition_preserve_rows_and_interrupted_merge_recovers(
    spark, warehouse
):
    for y_pred in (1.0, 2.0):
        concurrently(
            spark,
            [partial(save, warehouse, model, y_pred) for model in ("gru", "lstm")],
        )
    assert read_stored_forecasts(warehouse) == [("gru", 2), ("lstm", 2)]

    with stopping_at(KeyedTable, "_publish"):
        save(warehouse, "gru", 3.0)
    with pytest.raises(RuntimeError, match="middle of a merge"):
        read_stored_forecasts(warehouse)
    warehouse.forecasts().create()
    assert read_stored_forecasts(warehouse) == [("gru", 3), ("lstm", 2)]
