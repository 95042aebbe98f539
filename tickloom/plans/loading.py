"""Batch loads into a warehouse from existing tables, a range of the tick topic and the warehouse's own rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickloom.operators.forecast_rows import deduplicate_forecasts
from tickloom.operators.rates import (
    daily_latest,
    get_rate_changes,
    classify_series_changes,
    deduplicate_ticks,
)
from tickloom.operators.ticks import parse_ticks, build_quarantine_rows, reject_ticks
from tickloom.schemas import DAY_KEY
from tickloom.session import cached, concurrently, materialise
from tickloom.sources.inputs import read_table
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import SharedTable
from tickloom.sources.warehouse import CORE_TABLES, Warehouse


def load_tables(
    warehouse: Warehouse, data_dir: str, table_names: Sequence[str] = tuple(CORE_TABLES)
) -> None:
    """Upsert the named tables from `data_dir` into the warehouse. Only forecasts may contain duplicate rows."""

    def load_table(name: str) -> None:
        df = read_table(warehouse.spark, data_dir, name)
        CORE_TABLES[name](warehouse).upsert(
            deduplicate_forecasts(df) if name == "forecasts" else df
        )

    concurrently(warehouse.spark, [partial(load_table, name) for name in table_names])


def backfill_rates(rates: SharedTable, lines: DataFrame) -> DataFrame:
    """Upsert the valid lines into the rate table, and return the changes per timestamp and pair."""
    with rates.turn() as lock:
        return get_rate_changes(
            rates.write_and_report(
                lock, lock.stamped(deduplicate_ticks(parse_ticks(lines)))
            )
        )


def quarantine_lines(quarantine: KeyedTable, lines: DataFrame) -> DataFrame:
    """Store the invalid lines with their rejection reasons, and return the full quarantine table."""
    quarantine.upsert(build_quarantine_rows(reject_ticks(lines)))
    return quarantine.read().select("seq", "value", "reason")


def refresh_daily_series(daily: KeyedTable, rates: DataFrame) -> DataFrame:
    """Upsert the closes of `rates` into the daily table, and return the table with each row's `outcome`."""
    daily.create()
    with cached(daily_latest(rates)) as closes:
        changes = materialise(
            classify_series_changes(daily.read_around(closes), closes)
        )
    daily.upsert(changes)
    return (
        daily.read()
        .join(changes.drop("price"), list(DAY_KEY), "left")
        .fillna({"outcome": "kept"})
    )
