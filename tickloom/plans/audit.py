"""Audit the published bars and closes against the rate table, and repair them.

Bars and closes are updated only by writers that take the table lock while publishing is enabled. This job backfills
earlier history, as well as rates that other tools have written directly to the table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tickloom.operators.drift import bar_drift
from tickloom.sources.warehouse import Warehouse, filter_since_day


def audit_bars(
    warehouse: Warehouse, since: date | None = None, repair: bool = False
) -> DataFrame:
    """Report `bar_drift` from the Seoul date `since` (default: all dates). With `repair`, republish the drifted bars.

    The job holds the rate table's lock, so no write is in progress during the comparison. A repair recomputes one
    minute per finding and rewrites only the partitions in which a bar changes. An interrupted repair is completed by
    the next one.
    """
    rates = warehouse.rates()
    publication = warehouse.publication()
    with rates.turn():
        publication.create()
        inputs = (
            filter_since_day(rates, since),
            filter_since_day(publication.bars, since),
            publication.closes.read(since),
        )
        drift = warehouse.report("bar_drift", bar_drift(*inputs))
        if repair and not drift.isEmpty():
            publication.revise(
                rates, drift.select("pair", drift["ts"].alias("bar_start"))
            )
    return drift
