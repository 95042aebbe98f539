"""The daily maintenance job, and compaction of the small files left by streaming writes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.archive import RETENTION_DAYS, with_retention_status
from tickloom.operators.common import filter_dates, filter_pairs, union_all
from tickloom.operators.health import row_span
from tickloom.operators.rates import daily_latest, get_recent_closes
from tickloom.session import concurrently
from tickloom.sources.warehouse import Warehouse, filter_since_day

CLOSE_VIEW = "daily_closes"


def export_recent_daily(
    warehouse: Warehouse,
    rates: DataFrame,
    as_of: date,
    days: int = RETENTION_DAYS,
    pair: str | None = None,
) -> DataFrame:
    """Export the closes from `days` days before `as_of` onwards as CSV, then read the export back and return it."""
    export = warehouse.close_export()
    export.write(get_recent_closes(filter_pairs(rates, pair), as_of, days), as_of)
    return export.read(as_of, pair)


def compact_since(warehouse: Warehouse, start_date: date) -> None:
    """Compact the small files of the rates and their published bars from a Seoul date on, and merge rate redeliveries.

    The tables are read only after the lock is acquired, so consumers can keep running.
    """
    rates = warehouse.rates()
    with rates.turn():
        rates.compact_in_turn(filter_since_day(rates, start_date))
        for table in (warehouse.bar_minutes(), warehouse.published_bars()):
            table.create()
            table.compact(filter_since_day(table, start_date))


def daily_maintenance(
    warehouse: Warehouse,
    rates: DataFrame,
    objects: DataFrame,
    as_of: date,
    days: int = RETENTION_DAYS,
    pair: str | None = None,
) -> DataFrame:
    """Publish the daily closes, export the recent ones, and list the archive's retained and expired objects.

    The rates are scanned once. `pair` filters only the export. Expired objects are only listed; deletion is left to
    the object store's lifecycle rule. Returns a row count for each of the four outputs, based on the published data.
    """
    spark = warehouse.spark
    listing = with_retention_status(objects, as_of, days).drop("body")

    def publish_closes() -> DataFrame:
        closes = warehouse.daily_closes()
        export = warehouse.close_export()
        closes.ticks.upsert(daily_latest(rates))
        closes.read().createOrReplaceTempView(CLOSE_VIEW)
        export.write(
            filter_dates(filter_pairs(spark.table(CLOSE_VIEW), pair), as_of, days),
            as_of,
        )
        return export.read(as_of, pair)

    def report_objects(status: str) -> DataFrame:
        return warehouse.report(
            f"{status}_objects", listing.filter(F.col("status") == status)
        )

    exported, retained, expired = concurrently(
        spark,
        [
            publish_closes,
            partial(report_objects, "kept"),
            partial(report_objects, "expired"),
        ],
    )
    summaries = {
        "daily_closes": spark.table(CLOSE_VIEW).agg(*row_span("kst_date")),
        "exported_closes": exported.agg(*row_span("kst_date")),
        "kept_objects": retained.agg(*row_span("run_date")),
        "expired_objects": expired.agg(*row_span("run_date")),
    }
    return union_all(
        summary.select(F.lit(item).alias("item"), "*")
        for item, summary in summaries.items()
    )
