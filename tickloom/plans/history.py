"""A unified view of the archive: the warehouse's own files overlaid on an external object store.

`external_objects` is that store as listed by `read_archive_objects`, or None. It is never written to. A warehouse
object completely shadows an external object with the same key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, parse_price
from tickloom.operators import archive
from tickloom.operators.accuracy import compute_accuracy_by_lead_time
from tickloom.operators.common import union_all
from tickloom.operators.merge import replace_groups
from tickloom.schemas import RATE_KEY
from tickloom.session import materialise
from tickloom.sources.archives import LAYOUTS
from tickloom.sources.warehouse import Warehouse


def list_objects(
    warehouse: Warehouse,
    external_objects: DataFrame | None = None,
    day: date | None = None,
    pair: str | None = None,
) -> DataFrame:
    """List the key, modification time and size of every forecast and quote object, without opening any of them.

    `day` and `pair` filter the inventory read. If `external_objects` is given, that current listing is used instead of
    the entries previously imported into the inventory.
    """
    entries = warehouse.inventory().read(day, pair)
    columns = ("object_key", "modified_ts", "size_bytes")
    if external_objects is None:
        return entries
    return replace_groups(
        external_objects.select(*columns), entries.filter("is_new"), ["object_key"]
    )


def read_object(warehouse: Warehouse, object_key: str) -> DataFrame:
    """Read the warehouse's latest version of an object, with its layout's columns. Scans only its date partition."""
    day = date(*map(int, object_key.split("/")[:3]))
    matches_key = F.col("object_key") == object_key
    entry = (
        warehouse.inventory().read(day).filter(matches_key & F.col("is_new")).first()
    )
    if entry is None:
        raise KeyError(object_key)
    source_archive = (
        warehouse.forecast_archive(entry.layout)
        if entry.layout in LAYOUTS
        else warehouse.quote_archive()
    )
    return source_archive.read(day).filter(matches_key).select(*entry.header.split(","))


def forecast_lines(
    warehouse: Warehouse, external_objects: DataFrame | None = None
) -> DataFrame:
    """Read the lines of all forecast objects, replacing non-finite numbers with null."""
    warehouse_objects = _read_warehouse_objects(warehouse)
    all_lines = union_all(
        warehouse.forecast_archive(layout).read() for layout in LAYOUTS
    )
    valid_lines = all_lines.filter("pair != '' AND model != ''")
    warehouse_lines = valid_lines.join(
        warehouse_objects, ["layout", "object_key"], "left_semi"
    ).drop("layout")
    warehouse_lines = warehouse_lines.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in ("y_true", "y_pred")}
    )
    if external_objects is None:
        return warehouse_lines
    return warehouse_lines.unionByName(
        archive.parse_forecast_history(
            external_objects.join(warehouse_objects, "object_key", "left_anti")
        ).drop("line_no")
    )


def score_archive(
    warehouse: Warehouse, daily: DataFrame, external_objects: DataFrame | None = None
) -> DataFrame:
    """Score every archived run against the prices in `daily`, by model and lead time in days."""
    return compute_accuracy_by_lead_time(
        forecast_lines(warehouse, external_objects), daily
    )


def restore_rates(
    warehouse: Warehouse,
    as_of: date,
    external_objects: DataFrame | None = None,
    days: int = archive.RETENTION_DAYS,
) -> DataFrame:
    """Insert missing rates from unexpired quote files, and write a report of the expired objects.

    Quotes are deduplicated by timestamp and pair, keeping the last line of the last object. Returns each quote with
    the previous `stored_price` and an `outcome` of 'restored', 'same' or 'differs'. Stored rows are never updated.
    """
    listing = archive.with_retention_status(
        list_objects(warehouse, external_objects), as_of, days
    )
    expired = warehouse.report("expired_objects", listing.filter("status = 'expired'"))
    lines = (
        _read_quote_lines(warehouse, external_objects)
        .join(expired, "object_key", "left_anti")
        .dropna(subset="price")
    )
    last_line = F.max(F.struct("object_key", "line_no", "price")).alias("last")
    latest_quotes = lines.groupBy(F.col("ts_utc").alias("ts"), "pair").agg(last_line)
    latest_quotes = materialise(
        latest_quotes.select(*RATE_KEY, "last.object_key", "last.price")
    )

    rates = warehouse.rates()
    stored_price = F.col("stored_price")
    rates.create()
    stored = rates.read_keys(latest_quotes).select(
        *RATE_KEY, F.col("price").alias("stored_price")
    )
    outcome = (
        F.when(stored_price.isNull(), "restored")
        .when(stored_price == F.col("price"), "same")
        .otherwise("differs")
    )
    compared = latest_quotes.join(stored, list(RATE_KEY), "left").withColumn(
        "outcome", outcome
    )
    result = warehouse.report("restored_rates", compared)
    rates.upsert(result.filter(stored_price.isNull()))
    return result


def _read_warehouse_objects(warehouse: Warehouse) -> DataFrame:
    return warehouse.inventory().read().filter("is_new")


def _read_quote_lines(
    warehouse: Warehouse, external_objects: DataFrame | None
) -> DataFrame:
    """Read quote lines, rounding prices from their text representation."""
    quote_archive = warehouse.quote_archive()
    warehouse_lines = quote_archive.read().withColumns(
        {"price": parse_price(F.col("price").cast("string")), "line_no": F.lit(0)}
    )
    if external_objects is None:
        return warehouse_lines
    external_only = external_objects.join(
        _read_warehouse_objects(warehouse), "object_key", "left_anti"
    )
    return warehouse_lines.unionByName(
        archive.parse_archived_quotes(external_only, parse_price).drop("run_date")
    )
