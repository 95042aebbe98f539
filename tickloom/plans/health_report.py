"""The seven-section health check of the forecast table and its archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import STANDARD_BUCKETS
from tickloom.operators import health
from tickloom.operators.archive import list_archive
from tickloom.operators.common import Pairs, filter_pairs
from tickloom.operators.dashboard import list_latest_run
from tickloom.session import concurrently
from tickloom.sources.warehouse import Warehouse


class HealthReport(NamedTuple):
    """The stored report sections by name, and a summary with one row per pair."""

    sections: Mapping[str, DataFrame]
    summary: DataFrame


def check_health(
    warehouse: Warehouse,
    forecasts: DataFrame,
    objects: DataFrame,
    as_of: date,
    pairs: Pairs = None,
) -> HealthReport:
    """Write each section as a warehouse report, and summarise the stored sections."""
    forecasts = filter_pairs(forecasts, pairs)
    sections = {
        "table_counts": health.table_counts(forecasts),
        "model_spans": health.model_spans(forecasts),
        "recent_runs": health.recent_runs(forecasts),
        "duplicate_keys": health.duplicate_keys(forecasts),
        "coverage": health.forecast_coverage(forecasts, as_of),
        "latest_runs": list_latest_run(forecasts, as_of),
        "archive_files": list_archive(objects, as_of, pairs),
    }
    write_tasks = [
        partial(warehouse.report, f"health/{name}", df) for name, df in sections.items()
    ]
    stored_sections = dict(zip(sections, concurrently(warehouse.spark, write_tasks)))
    return HealthReport(stored_sections, _summarise(stored_sections))


def _summarise(sections: Mapping[str, DataFrame]) -> DataFrame:
    def aggregate_by_pair(section: str, **aggs: Column) -> DataFrame:
        return (
            sections[section]
            .groupBy("pair")
            .agg(*[agg.alias(name) for name, agg in aggs.items()])
        )

    row_counts = {
        f"{name}_rows": F.max(F.when(F.col("bucket") == name, F.col("n_rows")))
        for name in STANDARD_BUCKETS
    }
    is_fully_covered = (
        F.least(*[f"has_{model}" for model in health.COVERED_MODELS]) == 1
    )
    summary = aggregate_by_pair("table_counts", **row_counts)
    for section_summary in (
        aggregate_by_pair(
            "model_spans",
            n_models=F.count_distinct("model"),
            last_run_ts=F.max("last_run_ts"),
        ),
        aggregate_by_pair("duplicate_keys", duplicate_keys=F.count("*")),
        aggregate_by_pair("coverage", covered_days=F.count_if(is_fully_covered)),
        aggregate_by_pair("latest_runs", latest_rows=F.count("*")),
        aggregate_by_pair("archive_files", files_today=F.count("*")),
    ):
        summary = summary.join(section_summary, "pair", "left")
    return summary.fillna(0)
