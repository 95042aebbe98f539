"""Queries with multiple writers on one rate table: two tick consumers, the quote collector and quarantine replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.drift import DRIFT_KEY
from tickloom.operators.rates import daily_latest
from tickloom.plans import replay
from tickloom.plans.audit import audit_bars
from tickloom.plans.collection import collect_daily_quotes
from tickloom.queries.snapshot import create_warehouse, read_table_stream
from tickloom.sources.inputs import read_table
from tickloom.sources.topics import read_file_stream
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import ingest_ticks


def share_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers and the collector in sequence, updating closes and bars, and return the published bars."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    warehouse.daily_closes().upsert(daily_latest(warehouse.rates().read()))
    warehouse.rates().start_following()
    _run_writers_in_sequence(warehouse, data_dir)
    return warehouse.published_bars().read()


def changes_by_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the writers in sequence and count the rates that each one inserted, updated or resent unchanged."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    _run_writers_in_sequence(warehouse, data_dir)
    counts = [
        F.sum(name).alias(name) for name in ("n_inserted", "n_updated", "n_resent")
    ]
    return (
        warehouse.rates()
        .deliveries()
        .groupBy("writer")
        .agg(*counts)
        .filter("n_inserted + n_updated + n_resent > 0")
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tick lines, replay the quarantined ones, and return the outcome of each replayed line."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    _consume_messages(
        warehouse, "tick_lines", read_table_stream(spark, data_dir, "tick_lines")
    )
    return replay.replay_quarantine(
        warehouse.rates(), warehouse.quarantine("tick_lines")
    )


def repair_published_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored history, ingest tick lines without updating bars, and return the bars an audit repairs."""
    warehouse = create_warehouse(spark, data_dir, "rates")
    audit_bars(warehouse, repair=True)
    _consume_messages(
        warehouse, "tick_lines", read_table_stream(spark, data_dir, "tick_lines")
    )
    repaired_bars = audit_bars(warehouse, repair=True).drop("ts")
    return repaired_bars.join(warehouse.published_bars().read(), DRIFT_KEY, "left")


def _run_writers_in_sequence(warehouse: Warehouse, data_dir: str) -> None:
    """Ingest the first half of the tick lines, then the JSON topic, the quotes, and the remaining tick lines."""
    spark = warehouse.spark
    topic = warehouse.path("topics/tick_lines")
    lines = read_table(spark, data_dir, "tick_lines")
    midpoint = (
        sum(bound or 0 for bound in lines.agg(F.min("seq"), F.max("seq")).first()) // 2
    )

    def append_and_consume(batch: DataFrame) -> None:
        batch.write.parquet(topic, mode="append")
        _consume_messages(warehouse, "tick_lines", read_file_stream(spark, topic))

    append_and_consume(lines.filter(F.col("seq") <= midpoint))
    _consume_messages(
        warehouse,
        "tick_json",
        read_table_stream(spark, data_dir, "tick_json"),
        json=True,
    )
    collect_daily_quotes(
        warehouse,
        *[
            read_table(spark, data_dir, name)
            for name in ("collector_runs", "quote_files")
        ],
    )
    append_and_consume(lines.filter(F.col("seq") > midpoint))


def _consume_messages(
    warehouse: Warehouse, name: str, messages: DataFrame, json: bool = False
) -> None:
    quarantine = warehouse.quarantine(name)
    checkpoint = warehouse.checkpoint(name)
    ingest_ticks(
        messages, warehouse.rates(), quarantine, checkpoint, json=json
    ).awaitTermination()
