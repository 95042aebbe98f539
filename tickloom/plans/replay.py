"""Replay quarantined lines into the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.deliveries import value_after_upsert, deduplicate_by_version
from tickloom.operators.ticks import recover_free_form_ticks
from tickloom.schemas import QUARANTINE_KEY
from tickloom.session import materialise
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import SharedTable


def replay_quarantine(rates: SharedTable, quarantine: KeyedTable) -> DataFrame:
    """Upsert the lines quarantined only for a free-form timestamp, and report the outcome of every quarantined line.

    Each line keeps its original ingestion version, so it never overwrites a later correction by any writer. Its
    `outcome` is 'applied' if it is the latest version of its key, 'superseded' if not, and 'rejected' if it still
    cannot be parsed. Applied and superseded lines include the tick and the table's price for its key before
    (`old_price`) and after (`stored_price`) the replay. No lines are removed from quarantine, and replay is idempotent.
    """
    line_key = F.struct(*QUARANTINE_KEY)
    outcome = (
        F.when(F.col("ts").isNull(), "rejected")
        .when(F.col("winner") == line_key, "applied")
        .otherwise("superseded")
    )
    with rates.turn() as lock:
        quarantine.create()
        quarantined = quarantine.read()
        recovered = recover_free_form_ticks(
            quarantined, "digest", "source", "stamp"
        ).drop("ts_text")
        recovered = materialise(recovered.fillna({"stamp": lock.stamp}))
        upsert_results = rates.write_and_report(
            lock, deduplicate_by_version(recovered, rates.key)
        ).select(
            *rates.key,
            F.when(F.col("outcome") != "stale", line_key).alias("winner"),
            F.col("old.price").alias("old_price"),
            value_after_upsert("price").alias("stored_price"),
        )
        lines = quarantined.join(
            recovered.join(upsert_results, list(rates.key)),
            list(QUARANTINE_KEY),
            "left",
        )
        report_cols = (
            "seq",
            "reason",
            outcome.alias("outcome"),
            "ts",
            "pair",
            "price",
            "old_price",
            "stored_price",
        )
        return materialise(lines.select(*report_cols))
