"""Helpers for starting streaming queries. A micro-batch keeps its batch ID when it is replayed after a restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.folders import HadoopPath
from tickloom.sources.shared_table import MicroBatch


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start the query with trigger interval `every` (e.g. '1 minute'); if unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its metadata to `handler`, which must be idempotent.

    Batch IDs and sequence numbers reset with a new checkpoint or topic, so each checkpoint is treated as a separate
    source, identified by a random ID persisted in the checkpoint. The writer name is the checkpoint directory's name.
    """
    checkpoint_dir = HadoopPath(stream.sparkSession, checkpoint)
    source_id_dir = checkpoint_dir / "source"
    if not source_id_dir.children():
        (source_id_dir / uuid.uuid4().hex).touch()
    writer_name = checkpoint_dir.path.rpartition("/")[2]
    source_id = min(source_id_dir.children())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, MicroBatch(writer_name, source_id, str(batch_id)))

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, every)
