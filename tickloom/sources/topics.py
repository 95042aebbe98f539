"""Streaming sources of `(seq, value)` messages, where a higher `seq` means a later arrival within the same source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import MESSAGES
from tickloom.sources.folders import HadoopPath

_MAX_TOPIC_PARTITIONS = 2**16

FILES_PER_BATCH = 1_000
RECORDS_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class Topic:
    """A streaming source: `kafka://<servers>/<topic>`, or a path to Parquet files, which are read in arrival order.

    `batch_size` limits each micro-batch, in records for Kafka and in files otherwise. A backlog is still consumed in
    full, over as many micro-batches as needed, with a checkpoint after each. `options` are passed to Spark's reader.
    """

    address: str
    batch_size: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession, schema: StructType = MESSAGES) -> DataFrame:
        """Open the stream from its earliest record. `schema` applies only to file sources."""
        if urlsplit(self.address).scheme == "kafka":
            return kafka_records_to_messages(
                spark.readStream.load(format="kafka", **self.kafka_options())
            )
        return read_file_stream(
            spark,
            self.address,
            schema,
            self.batch_size or FILES_PER_BATCH,
            self.options,
        )

    def kafka_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka connector, which must be on the classpath."""
        url = urlsplit(self.address)
        return {
            "kafka.bootstrap.servers": url.netloc,
            "subscribe": url.path.lstrip("/"),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.batch_size or RECORDS_PER_BATCH),
            **self.options,
        }


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = MESSAGES,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a landing directory of Parquet files, from its earliest record."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader = reader.options(**(options or {}))
    if HadoopPath(spark, path).is_folder():
        return reader.parquet(path)
    # The file source accepts a single file, or a directory that does not exist yet, only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique within the topic and preserves order within each partition.

    Kafka does not guarantee ordering across partitions, so producers should key ticks by pair.
    """
    seq = F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")
    return records_df.select(
        seq.alias("seq"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
