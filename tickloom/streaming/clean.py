"""Validate the raw JSON topic and split it into a clean output and a quarantine output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.times import local_date
from tickloom.operators.ticks import validate_json
from tickloom.schemas import DATE, TIMESTAMP, LONG, PRICE, STRING, nullable_fields
from tickloom.sources.topics import Topic
from tickloom.streaming.running import start

_CLEAN_FIELDS = nullable_fields(ts=TIMESTAMP, kst_date=DATE, pair=STRING, price=PRICE)
_REJECTED_FIELDS = nullable_fields(value=STRING, reason=STRING)
_OUTPUT_FIELDS = {"clean": _CLEAN_FIELDS, "rejected": _REJECTED_FIELDS}


def start_clean_ticks_stream(
    messages: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid ticks to `<path>/output=clean` and invalid messages to `<path>/output=rejected`.

    The two outputs share one exactly-once file sink, so each message is parsed once and written to exactly one of them.
    """
    validated_df = validate_json(messages).withColumns(
        {
            "kst_date": local_date("ts"),
            "output": F.when(F.col("reason").isNull(), "clean").otherwise("rejected"),
        }
    )
    output_columns = [
        F.when(F.col("output") == output, F.col(field.name)).alias(field.name)
        for output, fields in _OUTPUT_FIELDS.items()
        for field in fields
    ]
    writer = validated_df.select(
        "seq", *output_columns, "output"
    ).writeStream.partitionBy("output")
    return start(writer.format("parquet").option("path", path), checkpoint, every)


def read_output(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read the committed rows of the 'clean' or 'rejected' output partition."""
    return (
        spark.read.schema(_get_output_schema(output))
        .parquet(path)
        .filter(F.col("output") == output)
        .drop("output")
    )


def read_clean_ticks_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the clean ticks that `start_clean_ticks_stream` commits at the topic's address as a streaming DataFrame."""
    return (
        topic.open(spark, _get_output_schema("clean"))
        .filter(F.col("output") == "clean")
        .drop("output")
    )


def _get_output_schema(output: str) -> StructType:
    return StructType(
        nullable_fields(seq=LONG)
        + _OUTPUT_FIELDS[output]
        + nullable_fields(output=STRING)
    )
