"""Batch inputs: Parquet tables, landed provider downloads and an existing file archive."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.archive_keys import day_folder
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.sources.folders import HadoopPath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` in `data_dir` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_quote_files(spark: SparkSession, root: str) -> DataFrame:
    """Read downloads stored as `run_id=<n>/provider=<name>/symbol=<symbol>/<file_id>.csv`, one row per file.

    Special characters in a symbol are percent-encoded, as in `symbol=KRW%3DX`.
    """
    schema = f"{_BINARY_FILE_SCHEMA}, run_id long, provider string, symbol string"
    files = spark.read.load(root, "binaryFile", schema, pathGlobFilter="*.csv")
    file_id = F.regexp_extract("path", r"/(\d+)\.csv\z", 1).cast("long")
    return files.select(
        file_id.alias("file_id"),
        "run_id",
        "provider",
        "symbol",
        _decode_utf8("content").alias("body"),
    )


def read_archive_objects(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read every file under a bucket or directory as one row, keyed by its relative path.

    If `day` is given, only that day's prefix is listed, including the empty files that Spark otherwise skips.
    `body` is read only for CSV files, and only when a query uses it, so large backups are never opened.
    """
    files = (
        _read_day_files(spark, root, day)
        if day
        else spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    )
    object_key = F.substr(
        "path", F.lit(len(HadoopPath(spark, root).qualified().rstrip("/")) + 2)
    )
    metadata_columns = [
        object_key.alias("object_key"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("length").alias("size_bytes"),
    ]
    is_csv = F.col("path").endswith(".csv")
    csv_files = files.filter(is_csv).select(
        *metadata_columns, _decode_utf8("content").alias("body")
    )
    return csv_files.unionByName(
        files.filter(~is_csv).select(*metadata_columns), allowMissingColumns=True
    )


def _read_day_files(spark: SparkSession, root: str, day: date) -> DataFrame:
    day_dir = HadoopPath(spark, root) / day_folder(day).rstrip("/")
    if not day_dir.exists():
        return spark.createDataFrame([], _BINARY_FILE_SCHEMA)
    empty_files = [
        (
            f"{day_dir.qualified()}/{name}",
            datetime.fromtimestamp(modified_ms / 1000, timezone.utc),
            0,
            b"",
        )
        for name, modified_ms in day_dir.empty_files().items()
    ]
    non_empty_files = spark.read.load(
        day_dir.path, "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")
    return (
        non_empty_files.union(spark.createDataFrame(empty_files, _BINARY_FILE_SCHEMA))
        if empty_files
        else non_empty_files
    )


def _decode_utf8(column_name: str) -> Column:
    return F.try_validate_utf8(F.col(column_name).cast("string"))
