"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

FIRST_DAY = date(2025, 1, 1)
NAN = float("nan")
INF = float("inf")


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(number: int) -> date:
    """Return the `number`-th day of 2025."""
    return FIRST_DAY + timedelta(days=number - 1)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def numbered(values: Iterable[str | None], first: int = 1) -> list[tuple]:
    return list(enumerate(values, first))


def make_messages_df(
    spark: SparkSession, values: Iterable[str | None], first: int = 1
) -> DataFrame:
    return make_df(spark, numbered(values, first), schemas.MESSAGES)


def daily_rows(prices: Mapping[str, Iterable[float | None]]) -> list[tuple]:
    """Build (pair, date, price) rows on consecutive days starting from January 1."""
    return [
        (pair, day(number), price)
        for pair, series in prices.items()
        for number, price in enumerate(series, 1)
    ]


def make_daily_series_df(
    spark: SparkSession, **prices: Iterable[float | None]
) -> DataFrame:
    return make_df(spark, daily_rows(prices), schemas.DAILY_SERIES)


def random_walk(length: int, seed: int, initial_price: float = 1300.0) -> np.ndarray:
    return initial_price * np.exp(
        np.cumsum(np.random.default_rng(seed).normal(0, 0.005, length))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate `expression` on a column named `value` and return the results in input order."""
    df = make_df(spark, numbered(values), f"seq long, value {data_type}").select(
        "seq", expression.alias("result")
    )
    return [result for _, result in collect_sorted(df)]


def write_topic_file(
    topic_dir: Path, rows: Iterable[Sequence], schema: StructType = schemas.MESSAGES
) -> None:
    """Add a Parquet file to a topic directory. Files are streamed in the order they were written."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    temp_path = topic_dir / f".{file_index}.parquet"
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(topic_dir / f"{file_index}.parquet")


def list_data_files(directory: str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a stream that failed after writing its last micro-batch but before committing it to the checkpoint."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def rewritten_files(*tables: str) -> Iterator[dict[Path, int]]:
    """Yield a dict that, on exit, maps each data file replaced inside the block to its row count."""
    row_counts = {
        path: pq.read_metadata(path).num_rows
        for table in tables
        for path in list_data_files(table)
    }
    replaced: dict[Path, int] = {}
    yield replaced
    replaced.update(
        {path: num_rows for path, num_rows in row_counts.items() if not path.exists()}
    )


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Inject a failure into `method` of `owner` and assert that the block raises it."""
    with patch.object(
        owner, method, side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
