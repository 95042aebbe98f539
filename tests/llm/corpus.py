"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.batches import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases: blank text, unusual whitespace, non-ASCII and control characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    " leading\tand\x0btrailing\x0cspace\r\n",
    "no break space\x1cand\x85others stay inside words",
    "İstanbul ΟΔΟΣ Straße Kelvin é 한국어 🙂🙂 ÉCOLE",
    "nul\x00 nul nul\x00\x00 bytes",
    "x" * 70_000,
    "line\nline\nline\r\n \n \nother line\nline",
    "# * $ % & | < > symbols### ###",
]


def table(
    spark: SparkSession, schema: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows_with_defaults, partitions)


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, an id with two different texts, and null ids."""
    rng = random.Random(first_id)
    duplicate_text = generate_prose(rng, 60)
    other_text = generate_prose(rng, 70)
    extra_rows = [
        (first_id - 1, duplicate_text),
        (first_id - 1, duplicate_text),
        (first_id - 1, other_text),
        (None, duplicate_text),
        (None, generate_prose(rng, 55)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra_rows, (None, None)]


def generate_prose(
    rng: random.Random, length: int, alphabet: str = "etaoinshrd"
) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = []
    for _ in range(length):
        word = "".join(
            alphabet[int(digit)] * (1 + int(digit) % 2)
            for digit in str(int(50_000 ** rng.random()))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ",", "."], [17, 1, 2])[0]
        )
    return " ".join(words)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@cache
def long_text() -> str:
    """Return a multi-line synthetic text of 120,000 words."""
    rng = random.Random(120_000)
    return "\n".join(generate_prose(rng, 100) for _ in range(1200))
