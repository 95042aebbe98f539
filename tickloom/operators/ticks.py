"""Validation of raw tick messages. Invalid messages get a rejection reason and never fail the job.

Everything here works on both batch and streaming DataFrames of `(seq, value)`, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import strict_json
from tickloom.functions.free_form import parse_free_form_time
from tickloom.functions.numbers import parse_price
from tickloom.functions.text import trim_space
from tickloom.functions.times import parse_timestamp
from tickloom.operators.common import with_columns_evaluated_once

# Tick fields, in the order they appear in a line.
FIELDS = ("pair", "price", "ts")


def validate_lines(lines: DataFrame, free_form: bool = False) -> DataFrame:
    """Parse `pair,price,time` lines into `(seq, value, ts, pair, price, reason)`.

    `reason` is null for a valid line, else the first of 'field_count', 'bad_ts' and 'bad_price' that applies.
    With `free_form`, timestamps that match no standard format fall back to free-form parsing.
    """
    return _validate_fields(_split_line_fields(lines), free_form)


def validate_json(messages: DataFrame, free_form: bool = False) -> DataFrame:
    """Parse JSON ticks like `validate_lines`. Malformed messages get the reason 'bad_json' or 'missing_field'."""
    value = F.col("value")
    is_plain = F.col("plain")
    parsed = F.col("parsed")
    flagged_df = messages.withColumn("plain", strict_json.is_plain(value, FIELDS))
    parsed_df = with_columns_evaluated_once(
        flagged_df, parsed=F.when(~is_plain, strict_json.parse_object(value, FIELDS))
    )

    def extract_field(name: str) -> Column:
        fast_path = strict_json.plain_member(value, FIELDS, name)
        return trim_space(
            F.when(is_plain, fast_path).otherwise(strict_json.member_text(parsed, name))
        )

    is_missing = (
        F.col("pair_text").isNull()
        | F.col("price_text").isNull()
        | F.col("ts_text").isNull()
    )
    format_error = (
        F.when(is_plain, None)
        .when(~strict_json.is_object(parsed), "bad_json")
        .when(is_missing, "missing_field")
    )
    fields_df = parsed_df.withColumns(
        {f"{name}_text": extract_field(name) for name in FIELDS}
    )
    return _validate_fields(fields_df.withColumn("malformed", format_error), free_form)


def get_valid_ticks(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation, as typed ticks."""
    return validated_df.filter(F.col("reason").isNull()).select(
        "seq", "ts", "pair", "price"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "seq", "value", "reason"
    )


def build_quarantine_rows(rejected_df: DataFrame) -> DataFrame:
    """Deduplicate rejected messages, adding a `digest` to distinguish those that share a `seq` across sources."""
    return rejected_df.withColumn("digest", F.xxhash64("value")).distinct()


def json_ticks(stream: DataFrame) -> DataFrame:
    """Parse raw JSON messages and return the valid ticks. Already parsed ticks pass through."""
    return (
        get_valid_ticks(validate_json(stream))
        if "value" in stream.columns
        else stream.select("seq", "ts", "pair", "price")
    )


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed ticks."""
    return get_valid_ticks(validate_lines(lines))


def reject_ticks(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unmodified, with their rejection reason."""
    return rejected(validate_lines(lines))


def recover_free_form_ticks(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the ticks that `parse_ticks` rejects only for a free-form timestamp, with its raw text as `ts_text`.

    Columns of `lines` named in `passthrough_cols` are included in the output.
    """
    fields_df = _split_line_fields(lines)
    flagged_df = with_columns_evaluated_once(
        fields_df,
        unread=F.col("malformed").isNull() & parse_timestamp(F.col("ts_text")).isNull(),
    )
    reparsed_df = with_columns_evaluated_once(
        flagged_df.filter("unread"),
        ts=parse_free_form_time(F.col("ts_text")),
        price=parse_price(F.col("price_text")),
    )
    return reparsed_df.dropna(subset=["ts", "price"]).select(
        "seq",
        "ts",
        F.col("pair_text").alias("pair"),
        "price",
        "ts_text",
        *passthrough_cols,
    )


def _split_line_fields(lines: DataFrame) -> DataFrame:
    """Split lines into fields. Splitting stops at the third comma, since that already makes the line invalid."""
    fields_df = lines.withColumn("fields", F.split("value", ",", len(FIELDS) + 1))
    text_cols = {
        f"{name}_text": trim_space(F.get("fields", index))
        for index, name in enumerate(FIELDS)
    }
    format_error = F.when(~F.size("fields").eqNullSafe(len(FIELDS)), "field_count")
    return fields_df.withColumns({**text_cols, "malformed": format_error})


def _validate_fields(fields_df: DataFrame, free_form: bool) -> DataFrame:
    ts = parse_timestamp(F.col("ts_text"))
    price = parse_price(F.col("price_text"))
    typed_df = with_columns_evaluated_once(
        fields_df, ts=ts, pair=F.col("pair_text"), price=price, fault=F.col("malformed")
    )
    if free_form:
        ts_with_fallback = F.coalesce(
            "standard_ts", parse_free_form_time(F.col("ts_text"))
        )
        typed_df = with_columns_evaluated_once(
            typed_df.withColumnRenamed("ts", "standard_ts"), ts=ts_with_fallback
        )
    value_error = F.when(F.col("ts").isNull(), "bad_ts").when(
        F.col("price").isNull(), "bad_price"
    )
    return typed_df.select(
        "seq",
        "value",
        "ts",
        "pair",
        "price",
        F.coalesce("fault", value_error).alias("reason"),
    )
