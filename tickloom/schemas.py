"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(12, 6)
PRICE_SUM = DecimalType(32, 6)


def required(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def nullable_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


def with_seq_field(schema: StructType) -> StructType:
    """Add `seq`, the sequence number of the message that last wrote a row, so older messages cannot overwrite it."""
    return StructType(schema.fields + nullable_fields(seq=LONG))


def with_version_fields(schema: StructType) -> StructType:
    """Add the `VERSION_COLUMNS`: the sequence number, the source it is scoped to, and the stamp of its batch."""
    return StructType(with_seq_field(schema).fields + _SOURCE_FIELDS)


_SOURCE_FIELDS = nullable_fields(source=STRING, stamp=LONG)
VERSION_COLUMNS = ("seq", "source", "stamp")

MESSAGES = StructType(required(seq=LONG) + nullable_fields(value=STRING))
REJECTED_MESSAGES = StructType(
    MESSAGES.fields + required(reason=STRING, digest=LONG) + _SOURCE_FIELDS
)
QUARANTINE_KEY = ("seq", "digest")

COMMIT_LOG = StructType(
    nullable_fields(
        turn=LONG,
        writer=STRING,
        n_inserted=LONG,
        n_updated=LONG,
        n_resent=LONG,
        n_repeated=LONG,
        n_stale=LONG,
    )
    + nullable_fields(rewritten_folders=LONG)
)

RATES = StructType(required(ts=TIMESTAMP, pair=STRING, price=PRICE))
RATE_KEY = ("ts", "pair")

DAILY_CLOSES = StructType(
    required(kst_date=DATE, pair=STRING, price=PRICE, ts=TIMESTAMP)
)
DAILY_SERIES = StructType(
    required(pair=STRING, kst_date=DATE) + nullable_fields(price=DOUBLE)
)
DAY_KEY = ("pair", "kst_date")

MARKET_FEATURES = StructType(
    required(ts=TIMESTAMP)
    + nullable_fields(
        dollar_index=DecimalType(10, 4),
        nasdaq=DecimalType(12, 2),
        us10y=DecimalType(10, 4),
        gold=DecimalType(12, 2),
    )
)
POINT_PREDICTIONS = StructType(
    required(ts=TIMESTAMP, pred_price=PRICE) + nullable_fields(model=STRING)
)

COLLECTOR_RUNS = StructType(
    required(run_id=LONG, run_ts=TIMESTAMP) + nullable_fields(pair_list=STRING)
)
QUOTE_FILES = StructType(
    required(file_id=LONG, run_id=LONG, provider=STRING, symbol=STRING)
    + nullable_fields(body=STRING)
)

FORECAST_REQUESTS = StructType(
    required(request_id=LONG)
    + nullable_fields(pair=STRING, model=STRING, h=INT, ctx=INT, epochs=INT, lr=DOUBLE)
)
FORECAST_BATCHES = StructType(
    required(batch_id=LONG, pair=STRING, model=STRING, h=INT, last_date=DATE)
    + nullable_fields(last_true=DOUBLE, y_pred=ArrayType(DOUBLE), run_ts=TIMESTAMP)
)
FORECASTS = StructType(
    required(bucket=STRING, kst_date=DATE, pair=STRING, model=STRING)
    + nullable_fields(
        y_true=DOUBLE, y_pred=DOUBLE, yhat_lo=DOUBLE, yhat_hi=DOUBLE, run_ts=TIMESTAMP
    )
)
FORECAST_KEY = ("bucket", "kst_date", "pair", "model")

ARCHIVE_OBJECTS = StructType(
    required(object_key=STRING, modified_ts=TIMESTAMP, size_bytes=LONG)
    + nullable_fields(body=STRING)
)
INVENTORY = StructType(
    required(
        object_key=STRING,
        is_new=BooleanType(),
        modified_ts=TIMESTAMP,
        n_rows=LONG,
        size_bytes=LONG,
    )
    + nullable_fields(
        folder_date=DATE, layout=STRING, header=STRING, is_gone=BooleanType()
    )
)

INTERVALS = StructType(required(pair=STRING, bar_start=TIMESTAMP))
BARS = StructType(
    required(
        pair=STRING,
        bar_start=TIMESTAMP,
        open_price=PRICE,
        high_price=PRICE,
        low_price=PRICE,
        close_price=PRICE,
    )
    + required(avg_price=DOUBLE, n_ticks=LONG)
)
_TICK = StructType(nullable_fields(ts=TIMESTAMP, seq=LONG, price=PRICE))
LIVE_BARS = StructType(
    required(
        pair=STRING,
        bar_start=TIMESTAMP,
        first_tick=_TICK,
        last_tick=_TICK,
        high_price=PRICE,
        low_price=PRICE,
    )
    + required(price_sum=PRICE_SUM, n_ticks=LONG)
)
COUNTED_TICKS = StructType(
    required(bar_start=TIMESTAMP, pair=STRING, ts=TIMESTAMP, seq=LONG, price=PRICE)
)
AGGREGATES = StructType(
    required(
        pair=STRING,
        bar_start=TIMESTAMP,
        close_price=PRICE,
        price_sum=PRICE_SUM,
        n_ticks=LONG,
    )
)
PARTIAL_BARS = StructType(
    AGGREGATES.fields + required(open_price=PRICE, high_price=PRICE, low_price=PRICE)
)
PUBLISHED_BARS = StructType(required(width=STRING) + BARS.fields)
BAR_KEY = ("pair", "bar_start")

INPUT_SCHEMAS = {
    "tick_lines": MESSAGES,
    "tick_json": MESSAGES,
    "rates": RATES,
    "market_features": MARKET_FEATURES,
    "point_predictions": POINT_PREDICTIONS,
    "collector_runs": COLLECTOR_RUNS,
    "quote_files": QUOTE_FILES,
    "daily_series": DAILY_SERIES,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_batches": FORECAST_BATCHES,
    "forecasts": FORECASTS,
    "archive_objects": ARCHIVE_OBJECTS,
}
