"""Tests for streaming restarts, replays, late ticks and corrections. The malformed messages are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import (
    NAN,
    day,
    delete_last_commit,
    make_df,
    write_topic_file,
    numbered,
    collect_sorted,
    utc,
)
from tickloom.operators.bars import finalise_aggregates, finalise_bars
from tickloom.schemas import FORECAST_BATCHES, RATES
from tickloom.sources.topics import Topic, read_file_stream, kafka_records_to_messages
from tickloom.streaming import bars, chain, clean
from tickloom.streaming.forecasts import start_forecasts_stream


@pytest.fixture
def topic(tmp_path) -> Path:
    return tmp_path / "topic"


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def tick(time_str: str, price: float) -> str:
    return json.dumps({"pair": "A", "price": price, "ts": f"2025-01-02T{time_str}Z"})


def at(time_str: str):
    return utc(f"2025-01-02T{time_str}")


def test_kafka_source_accepts_batch_size_and_extra_options():
    options = Topic(
        "kafka://a:1,b:2/ticks", 500, {"kafka.security.protocol": "SSL"}
    ).kafka_options()
    assert options == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.security.protocol": "SSL",
    }


def test_clean_topic_updates_rates_closes_and_bars_across_restarts(
    spark, warehouse, topic
):
    warehouse = replace(warehouse, tick_period="hour", tick_shards=2)
    path = warehouse.path("json_ticks")
    checkpoints = [warehouse.checkpoint(name) for name in ("clean", "bars")]
    warehouse.rates().upsert(
        make_df(
            spark,
            [(at("01:00"), "A", Decimal(4)), (at("05:03"), "A", Decimal(9))],
            RATES,
        )
    )
    for messages in (
        [(5, tick("05:01", 100)), (6, "{")],
        [(7, tick("05:01", 2)), (1, tick("05:01", 50))],
    ):
        write_topic_file(topic, messages)
        clean.start_clean_ticks_stream(
            read_file_stream(spark, str(topic)), path, checkpoints[0]
        ).awaitTermination()
        chain.start_rates_and_bars_stream(
            clean.read_clean_ticks_stream(spark, Topic(path)), warehouse, checkpoints[1]
        ).awaitTermination()
        for checkpoint_path in checkpoints:
            delete_last_commit(checkpoint_path)

    assert collect_sorted(warehouse.published_bars().read().drop("pair")) == [
        ("1d", utc("2025-01-01T15:00"), 4, 9, 2, 9, 5.0, 3),
        ("1m", at("05:01"), 2, 2, 2, 2, 2.0, 1),
        ("5m", at("05:00"), 2, 9, 2, 9, 5.5, 2),
    ]
    for table in (warehouse.daily_closes(), warehouse.daily_series()):
        assert collect_sorted(table.read(), "price") == [(9,)]


def test_each_message_is_written_exactly_once_to_clean_or_rejected(
    spark, tmp_path, topic, checkpoint
):
    path = str(tmp_path / "out")
    write_topic_file(topic, numbered([tick("15:00", 1.5), "{"]))
    clean.start_clean_ticks_stream(
        read_file_stream(spark, str(topic)), path, checkpoint
    ).awaitTermination()
    delete_last_commit(checkpoint)
    write_topic_file(topic, numbered([tick("15:00", 1.5), "{}"], first=3))
    clean.start_clean_ticks_stream(
        read_file_stream(spark, str(topic)), path, checkpoint
    ).awaitTermination()

    assert collect_sorted(clean.read_output(spark, path, "clean")) == [
        (seq, at("15:00"), day(3), "A", 1.5) for seq in (1, 3)
    ]
    assert collect_sorted(clean.read_output(spark, path, "rejected")) == [
        (2, "{", "bad_json"),
        (4, "{}", "missing_field"),
    ]


def test_live_bars_count_late_ticks_and_resends_but_not_replays(
    spark, warehouse, topic, checkpoint
):
    table = warehouse.live_bars("1m")
    write_topic_file(topic, numbered([tick("00:00:30", 5), tick("09:00", 1)]))
    bars.start_live_bars_stream(
        read_file_stream(spark, str(topic)), table, checkpoint
    ).awaitTermination()
    delete_last_commit(checkpoint)
    write_topic_file(
        topic, numbered([tick("00:00:10", 9), tick("00:00:30", 7)], first=3)
    )
    bars.start_live_bars_stream(
        read_file_stream(spark, str(topic)), table, checkpoint
    ).awaitTermination()

    assert collect_sorted(finalise_bars(table.read())) == [
        ("A", at("00:00"), 9, 9, 5, 7, 7.0, 3),
        ("A", at("09:00"), 1, 1, 1, 1, 1.0, 1),
    ]


def test_closed_bars_are_emitted_once_and_evicted_from_state(
    spark, tmp_path, topic, checkpoint
):
    path = str(tmp_path / "bars")

    def process_messages(*messages: tuple[int, str]):
        write_topic_file(topic, messages)
        query = bars.start_closed_bars_stream(
            read_file_stream(spark, str(topic)), path, checkpoint
        )
        query.awaitTermination()
        num_state_rows = query.lastProgress.stateOperators[0].numRowsTotal
        return (
            collect_sorted(
                bars.read_closed_bars(spark, path),
                "bar_start",
                "close_price",
                "n_ticks",
            ),
            num_state_rows,
        )

    assert process_messages((1, tick("00:01", 1)), (2, tick("00:14:59.999999", 2))) == (
        [],
        2,
    )
    assert process_messages((3, tick("00:02", 3)), (4, tick("00:15", 4))) == (
        [(at("00:00"), 3, 2)],
        2,
    )
    delete_last_commit(checkpoint)
    assert process_messages((5, tick("00:03", 5)), (6, tick("00:25", 6))) == (
        [(at("00:00"), 3, 2), (at("00:10"), 2, 1)],
        2,
    )


def test_emits_closed_bar_for_first_tick_before_unix_epoch(
    spark, tmp_path, topic, checkpoint
):
    write_topic_file(
        topic,
        numbered(
            [
                json.dumps({"pair": "A", "price": 1, "ts": "1969-12-31T10:01Z"}),
                tick("00:00", 2),
            ]
        ),
    )
    bars.start_closed_bars_stream(
        read_file_stream(spark, str(topic)), str(tmp_path / "bars"), checkpoint
    ).awaitTermination()
    assert collect_sorted(
        bars.read_closed_bars(spark, str(tmp_path / "bars")), "bar_start"
    ) == [(utc("1969-12-31T10:00"),)]


def test_aggregates_apply_corrections_and_ignore_resends(
    spark, warehouse, topic, checkpoint
):
    warehouse = replace(warehouse, tick_shards=4)
    tables = {width: warehouse.aggregates(width) for width in ("1d", "1m")}
    write_topic_file(
        topic,
        numbered(
            [
                tick("14:58", 8),
                tick("14:59", 100),
                tick("14:59:30", 3),
                tick("15:00", 7),
            ]
        ),
    )
    write_topic_file(topic, numbered([tick("14:59", 1), tick("14:59:30", 3)], first=5))
    messages_df = read_file_stream(spark, str(topic), files_per_batch=1)
    bars.start_aggregates_stream(
        messages_df, warehouse.rates(), tables, checkpoint
    ).awaitTermination()

    def read_aggregates(width: str):
        return collect_sorted(
            finalise_aggregates(tables[width].read(), width).drop("width", "pair")
        )

    assert read_aggregates("1m") == [
        (at("14:58"), 8, 8.0, 1),
        (at("14:59"), 3, 2.0, 2),
        (at("15:00"), 7, 7.0, 1),
    ]
    assert read_aggregates("1d") == [
        (utc("2025-01-01T15:00"), 3, 4.0, 3),
        (at("15:00"), 7, 7.0, 1),
    ]


def test_late_forecast_batch_does_not_overwrite_newer_forecast(
    spark, warehouse, topic, checkpoint
):
    write_topic_file(
        topic, [(2, "A", "GRUh5", 5, day(1), 1.0, [2.0, NAN])], FORECAST_BATCHES
    )
    write_topic_file(
        topic, [(1, "A", "gruh5", 5, day(1), 1.0, [8.0, 9.0])], FORECAST_BATCHES
    )
    batches_df = read_file_stream(
        spark, str(topic), FORECAST_BATCHES, files_per_batch=1
    )
    start_forecasts_stream(
        batches_df, warehouse.forecasts(), checkpoint, at("00:07")
    ).awaitTermination()
    assert collect_sorted(
        warehouse.forecasts().read(), "bucket", "kst_date", "model", "y_pred", "run_ts"
    ) == [
        ("h5", day(2), "gruh5", 2.0, at("00:07")),
        ("h5", day(3), "gruh5", 9.0, at("00:07")),
    ]


def test_kafka_records_are_decoded_with_unique_sequence_numbers(spark):
    records = [(0, 7, "환율".encode()), (1, 7, b"\xff"), (0, 8, None)]
    messages_df = kafka_records_to_messages(
        make_df(spark, records, "partition int, offset long, value binary")
    )
    assert list(dict(collect_sorted(messages_df)).values()) == [
        "환율",
        "\N{REPLACEMENT CHARACTER}",
        None,
    ]
