"""Tests for multi-writer rate tables: conflict resolution, derived tables and crash recovery. All ticks are synthetic."""

from __future__ import annotations

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import (
    day,
    make_df,
    write_topic_file,
    stopping_at,
    collect_sorted,
    utc,
)
from tests.compare import run_concurrently
from tickloom.operators.bars import finalise_bars
from tickloom.plans.replay import replay_quarantine
from tickloom.schemas import COLLECTOR_RUNS, RATES, with_seq_field
from tickloom.session import concurrently
from tickloom.sources import turns
from tickloom.sources.derived import PublishedTables
from tickloom.sources.folders import HadoopPath
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.shared_table import MicroBatch, SharedTable
from tickloom.sources.topics import read_file_stream
from tickloom.streaming import bars


def at(time_str: str):
    return utc(f"2025-01-02T{time_str}")


def deliver(warehouse, source: str, name: int, *ticks: tuple[str, int, int]) -> None:
    """Upsert (time, price, seq) ticks into the rates table as one micro-batch."""
    rows = [(at(time_str), "A", Decimal(price), seq) for time_str, price, seq in ticks]
    warehouse.rates().upsert(
        make_df(warehouse.spark, rows, with_seq_field(RATES)),
        MicroBatch(source, source, str(name)),
    )


def prices(table) -> list:
    return [price for _, price in collect_sorted(table.read(), "ts", "price")]


def read_daily_bars(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.published_bars().read().filter("width = '1d'"),
        "high_price",
        "close_price",
        "n_ticks",
    )


def test_random_writes_and_replays_match_row_by_row_upserts(warehouse):
    rng, expected, batches = random.Random(0), {}, []
    for batch_id in range(8):
        source, times = rng.choice("ab"), rng.sample(
            [f"00:{minute:02}" for minute in range(30)], 18
        )
        ticks = [
            (time_str, rng.randint(1, 2), 8 * rng.randrange(99) + batch_id)
            for time_str in times
        ]
        batches.append((source, batch_id, *ticks))
        for batch in (batches[-1], rng.choice(batches)):
            deliver(warehouse, *batch)
        for time_str, price, seq in ticks:
            if (
                time_str not in expected
                or expected[time_str][1] != source
                or expected[time_str][2] < seq
            ):
                expected[time_str] = price, source, seq
        assert prices(warehouse.rates()) == [
            expected[time_str][0] for time_str in sorted(expected)
        ]


@pytest.mark.parametrize(
    ("owner", "step"), [(SharedTable, "_carry_out"), (KeyedTable, "_publish")]
)
def test_retried_batch_keeps_its_original_write_order(warehouse, owner, step):
    deliver(warehouse, "a", 0, ("00:00", 1, 1), ("00:01", 1, 2), ("00:02", 1, 3))
    interrupted_batch = "b", 0, ("00:00", 2, 1), ("00:01", 2, 2), ("00:02", 2, 3)
    with stopping_at(owner, step):
        deliver(warehouse, *interrupted_batch)
    deliver(warehouse, "a", 1, ("00:00", 3, 4), ("00:01", 1, 5))
    deliver(warehouse, *interrupted_batch)
    assert prices(warehouse.rates()) == [3, 1, 2]


def test_next_writer_publishes_rows_stored_by_interrupted_writer(spark, warehouse):
    warehouse.rates().start_following()
    with stopping_at(PublishedTables, "revise"):
        deliver(warehouse, "a", 0, ("00:00", 7, 1))
    warehouse.rates().upsert(make_df(spark, [(at("00:00"), "B", Decimal(3))], RATES))
    assert read_daily_bars(warehouse) == [(3, 3, 1), (7, 7, 1)]


@pytest.mark.parametrize("width", ["1m", "1d"])
def test_live_bars_count_ticks_exactly_once_with_new_checkpoint(
    spark, warehouse, tmp_path, width
):
    table = warehouse.live_bars(width)
    for checkpoint_id, (topic, seq, price) in enumerate(
        [("a", 5, 1), ("a", 6, 2), ("b", 1, 6)]
    ):
        write_topic_file(
            tmp_path / topic,
            [
                (
                    seq,
                    json.dumps(
                        {
                            "pair": "A",
                            "price": price,
                            "ts": f"2025-01-02T03:00:0{price}Z",
                        }
                    ),
                )
            ],
        )
        messages_df = read_file_stream(spark, str(tmp_path / topic))
        bars.start_live_bars_stream(
            messages_df, table, warehouse.checkpoint(str(checkpoint_id)), width
        ).awaitTermination()
    assert collect_sorted(
        finalise_bars(table.read()), "open_price", "close_price", "avg_price", "n_ticks"
    ) == [(1, 6, 3, 3)]


def test_concurrent_writers_are_serialised(warehouse):
    def write(writer_id: int) -> None:
        deliver(
            warehouse,
            f"source{writer_id}",
            0,
            ("00:00", writer_id, 1),
            (f"00:0{writer_id}", writer_id, 2),
        )

    for future in run_concurrently(write, [1, 2, 3, 4]).values():
        future.result()
    last_writer = collect_sorted(warehouse.rates().deliveries(), "turn", "writer")[-1][
        1
    ]
    assert prices(warehouse.rates()) == [int(last_writer[-1]), 1, 2, 3, 4]


def test_lock_waits_for_slow_writer_and_expires_for_killed_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "PATIENCE", 3.0)
    lock_manager = turns.TableLockManager(HadoopPath(spark, str(tmp_path)))

    def acquire_and_release() -> int:
        with lock_manager.take() as lock_number:
            return lock_number

    assert [acquire_and_release() for _ in range(9)] == list(range(1, 10))
    with ThreadPoolExecutor() as pool:
        with lock_manager.take():
            future = pool.submit(acquire_and_release)
            time.sleep(1.5 * turns.PATIENCE)
            assert not future.done()
        assert future.result() == 11
    (tmp_path / "11/ended").unlink()
    assert acquire_and_release() == 12


@pytest.mark.parametrize(
    ("clock", "completed"),
    [("00:00", [2, 3]), ("00:01", [1, 3])],
    ids=["rewrite", "append"],
)
def test_stalled_writer_cannot_overwrite_or_duplicate_next_writers_rows(
    warehouse, monkeypatch, clock, completed
):
    def write_after_losing_lock(table, outcomes):
        monkeypatch.undo()
        Path(table.path, "_log/turns/2/ended").touch()
        with ThreadPoolExecutor() as pool:
            pool.submit(deliver, warehouse, "c", 0, ("00:01", 3, 1)).result()
        return table._carry_out(outcomes)

    deliver(warehouse, "a", 0, ("00:00", 1, 1))
    monkeypatch.setattr(SharedTable, "_carry_out", write_after_losing_lock)
    with pytest.raises(turns.LockLostError):
        deliver(warehouse, "b", 0, (clock, 2, 1))
    assert prices(warehouse.rates()) == [1, 3]
    deliver(warehouse, "b", 0, (clock, 2, 1))
    assert prices(warehouse.rates()) == completed


def test_lost_lock_also_aborts_concurrent_writes_within_job(spark, warehouse, tmp_path):
    lock_manager = turns.TableLockManager(HadoopPath(spark, str(tmp_path / "turns")))
    table = warehouse.point_predictions()
    df = make_df(spark, [(at("00:00"), Decimal(1))], table.schema)
    with pytest.raises(turns.LockLostError), lock_manager.take() as lock_number:
        (lock_manager[lock_number + 1] / "begun").touch()
        concurrently(spark, [lambda: table.upsert(df)])
    assert table.read().isEmpty()
    table.upsert(df)
    assert table.read().count() == 1
