"""End-to-end tests of the daily CLI workflows. The ticks and downloads are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.builders import (
    list_data_files,
    day,
    write_topic_file,
    numbered,
    random_walk,
    collect_sorted,
)
from tickloom.cli import build_parser, main
from tickloom.commands import COMMANDS
from tickloom.schemas import FORECAST_BATCHES


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command_line: str) -> str:
        main(
            [
                *command_line.split(),
                "--warehouse",
                warehouse.root,
                "--tick-period",
                "month",
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert "usage: tickloom" in capsys.readouterr().out


def test_run_all_builds_dashboard_and_passes_health_checks(run, warehouse, tmp_path):
    lines = [
        f"USDKRW,{price:.2f},{day(day_num)}"
        for day_num, price in numbered(random_walk(45, seed=1))
    ]
    write_topic_file(tmp_path / "ticks", numbered([*lines, "junk"]))
    run_all_command = (
        f"run-all --source {tmp_path}/ticks --run-ts {day(46)}T00:07 --ctx 5 --epochs 2"
    )

    dashboard = run(run_all_command)
    assert dashboard.count("USDKRW") == 5 + 7 and "NULL" not in dashboard
    assert run(run_all_command) == dashboard
    assert collect_sorted(warehouse.quarantine("rates").read(), "value") == [("junk",)]

    summary = (
        run(f"health --as-of {day(46)} --pair USDKRW").split("summary")[1].splitlines()
    )
    checks = {
        name.strip(): value.strip()
        for name, value in zip(summary[2].split("|"), summary[4].split("|"))
    }
    assert [
        checks[name] for name in ("covered_days", "latest_rows", "files_today")
    ] == ["1", "48", "12"]
    assert "arimah3" in run(
        f"forecast --models arima --horizons 3 --run-ts {day(46)}T00:07"
    )


def test_daily_cycle_prefers_ticks_over_downloads_and_is_idempotent(
    run, warehouse, tmp_path
):
    download_path = tmp_path / "landed/run_id=7/provider=primary/symbol=KRW%3DX/1.csv"
    download_path.parent.mkdir(parents=True)
    download_path.write_text("Date,Close\n2025-01-11,1400.5\n")
    write_topic_file(
        tmp_path / "ticks",
        numbered(
            f"USDKRW,{1300 + day_num},{day(day_num)}T00:07" for day_num in range(1, 13)
        ),
    )
    cycle_command = f"cycle --source {tmp_path}/ticks --downloads {tmp_path}/landed --run-id 7 --database cycled --run-ts"

    assert run(f"{cycle_command} {day(12)}T00:07") == run(
        f"{cycle_command} {day(12)}T00:07"
    )
    assert collect_sorted(warehouse.forecasts().read().select("y_true").distinct()) == [
        (1312,)
    ]
    (quotes_file,) = list_data_files(warehouse.path("archive/quotes"))
    assert quotes_file.read_text().splitlines()[0] == "ts_utc,pair,price"

    write_topic_file(tmp_path / "ticks", [(20, f"USDKRW,1350,{day(13)}")])
    run(f"closes --source {tmp_path}/ticks")
    assert collect_sorted(
        warehouse.spark.table("cycled.forecast_with_spot"), "kst_date", "spot"
    ) == [(day(13), 1350)]
    assert "arimah7" in run("score")


def test_download_to_forecast_end_to_end(run, warehouse, tmp_path):
    download_path = tmp_path / "landed/run_id=7/provider=primary/symbol=KRW%3DX/1.csv"
    download_path.parent.mkdir(parents=True)
    download_path.write_text("Date,Close\n2025-01-01,1400.5\n")

    assert "1400.5" in run(
        f"collect --downloads {tmp_path}/landed --run-id 7 --run-ts 2025-01-02T09:05+09:00"
    )
    assert "inserted" in run("refresh")
    assert "too_short" in run("train --model arimah5 --no-archive")
    run("train-fallback --run-ts 2025-01-02T00:07")
    assert collect_sorted(warehouse.forecasts().read(), "kst_date", "y_pred") == [
        (day(3), 1400.5)
    ]
    assert "1400.5" in run("show --buckets daily --pair USDKRW --limit 1")
    assert "dlinear" in run("freshness --as-of 2025-01-02")
    maintenance_output = run("maintain --as-of 2025-01-02")
    assert (
        "exported_closes|1" in maintenance_output
        and "kept_objects   |2" in maintenance_output
    )
    assert run("audit --since 2025-01-02 --repair").count("missing") == 3
    run("compact --as-of 2025-01-02")
    assert "same" in run("restore --as-of 2025-01-02")
    assert "no_close" in run("backfill --as-of 2025-01-02 --days 1")
    assert "USDKRW" in run("curves").split("skipped")[1]


def test_named_query_writes_parquet_output(spark, snapshot, tmp_path):
    main(
        [
            "query",
            "--name",
            "horizon_counts",
            "--data",
            snapshot,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "bucket",
        "model",
        "n_rows",
        "min_d",
        "max_d",
    ]


def test_named_query_accepts_as_of_date(spark, snapshot, tmp_path):
    main(
        f"query --name forecast_coverage --data {snapshot} --as-of 2025-01-14 --output {tmp_path}/out".split()
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "kst_date")[0] == (
        day(1),
    )


def test_every_stream_command_writes_its_output(run, warehouse, tmp_path):
    ticks = [
        json.dumps({"pair": "A", "price": 1, "ts": f"2025-01-02T0{hour}:00Z"})
        for hour in (0, 1)
    ]
    write_topic_file(tmp_path / "json", numbered(ticks))
    write_topic_file(tmp_path / "lines", numbered(["A,1,2 Jan 2025"]))
    write_topic_file(
        tmp_path / "results", [(1, "A", "gru", 1, day(2), 1.0, [2.0])], FORECAST_BATCHES
    )
    output_table_by_command = {
        f"ingest --source {tmp_path}/lines --by-instant --free-form": "rates_by_instant",
        f"closes --source {tmp_path}/lines --free-form": "daily_series",
        f"clean --source {tmp_path}/json": "json_ticks",
        f"publish --source {warehouse.path('json_ticks')}": "published_bars",
        f"live-bars --source {tmp_path}/json --width 1d": "bars_1d",
        f"closed-bars --source {tmp_path}/json --source-options maxFileAge=30d": "closed_bars_5m",
        f"aggregate --source {warehouse.path('json_ticks')} --cleaned --widths 5m": "aggregates_5m",
        f"save-results --batch-size 5 --source {tmp_path}/results": "forecasts",
    }
    for command_line, output_table in output_table_by_command.items():
        run(command_line)
        assert not warehouse.spark.read.parquet(
            warehouse.path(output_table)
        ).isEmpty(), command_line


def test_two_consumers_with_replay_resume_and_inventory_commands(
    run, warehouse, tmp_path
):
    write_topic_file(
        tmp_path / "lines",
        numbered(
            [
                *[f"A,{day_num},{day(day_num)}" for day_num in range(1, 10)],
                "A,10,10 Jan 2025",
            ]
        ),
    )
    write_topic_file(
        tmp_path / "json",
        numbered([json.dumps({"pair": "A", "price": 90, "ts": "2025-01-09"})]),
    )
    (tmp_path / "bucket/2025/01/11").mkdir(parents=True)
    (tmp_path / "bucket/2025/01/11/forecast_A_gru.csv").write_text(
        "kst_date,pair,model,y_pred"
    )

    run(f"ingest --source {tmp_path}/lines --publish")
    run(f"ingest --source {tmp_path}/json --json")
    assert "applied" in run("replay") and "rates_json" in run("deliveries")
    assert "|1d" not in run("audit")
    assert collect_sorted(warehouse.daily_series().read(), "kst_date", "price")[
        -2:
    ] == [(day(9), 90), (day(10), 10)]
    assert run(f"resume --run-ts {day(11)}T00:07").count("made") == 3
    run(f"adopt --objects {tmp_path}/bucket")
    assert "added" not in run(f"reconcile --objects {tmp_path}/bucket")
    assert run(f"files --as-of {day(11)} --pair A").count("2025/01/11/") == 4
    assert run("retention --as-of 2025-12-01").count("2025/01/11/") == 3
