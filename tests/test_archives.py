"""Tests for CSV archive round trips and archive reports. The malformed files are synthetic."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

from tests.builders import (
    INF,
    NAN,
    make_daily_series_df,
    list_data_files,
    day,
    make_df,
    collect_sorted,
    utc,
)
from tickloom.functions.times import seoul_midnight
from tickloom.operators import archive
from tickloom.plans import history
from tickloom.plans.maintenance import daily_maintenance, export_recent_daily
from tickloom.plans.saving import archive_forecasts
from tickloom.schemas import ARCHIVE_OBJECTS, FORECAST_BATCHES, RATES
from tickloom.sources.archives import LAYOUTS
from tickloom.sources.inputs import read_archive_objects

RUN_TS = utc("2025-01-09T15:00")

EDGE_CASE_NAMES = [
    "",
    " a ",
    "a,b",
    'a"b',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\r",
    "a\\",
    "#a",
    "a/b",
    "환율",
    "null",
    "\\N",
]


def results(spark, *rows: tuple):
    """Build a forecast batches DataFrame from (batch_id, pair, predictions) tuples."""
    return make_df(
        spark,
        [
            (batch_id, pair, "GRU", 5, day(9), NAN, predictions)
            for batch_id, pair, predictions in rows
        ],
        FORECAST_BATCHES,
    )


def test_every_layout_writes_its_header_and_round_trips_values(spark, warehouse):
    predictions = [0.1 + 0.2, 1 / 128, INF, -INF, NAN, None, 1e300]
    archived_df = archive_forecasts(
        warehouse, results(spark, (1, "A", predictions)), RUN_TS
    )
    for layout, header in LAYOUTS.items():
        (file,) = list_data_files(
            warehouse.path(f"archive/forecasts_{layout}/run_date=2025-01-10")
        )
        assert file.read_text().splitlines()[0] == ",".join(header)
        expected_prefix = [0.3, 0.007812] if layout == "rounded" else predictions[:2]
        rows = collect_sorted(
            archived_df.filter(archived_df.layout == layout), "kst_date", "y_pred"
        )
        assert [value for _, value in rows] == [
            *expected_prefix,
            INF,
            -INF,
            None,
            None,
            1e300,
        ]
    assert collect_sorted(archived_df.select("object_key", "y_true").distinct()) == [
        ("2025/01/10/forecast_A_gru.csv", None)
    ]


def test_rerun_overwrites_only_its_own_objects_and_special_characters_round_trip(
    spark, warehouse
):
    initial_rows = [
        (batch_id, name, [1.0, 2.0])
        for batch_id, name in enumerate(["A", *EDGE_CASE_NAMES])
    ]
    archive_forecasts(warehouse, results(spark, *initial_rows), RUN_TS, ["full"])
    rerun_df = results(
        spark, (50, "A", [3.0, 4.0, 5.0]), (51, "A", [6.0]), (52, "A", [])
    )
    archived_df = archive_forecasts(warehouse, rerun_df, RUN_TS, ["full"])
    expected = [("A", 6.0)] + [
        (name, value) for name in EDGE_CASE_NAMES for value in (1.0, 2.0)
    ]
    assert collect_sorted(archived_df, "pair", "y_pred") == sorted(expected)

    listing_df = archive.list_archive(warehouse.forecast_archive().objects(), day(10))
    assert [pair for (pair,) in collect_sorted(listing_df, "pair")] == sorted(
        ["A", *EDGE_CASE_NAMES]
    )


def test_export_spans_181_days_and_writes_each_pair_to_one_sorted_file(
    spark, warehouse
):
    ticks = [
        (seoul_midnight(day(day_num)), pair, Decimal("1.000001"))
        for day_num in range(1, 203)
        for pair in ("A", "")
    ]
    exported_df = export_recent_daily(
        warehouse, make_df(spark, ticks, RATES).repartition(4), day(201)
    )
    assert collect_sorted(exported_df.groupBy("pair", "price").count()) == [
        (pair, Decimal("1.000001"), 182) for pair in ("", "A")
    ]
    assert warehouse.close_export().read(day(201), "A").count() == 182

    rows_by_file = [
        list(csv.DictReader(file.read_text().splitlines()))
        for file in list_data_files(warehouse.path("exports"))
    ]
    dates_by_file = [
        [row["kst_date"] for row in rows if row["pair"] == "A"] for rows in rows_by_file
    ]
    assert [dates for dates in dates_by_file if dates] == [
        [str(day(day_num)) for day_num in range(21, 203)]
    ]


def test_maintenance_reads_local_directory_without_deleting_files(
    spark, warehouse, tmp_path
):
    modified_dates = {
        "2025/01/02/점검 메모.txt": day(2),
        "2025/01/03/forecast_A_gru.csv": day(3),
        "backups/x.dump": day(3),
    }
    for key, modified_date in modified_dates.items():
        path = tmp_path / "bucket" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("kst_date,pair,y_pred,model\n2025-01-04,A,1.5,gru\n")
        os.utime(path, (seoul_midnight(modified_date).timestamp(),) * 2)
    objects_df = read_archive_objects(spark, str(tmp_path / "bucket"))
    assert [key for (key,) in collect_sorted(objects_df, "object_key")] == list(
        modified_dates
    )
    assert collect_sorted(
        archive.parse_forecast_history(objects_df), "run_date", "kst_date", "y_pred"
    ) == [(day(3), day(4), 1.5)]

    rates_df = make_df(spark, [(seoul_midnight(day(2)), "A", Decimal(1))], RATES)
    for _ in range(2):
        assert collect_sorted(
            daily_maintenance(warehouse, rates_df, objects_df, day(10), days=7)
        ) == [
            ("daily_closes", 1, day(2), day(2)),
            ("expired_objects", 1, day(2), day(2)),
            ("exported_closes", 0, None, None),
            ("kept_objects", 2, day(3), day(3)),
        ]
    assert all((tmp_path / "bucket" / key).exists() for key in modified_dates)


def test_forecast_history_skips_incomplete_lines_and_temp_files(spark):
    lines = [
        "model,kst_date,pair,y_pred",
        "gru,2025-01-02,A,nan",
        "",
        "gru,2025-01-02,,1",
        "gru,2025-01-03, A,2",
    ]
    body = "\r\n".join([*lines, "gru,2025"])
    keys = ["2025/01/01/forecast_A_gru.csv", "2025/01/01/forecast_A_gru.csv.tmp"]
    objects_df = make_df(
        spark, [(key, RUN_TS, len(body), body) for key in keys], ARCHIVE_OBJECTS
    )
    assert collect_sorted(
        archive.parse_forecast_history(objects_df),
        "line_no",
        "pair",
        "y_true",
        "y_pred",
    ) == [
        (2, "A", None, None),
        (5, " A", None, 2.0),
    ]
    assert collect_sorted(
        archive.summarise_archive_retention(objects_df, day(190)),
        "status",
        "n_objects",
        "n_rows",
    ) == [("kept", 2, 4)]
    assert collect_sorted(
        archive.summarise_archive_retention(objects_df, day(191)), "status"
    ) == [("expired",)]


def write_quotes(spark, warehouse, *quotes: tuple[str, str, float]) -> None:
    rows = [
        (1, utc(run_ts), utc(run_ts), pair, price) for run_ts, pair, price in quotes
    ]
    schema = "run_id long, run_ts timestamp, ts timestamp, pair string, price double"
    warehouse.quote_archive().write(make_df(spark, rows, schema))


def test_quote_files_have_three_columns_and_rerun_overwrites_only_its_partition(
    spark, warehouse
):
    write_quotes(
        spark, warehouse, ("2025-01-02T00:05", "A", 1.5), ("2025-01-02T00:06", "A", 2.5)
    )
    earlier_file, _ = list_data_files(warehouse.path("archive/quotes"))
    write_quotes(spark, warehouse, ("2025-01-02T00:06", "B", 3.5))
    unchanged_file, replaced_file = list_data_files(warehouse.path("archive/quotes"))
    assert (
        unchanged_file == earlier_file
        and replaced_file.parent.name == "run_time=090600"
    )
    assert replaced_file.read_text().splitlines() == [
        "ts_utc,pair,price",
        "2025-01-02 00:06:00.000000+00:00,B,3.5",
    ]


def test_rates_are_restored_from_unexpired_legacy_and_warehouse_files(spark, warehouse):
    write_quotes(
        spark,
        warehouse,
        ("2025-01-01T14:59", "EXPIRED", 1.0),
        ("2025-01-01T15:00", "NEW", 1.0000005),
    )
    bodies = {
        "2025/01/02/yf_daily_000000.csv": "ts_utc,pair,price\n2025-01-03,HIDDEN,1",
        "2025/01/03/yf_daily_090000.csv": "ts_utc,pair,price\n2025-01-03,OLD,1\n2025-01-03,OLD,2\n2025-01-03,OLD,1e6",
    }
    existing_df = make_df(
        spark, [(key, RUN_TS, 1, body) for key, body in bodies.items()], ARCHIVE_OBJECTS
    )
    warehouse.rates().upsert(
        make_df(spark, [(utc("2025-01-03"), "OLD", Decimal(7))], RATES)
    )
    for outcome in ("restored", "same"):
        result_df = history.restore_rates(warehouse, day(12), existing_df, days=10)
        expected = [("NEW", Decimal("1.000001"), outcome), ("OLD", 2, "differs")]
        assert collect_sorted(result_df, "pair", "price", "outcome") == expected
        assert collect_sorted(warehouse.rates().read(), "pair", "price") == [
            ("NEW", Decimal("1.000001")),
            ("OLD", 7),
        ]


def test_warehouse_files_are_scored_and_take_precedence_over_legacy_objects(
    spark, warehouse
):
    archive_forecasts(warehouse, results(spark, (1, "A", [110.0, INF])), RUN_TS)
    body_template = "kst_date,pair,model,y_pred\n2025-01-10,A,{},150"
    objects = [
        (f"2025/01/10/forecast_A_{model}.csv", RUN_TS, 1, body_template.format(model))
        for model in ("gru", "arima")
    ]
    daily_df = make_daily_series_df(spark, A=[100.0] * 11)
    existing_df = make_df(spark, objects, ARCHIVE_OBJECTS)
    assert collect_sorted(history.score_archive(warehouse, daily_df)) == [
        ("gru", 0, 1, 10.0, 0, None)
    ]
    combined_scores_df = history.score_archive(warehouse, daily_df, existing_df)
    assert collect_sorted(combined_scores_df, "model", "mape") == [
        ("arima", 50.0),
        ("gru", 10.0),
    ]
