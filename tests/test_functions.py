"""Test column functions against hand-computed values and Python's own parsers. All inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import INF, NAN, evaluate_expression, utc
from tickloom.functions.archive_keys import clock_digits, run_date_of
from tickloom.functions.free_form import parse_free_form_time
from tickloom.functions.numbers import (
    format_price,
    is_finite,
    parse_double,
    parse_price,
)
from tickloom.functions.text import split_fields
from tickloom.functions.times import (
    DAY,
    MINUTE,
    interval_start,
    local_date,
    parse_date,
    parse_timestamp,
)
from tickloom.functions.vectors import rollout, shift_context


def check(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, function(F.col("value")), list(cases), data_type
                ),
            )
        )
        == cases
    )


def test_split_fields_trims_only_unicode_whitespace(spark):
    check(
        spark,
        split_fields,
        {
            " a ,\tb\r\n,": ["a", "b", ""],
            "\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}": ["a b"],
            "\N{ZERO WIDTH SPACE}a\x00": ["\N{ZERO WIDTH SPACE}a\x00"],
            '"1,5"': ['"1', '5"'],
            None: None,
        },
    )


def test_parse_price_accepts_only_in_range_decimals(spark):
    valid = {
        "1500.0000005": "1500.000001",
        "-1500.0000005": "-1500.000001",
        "0.00000049999999999999999999999999999999999999999999": "0",
        "+01.5": "1.5",
        ".5": "0.5",
        "5.": "5",
        "1.4e+03": "1400",
        "5e-7": "0.000001",
        "999999.9999994": "999999.999999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "999999.9999995",
        "-1000000",
        "1e999999999",
        "NaN",
        "Infinity",
        "1.5d",
        "0x10",
        "1_0",
        "1e",
        ".",
        "",
    ]
    invalid.append("\N{FULLWIDTH DIGIT ONE}")
    check(
        spark,
        parse_price,
        {text: Decimal(price) for text, price in valid.items()}
        | dict.fromkeys(invalid),
    )


@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,7}\.[0-9]{0,9}(e[+-]?[0-3])?", fullmatch=True),
        min_size=60,
    )
)
def test_parse_price_matches_python_decimal(spark, texts):
    rounded = [Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP) for text in texts]
    assert evaluate_expression(spark, parse_price(F.col("value")), texts) == [
        x if abs(x) < 10**6 else None for x in rounded
    ]


def test_parse_double_rejects_non_finite_and_padded_values(spark):
    check(
        spark,
        parse_double,
        {"1.25": 1.25, "1e30": 1e30}
        | dict.fromkeys(["1e999", "nan", "inf", " 1", "1\n", "1f"]),
    )


def test_is_finite_excludes_nan_and_infinities(spark):
    finite = evaluate_expression(
        spark, is_finite("value"), [0.0, -1e308, NAN, INF, -INF, None], "double"
    )
    assert finite == [True, True, False, False, False, None]


def test_format_price_rounds_exact_binary_value_to_six_decimals(spark):
    values = (
        [k / 128 for k in range(-9, 9)]
        + [float(f"{k}5e-7") for k in range(0, 10**9, 7_654_321)]
        + [1e22]
    )
    assert evaluate_expression(
        spark, format_price(F.col("value")), values, "double"
    ) == [f"{value:.6f}" for value in values]
    check(
        spark, format_price, {INF: "Infinity", -INF: "-Infinity", None: None}, "double"
    )


def test_parse_timestamp_accepts_only_standard_formats(spark):
    valid = {
        "2025-01-03T00:00:00+09:00": "2025-01-02T15:00",
        "2025-03-09 02:30:00": "2025-03-09T02:30",
        "2025/01/02 15:01": "2025-01-02T15:01",
        "20250102T15:01Z": "2025-01-02T15:01",
        "2025-01-02T15:01-18:00": "2025-01-03T09:01",
        "2025-01-02T15:01:02.000003Z": "2025-01-02T15:01:02.000003",
        "20240229": "2024-02-29T00:00",
        "1500-01-01": "1500-01-01T00:00",
    }
    invalid = [
        *[
            "2025",
            "2025-10",
            "09:05:00",
            "1760403333",
            "",
            None,
            "2025-02-29",
            "0000-01-01",
            "2025-1-2",
            "2025-01/02",
        ],
        *[
            "2025-01-02Z",
            "2025-01-02T15",
            "2025-01-02t15:00",
            "2025-01-02  15:00",
            "2025-01-02T24:00",
        ],
        *[
            "2025-01-02T23:59:60Z",
            "2025-01-02T15:00:00.1234567Z",
            "2025-01-02T15:00:00.Z",
            "2025-01-02T15:00.5",
        ],
        *[
            "2025-01-02T15:00:00+18:01",
            "2025-01-02T15:00:00+0900",
            "2025-01-02T15:00:00Z\n",
        ],
    ]
    check(
        spark,
        parse_timestamp,
        {text: utc(ts) for text, ts in valid.items()} | dict.fromkeys(invalid),
    )


@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
            st.integers(-18 * 60, 18 * 60),
        ),
        min_size=40,
    )
)
def test_parse_timestamp_preserves_instant_and_kst_date_for_any_offset(spark, cases):
    timestamps = [
        naive_ts.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for naive_ts, offset in cases
    ]
    parsed = parse_timestamp(F.col("value"))
    ts_and_day = F.struct(parsed.alias("ts"), local_date(parsed).alias("day"))
    assert evaluate_expression(
        spark, ts_and_day, [ts.isoformat() for ts in timestamps]
    ) == [
        {"ts": ts, "day": ts.astimezone(timezone(timedelta(hours=9))).date()}
        for ts in timestamps
    ]


def test_parse_free_form_time(spark):
    valid = {
        "14 Oct 2025 09:18:00 +0900": "2025-10-14T00:18",
        "10/13/2025 3:23 PM": "2025-10-13T15:23",
        "13/10/2025 12:05 am": "2025-10-13T00:05",
        "03/04/2025 12 p.m.": "2025-03-04T12:00",
        "Tue, 14 Oct 2025 09:18:00 GMT": "2025-10-14T09:18",
        "Tuesday October 14th 2025 at 9:18:07.25 KST": "2025-10-14T00:18:07.250",
        "Tue Oct 14 09:18:00 UTC 2025": "2025-10-14T09:18",
        "1st of Sept 2025": "2025-09-01T00:00",
        "1 August 2025": "2025-08-01T00:00",
        "14-Oct-25": "2025-10-14T00:00",
        "2025.1.2 3:04": "2025-01-02T03:04",
        "2025-10-14T09:18:00.123456789-04": "2025-10-14T13:18:00.123456",
        "20251014T091800Z": "2025-10-14T09:18",
        "1/2/99": "1999-01-02T00:00",
        "1/2/74": "2074-01-02T00:00",
        "09Oct2025 10:00": "2025-10-09T10:00",
        "2025-10-09T10": "2025-10-09T10:00",
        "20251009T1030": "2025-10-09T10:30",
        "Thu, 09 Oct 2025 10:00:00 +0900 (KST)": "2025-10-09T01:00",
    }
    invalid = [
        "2025",
        "2025-10",
        "Oct 14",
        "09:05:00",
        "1760403333",
        "pending",
        "",
        None,
        "31 Feb 2025",
    ]
    invalid += [
        "10/13/2025 13:00 PM",
        "2025-10-14T25:00:00Z",
        "14 Oct 2025 09:18 EST",
        "14 Oct 2025 09:18 10:00",
    ]
    check(
        spark,
        parse_free_form_time,
        {text: utc(ts) for text, ts in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_date_is_strict(spark):
    invalid = ["2025-02-30", "2025-1-2", " 2025-01-02", "2025-01-02T00:00", "2025"]
    check(spark, parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_kst_midnight_starts_new_day(spark):
    before = utc("2025-01-02T14:59:59.999999")
    midnight = utc("2025-01-02T15:00")
    check(
        spark,
        local_date,
        {before: date(2025, 1, 2), midnight: date(2025, 1, 3)},
        "timestamp",
    )
    check(
        spark,
        lambda ts: interval_start(ts, DAY),
        {before: midnight - DAY, midnight: midnight},
        "timestamp",
    )
    check(
        spark,
        lambda ts: interval_start(ts, 5 * MINUTE),
        {before: utc("2025-01-02T14:55")},
        "timestamp",
    )


def test_local_date_respects_dst_in_other_time_zones(spark):
    cases = {
        utc("2025-01-02T04:30"): date(2025, 1, 1),
        utc("2025-07-02T04:30"): date(2025, 7, 2),
    }
    check(spark, lambda ts: local_date(ts, "America/New_York"), cases, "timestamp")


def test_clock_digits_truncates_fractional_seconds_in_session_time_zone_dst_gap(spark):
    check(spark, clock_digits, {utc("2025-03-08T17:30:59.999"): "023059"}, "timestamp")


def test_run_date_requires_full_forecast_key_match(spark):
    invalid = [
        "2025/02/30/forecast_A_b.csv",
        "2025/01/02/forecast_A_b.csv.tmp",
        "old/2025/01/02/forecast_A_b.csv",
    ]
    check(
        spark,
        run_date_of,
        {"2025/01/02/forecast_A/B_c.csv": date(2025, 1, 2)} | dict.fromkeys(invalid),
    )


def test_rollout_feeds_predictions_back_into_context(spark):
    x = F.col("value")
    assert evaluate_expression(
        spark, shift_context(x, F.lit(4.0)), [[1.0, 2.0, 3.0]], "array<double>"
    ) == [[2.0, 3.0, 4.0]]
    extrapolated = rollout(x, F.lit([0.0, -1.0, 2.0]), F.lit(0.0), F.lit(5))
    assert evaluate_expression(
        spark, extrapolated, [[8.0, 9.0, 10.0]], "array<double>"
    ) == [[11.0, 12.0, 13.0, 14.0, 15.0]]


JSON_TEXTS = [
    *[
        '{"a":1.50}',
        '{"a":-0}',
        '{"a":1E+3}',
        '{"a":0.12345650000000000001}',
        '{"a":"1"}',
        ' {"a" : "x"}\r\n',
        "{}",
    ],
    *[
        '{"a":"true"}',
        '{"a":true}',
        '{"a":null}',
        '{"a":[1]}',
        '{"a":{"a":1}}',
        '{"a":"{}"}',
        '{"a":"=x"}',
        '{"a":""}',
    ],
    *[
        '{"a":1,"a":2}',
        '{"a":1,"a":null}',
        '{"a":[],"a":"b"}',
        '{"A":1}',
        '{"=a":1}',
        '{"b":{"a":1}}',
        '{"end":"."}',
    ],
    *[
        r'{"a":"\"\\\/\n"}',
        r'{"a":"\x"}',
        r'{"b":"\x","a":1}',
        '{"a":"\t"}',
        '{"b":["\t"],"a":1}',
        r'{"a":"\u12"}',
    ],
    *[
        '{"a":01}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        '{"a":1e}',
        '{"a":--1}',
        '{"a":NaN}',
        '{"b":-Infinity,"a":1}',
    ],
    *[
        "{'a':1}",
        "{a:1}",
        "{1:1}",
        "{12 :1}",
        '{"a":1,}',
        '{"a":1 /* b */}',
        '{"a":1',
        '{"a":"1',
        '{"a":"1\\',
    ],
    *[
        '{"a":1} b',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},{"end":"."}]',
        '{"a":1},5',
        '5,{"a":1}',
    ],
    *['[{"a":1}]', "[]", "null", "5", '"a"', "true", "", " "],
    *['\N{BYTE ORDER MARK}{"a":1}', '{"a":1}\N{NO-BREAK SPACE}'],
    json.dumps({"b": '"\\' * 20_000, "a": 1}),
]


def parse_json_with_python(text: str) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        value = None
    field_value = value.get("a") if isinstance(value, dict) else None
    return {
        "is_object": isinstance(value, dict),
        "a": field_value if isinstance(field_value, str) else None,
    }
