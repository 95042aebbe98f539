"""Tests for tick parsing, daily closes and bars against hand-computed results. The malformed messages are synthetic."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.builders import day, make_df, make_messages_df, collect_sorted, utc
from tickloom.operators import bars, rates, ticks
from tickloom.operators.merge import get_latest_per_key, upsert
from tickloom.schemas import MARKET_FEATURES, POINT_PREDICTIONS, RATE_KEY, RATES

LINES = [
    "USDKRW,1400.10,2025-01-02T14:59:59Z",
    "USDKRW , 1401.20 , 2025-01-03T00:00:00+09:00",
    "USDKRW,1401.25,2025-01-02T15:00:00Z",
    "EURKRW,1500.0000005,2025-01-02T15:00:00Z",
    "USDKRW,1399,2025-01-02T01:00:00Z",
    "USDKRW,1400",
    "USDKRW,1,400.5,2025-01-02T00:00:00Z",
    "USDKRW,abc,2025-01-02T00:00:00Z",
    "USDKRW,1000000,2025-01-02T00:00:00Z",
    "USDKRW,abc,not-a-time",
    None,
    "USDKRW,1402,2 Jan 2025 3:23 PM",
]


def make_rates_df(spark, *rows: tuple[str, str, int]):
    return make_df(
        spark, [(utc(ts), pair, Decimal(price)) for ts, pair, price in rows], RATES
    )


def test_rejected_lines_report_first_matching_reason(spark):
    reasons = dict(
        collect_sorted(
            ticks.reject_ticks(make_messages_df(spark, LINES)), "seq", "reason"
        )
    )
    assert reasons == {
        **dict.fromkeys([6, 7, 11], "field_count"),
        **dict.fromkeys([8, 9], "bad_price"),
        **dict.fromkeys([10, 12], "bad_ts"),
    }


def test_accepts_any_pair_and_non_positive_prices(spark):
    lines_df = make_messages_df(spark, [",0,20250102", '"환율",-1,20250102'])
    assert collect_sorted(ticks.parse_ticks(lines_df), "pair", "price") == [
        ("", 0),
        ('"환율"', -1),
    ]


@given(
    st.lists(
        st.one_of(st.sampled_from(LINES), st.text(",.:-TZ012 ", max_size=30)),
        min_size=30,
    )
)
def test_every_line_is_either_accepted_or_rejected(spark, values):
    lines_df = make_messages_df(spark, values)
    combined_df = (
        ticks.parse_ticks(lines_df)
        .select("seq")
        .union(ticks.reject_ticks(lines_df).select("seq"))
    )
    assert [seq for (seq,) in collect_sorted(combined_df)] == list(
        range(1, len(values) + 1)
    )


def test_free_form_parsing_recovers_only_lines_rejected_by_standard_formats(spark):
    lines_df = make_messages_df(spark, LINES)
    recovered_row = (12, utc("2025-01-02T15:23"), "USDKRW", 1402, "2 Jan 2025 3:23 PM")
    assert collect_sorted(ticks.recover_free_form_ticks(lines_df)) == [recovered_row]
    lenient_df = ticks.get_valid_ticks(ticks.validate_lines(lines_df, free_form=True))
    assert collect_sorted(lenient_df) == [
        *collect_sorted(ticks.parse_ticks(lines_df)),
        recovered_row[:4],
    ]


def test_json_validation_reports_rejection_reasons(spark):
    cases = {
        '{"pair":7,"price":1.0000005,"ts":20250102}': None,
        '{"pair":"A","price":1,"ts":"20250102"} x': "bad_json",
        None: "bad_json",
        '{"pair":true,"price":"x","ts":"x"}': "missing_field",
        '{"pair":"A","meta":{"price":1},"ts":"20250102"}': "missing_field",
        '{"pair":"A","price":"x","ts":"x"}': "bad_ts",
        '{"pair":"A","price":1e6,"ts":" 20250102 "}': "bad_price",
    }
    validated_df = ticks.validate_json(make_messages_df(spark, cases))
    assert dict(collect_sorted(validated_df, "value", "reason")) == cases
    assert collect_sorted(ticks.get_valid_ticks(validated_df)) == [
        (1, utc("2025-01-02"), "7", Decimal("1.000001"))
    ]


def test_upsert_keeps_latest_record_per_key(spark):
    parsed_df = ticks.parse_ticks(make_messages_df(spark, LINES))
    existing_df = make_rates_df(spark, ("2025-01-02T01:00", "USDKRW", 1))
    by_pair_df = upsert(existing_df, get_latest_per_key(parsed_df, RATE_KEY), RATE_KEY)
    assert [float(price) for (price,) in collect_sorted(by_pair_df, "price")] == [
        1399,
        1400.1,
        1401.25,
        1500.000001,
    ]
    by_ts_df = upsert(existing_df, get_latest_per_key(parsed_df, ["ts"]), ["ts"])
    assert [float(price) for (price,) in collect_sorted(by_ts_df, "price")] == [
        1399,
        1400.1,
        1500.000001,
    ]
    assert collect_sorted(
        rates.daily_latest(by_pair_df), "kst_date", "pair", "price"
    ) == [
        (day(2), "USDKRW", Decimal("1400.1")),
        (day(3), "EURKRW", Decimal("1500.000001")),
        (day(3), "USDKRW", Decimal("1401.25")),
    ]


def test_bar_intervals_include_start_and_exclude_end(spark):
    prices_by_time = {
        "15:00:00": 2,
        "15:00:10": 9,
        "15:00:59.999999": 1,
        "15:01:00": 4,
        "15:05:00": 7,
    }
    rates_df = make_rates_df(
        spark,
        *[(f"2025-01-02T{time}", "A", price) for time, price in prices_by_time.items()],
    )
    assert collect_sorted(bars.build_ohlc_bars(rates_df).drop("pair")) == [
        ("1m", utc("2025-01-02T15:00"), 2, 9, 1, 1, 4.0, 3),
        ("1m", utc("2025-01-02T15:01"), 4, 4, 4, 4, 4.0, 1),
        ("1m", utc("2025-01-02T15:05"), 7, 7, 7, 7, 7.0, 1),
        ("5m", utc("2025-01-02T15:00"), 2, 9, 1, 4, 4.0, 4),
        ("5m", utc("2025-01-02T15:05"), 7, 7, 7, 7, 7.0, 1),
    ]
    assert collect_sorted(bars.build_daily_bars(rates_df)) == [
        ("A", day(3), 2, 9, 1, 7, 4.6, 5)
    ]


def test_indicators_join_on_exact_timestamp_only(spark):
    rates_df = make_rates_df(
        spark, ("2025-01-02T00:00", "A", 1), ("2025-01-02T00:00:00.000001", "A", 2)
    )
    features_df = make_df(spark, [(utc("2025-01-02"), Decimal(100))], MARKET_FEATURES)
    predictions_df = make_df(
        spark,
        [(utc("2025-01-02"), Decimal(3)), (utc("2025-01-03"), Decimal(4))],
        POINT_PREDICTIONS,
    )
    enriched_df = rates.rates_enriched(rates_df, features_df, predictions_df)
    assert collect_sorted(enriched_df, "price", "dollar_index", "pred_price") == [
        (1, 100, 3),
        (2, None, None),
    ]
