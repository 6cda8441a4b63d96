import hashlib
from datetime import UTC, date, timedelta
from zoneinfo import ZoneInfo

import pytest

from kerbside.functions import keys, numbers, text, times
from kerbside.functions.sql import literal
from kerbside.layers.fact import TRIP_HASH
from tests.rows import parse_timestamp, bronze_trips, make_df, make_trip, values

pytestmark = pytest.mark.usefixtures("spark")


def evaluate_expression(expression: str, sql_type: str, input_values) -> dict:
    return dict(
        values(
            make_df({"x": sql_type}, [{"x": value} for value in input_values]),
            "x",
            expression,
        )
    )


def test_parse_number_accepts_only_decimal_strings():
    valid_cases = {"3.0": 3.0, " -2 ": -2.0, "+1.5E2": 150.0, ".5": 0.5}
    invalid_cases = dict.fromkeys(
        ["4,5", "n/a", "NaN", "inf", "1d", "0x10", "5\n", "\t5", "", None]
    )

    expected = valid_cases | invalid_cases
    assert evaluate_expression(text.parse_number("x"), "string", expected) == expected


def test_parse_utc_timestamp_applies_offsets_and_returns_null_if_invalid():
    expected = {
        "2026-03-08T02:30:00Z": parse_timestamp("2026-03-08 02:30:00"),
        " 2026-03-08 02:30:00 ": parse_timestamp("2026-03-08 02:30:00"),
        "2026-03-01T22:00:00-04:00": parse_timestamp("2026-03-02 02:00:00"),
        "2026-03-01T00:00:00+05:45": parse_timestamp("2026-02-28 18:15:00"),
        "2026-04-31T00:00:00Z": None,
        "2026-03-01T00:00:00+05:61": None,
        "2026-03-01": None,
        "14.03.2026 07:00": None,
    }
    assert (
        evaluate_expression(text.parse_utc_timestamp("x"), "string", expected)
        == expected
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"]
)
def test_to_utc_uses_earlier_offset_at_dst_transitions(zone):
    days = ("2025-03-09", "2025-04-06", "2025-10-05", "2025-11-02")
    local_times = [
        parse_timestamp(day) + timedelta(minutes=15 * step)
        for day in days
        for step in range(18)
    ]
    expected = {
        local_time: local_time.replace(tzinfo=ZoneInfo(zone))
        .astimezone(UTC)
        .replace(tzinfo=None)
        for local_time in local_times
    }
    assert (
        evaluate_expression(times.to_utc("x", zone), "timestamp_ntz", local_times)
        == expected
    )


def test_hour_key_is_unaffected_by_session_timezone_dst_gap():
    dst_gap_df = make_df(
        {"x": "timestamp_ntz"}, [{"x": parse_timestamp("2026-03-08 02:30:00")}]
    )

    actual = values(
        dst_gap_df,
        times.hour_key("x"),
        times.truncate_to_hour("x"),
        times.format_iso_utc("x"),
    )

    assert actual == [
        ("2026030802", parse_timestamp("2026-03-08 02:00:00"), "2026-03-08T02:30:00Z")
    ]


def test_count_weekend_days_matches_brute_force():
    start_dates = [date(1969, 12, 25) + timedelta(days) for days in range(16)]
    date_ranges = [
        {"a": start, "b": start + timedelta(days)}
        for start in start_dates
        for days in range(16)
    ]

    actual = values(
        make_df({"a": "date", "b": "date"}, date_ranges),
        "a",
        "b",
        times.count_weekend_days("a", "b"),
    )

    for start_date, end_date, count in actual:
        days = (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        assert count == sum(day.weekday() >= 5 for day in days)


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(100_000).selectExpr("0.1D AS amount")
    assert values(amounts_df, numbers.exact_sum("amount")) == [10_000.0]


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    midpoint_exprs = (numbers.percent("1", "80000", 4), numbers.percent("1", "16", 1))
    assert values(spark.range(1), *midpoint_exprs, numbers.percent("1", "0")) == [
        (0.0013, 6.3, None)
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ odd",
        1e-7,
        -3,
        True,
        None,
        date(2026, 3, 8),
        parse_timestamp("2026-03-08 02:30:00.25"),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert values(spark.range(1), literal(value)) == [value]


def test_trip_key_is_md5_of_documented_format():
    row = make_trip(vendor_id=None, total_amount=12_345_678.0, trip_distance=-0.0)
    serialized_key = (
        "<NULL>|2026-03-10 08:05:00|2026-03-10 08:15:00|10|20|0.0|12345678.0"
    )

    assert values(bronze_trips(row), TRIP_HASH) == [
        hashlib.md5(serialized_key.encode()).hexdigest()
    ]


def test_hashes_distinguish_null_positions():
    schema = {"a": "int", "b": "int"}
    swapped_df = make_df(schema, [{"a": 5}, {"b": 5}])

    for hash_expr in (keys.surrogate_key(schema), keys.fingerprint(schema)):
        assert len(set(values(swapped_df, hash_expr))) == 2
