import random

from kerbside import schemas
from kerbside.layers import trips
from kerbside.operators import classify
from kerbside.plans.run import Run
from kerbside.settings import Settings
from tests.comparing import assert_same_rows
from tests.rows import parse_timestamp, bronze_trips, observation, make_trip, values

MONDAY = Run(started_at=parse_timestamp("2026-06-01"))
TUESDAY = Run(started_at=parse_timestamp("2026-06-02"))


def test_valid_and_quarantined_fast_paths_match_full_cleaning(inputs):
    cleaned_df = trips.clean_trips(inputs.trips)

    assert_same_rows(
        trips.get_valid_trips(inputs.trips), classify.filter_valid(cleaned_df)
    )
    assert_same_rows(
        trips.get_quarantined_trips(inputs.trips),
        classify.filter_quarantined(cleaned_df),
    )


def test_future_date_check_uses_run_year(spark):
    bronze_df = bronze_trips(make_trip("2027-06-01 12:00:00"))

    assert values(trips.clean_trips(bronze_df), "dq_status") == ["FAIL"]
    assert values(
        trips.clean_trips(bronze_df, Settings(run_year=2027)), "dq_status"
    ) == ["PASS"]


def test_every_repaired_column_keeps_its_raw_value():
    assert trips.REPAIR_EXPRESSIONS.keys() == schemas.REPAIRABLE.keys()
