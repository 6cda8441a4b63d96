"""Verify that the built-in catalogue matches the actual behaviour of each check."""

import pytest
from kerbside.queries.monitoring import dq_builtin_catalogue
from kerbside.schemas import BRONZE_TRIPS
from tests.rows import make_trip, values

# Synthetic trips, each with the fewest defects needed to fail a check.
INVALID_TRIPS = [
    *(make_trip(**{name: None}) for name in BRONZE_TRIPS),
    *(
        make_trip(**{name: -1.0})
        for name in ("trip_distance", "fare_amount", "total_amount")
    ),
    *(
        make_trip(**{name: 300})
        for name in BRONZE_TRIPS
        if name.endswith(("_id", "_type"))
    ),
    *(make_trip(passenger_count=count) for count in (-1, 0, 10)),
    *(make_trip(seconds=seconds) for seconds in (-60, 0, 30, 90_000)),
    *(make_trip(trip_distance=miles) for miles in (0.0, 250.0)),
    *(make_trip(vendor_id=vendor, total_amount=99.0) for vendor in (1, 2, 6)),
    make_trip(seconds=30, trip_distance=0.0, fare_amount=150.0),
    make_trip(store_and_fwd_flag="?"),
    make_trip(payment_type=2),
    make_trip("2026-04-10 08:00:00"),
]


def test_catalogue_actions_match_behaviour_on_sample_data(spark, input_folder):
    catalogue_df = dq_builtin_catalogue(spark, input_folder)

    assert values(catalogue_df, "count(*)", "bool_and(action_holds)") == [(217, True)]
