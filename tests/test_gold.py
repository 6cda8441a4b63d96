from datetime import date

import pytest
from pyspark.errors import PySparkException

from kerbside import schemas
from kerbside.analytics.demand import compute_revenue_by_month_and_payment
from kerbside.errors import CalendarError
from kerbside.layers.trips import get_valid_trips
from kerbside.layers.weather import observations, get_observed_hours
from kerbside.operators.merge import DUPLICATE_KEY_MESSAGE
from kerbside.plans import gold
from kerbside.plans.run import Run
from tests.rows import (
    parse_timestamp,
    bronze_trips,
    make_df,
    observation,
    make_trip,
    values,
    make_zone,
)


@pytest.fixture
def weather(spark):
    return observations(
        make_df(schemas.BRONZE_WEATHER, [observation("2026-03-10T12:00:00Z")])
    )


def test_dim_date_rejects_excessive_date_range_before_writing(warehouse, weather):
    with pytest.raises(
        CalendarError, match="1976-03-09 to 2026-03-10 spans 18264 days"
    ):
        gold.upsert_dim_date(
            warehouse, bronze_trips(make_trip("1976-03-09 10:00:00")), weather, Run()
        )

    assert not warehouse["dim_date"].exists()


def test_dim_date_extends_without_gaps(warehouse, weather):
    empty_weather_df = weather.limit(0)

    for pickup in (
        None,
        "2026-03-01 10:00:00",
        "2026-03-04 23:55:00",
        "2026-03-01 10:00:00",
    ):
        gold.upsert_dim_date(
            warehouse, bronze_trips(make_trip(pickup)), empty_weather_df, Run()
        )

    assert values(warehouse["dim_date"].read(), "date_key") == list(
        range(20260301, 20260306)
    )


def test_dim_zone_upsert_retains_rows_missing_from_source(warehouse):
    gold.upsert_dim_zone(
        warehouse, make_df(schemas.SILVER_ZONES, [make_zone(1), make_zone(2)])
    )
    gold.upsert_dim_zone(
        warehouse, make_df(schemas.SILVER_ZONES, [make_zone(2, borough="N/A")])
    )

    dim_zone_df = warehouse["dim_zone"].read()
    assert values(dim_zone_df, "location_id", "borough") == [
        (1, "Highmere"),
        (2, "Unknown"),
    ]


def test_fact_upsert_rejects_duplicate_trip_keys(warehouse, inputs, weather):
    trips_df = get_valid_trips(bronze_trips(make_trip()))
    hours_df = get_observed_hours(weather)

    with pytest.raises(PySparkException, match=DUPLICATE_KEY_MESSAGE):
        gold.upsert_facts(
            warehouse, trips_df.union(trips_df), hours_df, inputs.labels, Run()
        )

    assert not warehouse["fact_trips"].exists()


def test_revenue_report_prunes_partitions_outside_date_range(
    warehouse, inputs, weather, tmp_path
):
    bronze_df = bronze_trips(
        *(make_trip(f"2026-03-{day} 08:00:00") for day in (10, 11, 12, 13))
    )
    gold.upsert_facts(
        warehouse,
        get_valid_trips(bronze_df),
        get_observed_hours(weather),
        inputs.labels,
        Run(),
    )
    out_of_range_files = list(tmp_path.glob("**/pickup_date=2026-03-1[03]/*.parquet"))
    for file in out_of_range_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")

    report_df = compute_revenue_by_month_and_payment(
        warehouse["fact_trips"].read(), date(2026, 3, 11), date(2026, 3, 12)
    )

    assert len(out_of_range_files) == 2
    assert values(report_df, "pickup_month", "trips", "revenue") == [
        ("2026-03", 2, 33.0)
    ]
