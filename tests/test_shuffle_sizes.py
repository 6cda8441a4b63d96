"""Test that jobs over all trips shuffle row hashes, and full rows only when necessary."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from kerbside.analytics.reconciliation import summarize_daily_restatements
from kerbside.quality.suite import Tables
from kerbside.quality.suites import SUITES
from kerbside.queries.index import all_queries
from kerbside.schemas import TRIP_KEY
from tests import rows as made_up
from tests.measuring import (
    generate_trips,
    measure_single_shuffle_bytes,
    measure_shuffle_bytes,
)
from tests.rows import values

FIRST_TRIP_PREDICATE = "lpep_pickup_datetime = TIMESTAMP_NTZ '2026-03-10 00:00:00'"


@pytest.fixture(scope="module")
def trips(spark) -> DataFrame:
    return generate_trips()


def collect_with_shuffle_bytes(
    job: Callable[[], DataFrame], *columns: str
) -> tuple[list, int]:
    rows = []
    return rows, measure_shuffle_bytes(lambda: rows.extend(values(job(), *columns)))


@pytest.fixture(scope="module")
def folder(trips, inputs, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("many")
    trips.write.parquet(f"{path}/taxi_trips.parquet")
    inputs.labels.write.parquet(f"{path}/code_labels.parquet")
    hours = (
        f"2026-03-{day}T{hour:02}:00:00" for day in (10, 11, 12) for hour in range(24)
    )
    ingested_at = made_up.parse_timestamp("2026-04-01")
    weather_rows = [
        made_up.observation(hour, ingestion_timestamp=ingested_at) for hour in hours
    ]
    weather_rows[12]["ingestion_timestamp"] = made_up.parse_timestamp("2026-06-01")
    made_up.write_source_file(path, "weather_hourly", weather_rows)
    made_up.write_source_file(
        path, "trip_landing", [made_up.make_landed_trip("/in/trips_2026-06.parquet")]
    )
    return str(path)


def test_merge_report_does_not_join_untouched_trips(spark, trips, folder):
    query = all_queries()["merge_rerun_proof"]

    counts, shuffle_bytes = collect_with_shuffle_bytes(
        lambda: query(spark, folder), "attempt", "inserted", "copied"
    )

    assert counts == [(1, 1, 20_000), (2, 0, 20_001)]
    assert shuffle_bytes < 2.5 * measure_single_shuffle_bytes(
        trips.select(*TRIP_KEY, "fare_amount", "tip_amount")
    )


def test_corrections_upsert_shuffles_existing_charges_once(spark, trips, folder):
    query = all_queries()["trip_corrections_upsert"]

    totals, shuffle_bytes = collect_with_shuffle_bytes(
        lambda: query(spark, folder), "count(*)", "count_if(action = 'untouched')"
    )

    assert totals == [(20_001, 20_000)]
    assert shuffle_bytes < 2 * measure_single_shuffle_bytes(
        trips.select(*TRIP_KEY, "fare_amount", "tip_amount")
    )


def test_exact_duplicates_are_counted_without_shuffling_every_row(trips):
    suite = SUITES["bronze"].only(taxi_trips=["no_exact_duplicate_rows"])
    tables = Tables.of(
        {"bronze_trips": trips.union(trips.filter(FIRST_TRIP_PREDICATE))}
    )

    counts, shuffle_bytes = collect_with_shuffle_bytes(
        lambda: suite.run(tables), "failed_rows", "total_rows"
    )

    assert counts == [(1, 20_001)]
    assert shuffle_bytes < measure_single_shuffle_bytes(trips) / 2
