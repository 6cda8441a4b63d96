"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.layers.weather import observations
from kerbside.plans import gold
from kerbside.plans.run import Run
from kerbside.queries import sql
from kerbside.schemas import LINEAGE, TRIP_KEY
from kerbside.sources.inputs import Inputs
from kerbside.sources.versions import VersionLog
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import demand, quality, trips
from tests import awkward
from tests.comparing import assert_same_rows, connect_duckdb
from tests.rows import (
    bronze_trips,
    write_source_file,
    make_landed_trip,
    result,
    make_trip,
    values,
)


@pytest.fixture
def feed(spark, tmp_path) -> Inputs:
    """Create an input folder, seeded with edge-case weather rows, for tests to write batches to."""
    write_source_file(
        tmp_path, "weather_hourly", awkward.ROWS_BY_SOURCE["weather_hourly"]
    )
    write_source_file(tmp_path, "code_labels", [])
    return Inputs(spark, tmp_path)


@pytest.fixture
def run_with_a_crash(feed, warehouse, tmp_path, monkeypatch):
    """Return a function that streams a source's edge-case rows in two randomly ordered batches.

    The second batch fails right after its first table commit and is replayed on restart.
    """
    original_publish = VersionLog.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError("stopped by the test")

    def run(source: str, start_query) -> None:
        def process_available() -> None:
            start_query(
                feed.stream(source), Warehouse(feed.spark, warehouse.path)
            ).awaitTermination()

        rows = random.Random(5).sample(
            awkward.ROWS_BY_SOURCE[source], len(awkward.ROWS_BY_SOURCE[source])
        )
        write_source_file(tmp_path, source, rows[::2])
        process_available()
        write_source_file(tmp_path, source, rows[1::2] + rows[:8])
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                process_available()
        process_available()

    return run


def query_expected_rows(inputs: Inputs, query_name: str):
    return (
        connect_duckdb(inputs.folder)
        .sql(sql.get_statement(query_name))
        .to_arrow_table()
    )


def test_landed_files_are_fully_ingested_exactly_once(
    feed, warehouse, tmp_path, run_with_a_crash
):
    write_source_file(tmp_path, "taxi_trips", awkward.ROWS_BY_SOURCE["taxi_trips"])
    warehouse["bronze_trips"].append(feed.trips)

    run_with_a_crash(
        "trip_landing",
        lambda stream_df, tables: trips.ingest_trip_files(
            stream_df, tables["bronze_trips"].read(), tables
        ),
    )

    assert_same_rows(
        warehouse["bronze_trips"].read(), query_expected_rows(feed, "bronze_trips_load")
    )


def test_streamed_silver_updates_propagate_to_facts(feed, warehouse, tmp_path):
    for fare in (12.0, 15.0):
        write_source_file(tmp_path, "taxi_trips", [make_trip(fare_amount=fare)])
        trips.upsert_silver_trips(
            feed.stream("taxi_trips"), warehouse
        ).awaitTermination()
        gold.catch_up_facts(warehouse, feed.labels, Run())

        assert values(warehouse["fact_trips"].read(), "fare_amount") == [fare]


def test_silver_upsert_keeps_greatest_version_and_counts_duplicates(
    feed, warehouse, run_with_a_crash
):
    run_with_a_crash("taxi_trips", trips.upsert_silver_trips)

    actual_df = trips.read_streamed_trips(warehouse)
    select_exprs = (
        *TRIP_KEY,
        "fare_amount",
        *LINEAGE,
        "copies",
        "dq_status = 'FAIL' AS quarantined",
    )
    assert_same_rows(
        actual_df.selectExpr(*select_exprs),
        query_expected_rows(feed, "stream_silver_trip_upsert"),
    )


def test_hourly_demand_counts_redelivered_trip_once(feed, warehouse, run_with_a_crash):
    run_with_a_crash("taxi_trips", demand.track_zone_demand)

    actual_df = demand.get_hourly_zone_demand_table(warehouse).read()
    assert_same_rows(actual_df, query_expected_rows(feed, "stream_hourly_zone_demand"))


def test_enriched_trips_are_stored_and_counted_once(feed, warehouse, run_with_a_crash):
    weather_df = observations(feed.weather)

    run_with_a_crash(
        "taxi_trips",
        lambda stream_df, tables: demand.enrich_with_weather(
            stream_df, weather_df, tables
        ),
    )

    daily_demand_df = demand.read_daily_rain_demand(warehouse)
    assert_same_rows(
        daily_demand_df, query_expected_rows(feed, "stream_weather_enrichment")
    )
    enriched_df = demand.get_trips_with_weather_table(warehouse).read()
    expected_df = feed.trips.filter("lpep_pickup_datetime IS NOT NULL")
    assert_same_rows(enriched_df.select(*expected_df.columns), expected_df)
    assert set(values(enriched_df, "weather_key")) == {None, "2026031012"}


def test_file_grades_accumulate_across_batches(feed, warehouse, run_with_a_crash):
    run_with_a_crash("taxi_trips", quality.grade_files)

    assert_same_rows(
        quality.get_file_grades_table(warehouse).read(),
        query_expected_rows(feed, "stream_file_quality"),
    )


def test_alerts_survive_a_restart(feed, warehouse, run_with_a_crash):
    run_with_a_crash("dq_results", quality.track_alerts)

    assert_same_rows(
        quality.get_open_alerts_table(warehouse).read(),
        query_expected_rows(feed, "stream_check_alerts"),
    )


def test_late_results_extend_shorten_and_end_failure_streak(feed, warehouse, tmp_path):
    def ingest_and_get_streaks(**statuses: str) -> list:
        rows = [
            result(run_id, f"2026-03-0{run_id[-1]}", status)
            for run_id, status in statuses.items()
        ]
        write_source_file(tmp_path, "dq_results", rows)
        quality.track_alerts(feed.stream("dq_results"), warehouse).awaitTermination()
        alerts_df = quality.get_open_alerts_table(warehouse).read()
        return values(alerts_df, "consecutive_failures", "day(failing_since)")

    assert ingest_and_get_streaks(day2="PASS", day4="FAIL", day7="FAIL") == [(2, 4)]
    assert ingest_and_get_streaks(day1="FAIL", day3="FAIL") == [(3, 3)]
    assert ingest_and_get_streaks(day5="WARN", day6="FAIL") == [(2, 6)]
    assert ingest_and_get_streaks(day8="PASS") == []


def test_stream_with_trigger_interval_keeps_processing_new_files(
    feed, warehouse, tmp_path
):
    write_source_file(tmp_path, "dq_results", [result("first", "2026-03-01", "FAIL")])
    query = quality.track_alerts(
        feed.stream("dq_results"), warehouse, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_source_file(
            tmp_path, "dq_results", [result("second", "2026-03-02", "FAIL")]
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(
        quality.get_open_alerts_table(warehouse).read(), "consecutive_failures"
    ) == [2]
