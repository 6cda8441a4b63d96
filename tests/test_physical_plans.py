"""Test the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql import DataFrame

from kerbside.layers import fact, trips, weather
from kerbside.operators.merge import merge
from kerbside.plans.quality import get_input_tables
from kerbside.quality.suite import Suite
from kerbside.quality.suites import bronze_trips
from kerbside.queries import audits, monitoring, silver, travel
from tests.comparing import assert_same_rows
from tests.rows import parse_timestamp


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_all_row_checks_share_one_scan(inputs, plan_of):
    row_checks = Suite("bronze", bronze_trips.CHECK_GROUPS[:1])

    plan = plan_of(row_checks.run(get_input_tables(inputs)))

    assert len(list(row_checks.checks())) == 39
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_trips_are_partially_deduplicated_before_single_shuffle(inputs, plan_of):
    _, pre_shuffle_plan = plan_of(trips.clean_trips(inputs.trips)).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_trip_validity_filters_are_pushed_down(inputs, plan_of):
    plan = plan_of(trips.get_valid_versions(inputs.trips), "formatted")

    assert "LessThanOrEqual(pu_location_id,265)" in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2009-01-01" in plan


def test_outlier_dates_pushes_down_weather_date_range_filter(
    spark, input_folder, plan_of
):
    plan = plan_of(audits.trip_outlier_dates(spark, input_folder), "formatted")
    assert "PushedFilters: [Or(LessThan(lpep_pickup_datetime" in plan


def test_report_prunes_unused_columns(spark, input_folder, plan_of):
    plan = plan_of(audits.trip_month_mismatch(spark, input_folder), "formatted")
    assert (
        "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,source_file:string>"
        in plan
    )


def test_borough_lookups_use_broadcast_joins(spark, input_folder, plan_of):
    plan = plan_of(travel.borough_flow_matrix(spark, input_folder))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_hour_of_week_share_and_rank_use_one_sort(spark, input_folder, plan_of):
    plan = plan_of(travel.demand_by_hour_of_week(spark, input_folder))
    assert plan.count("Sort [borough") == 1


def test_check_history_is_shuffled_once_by_day(spark, input_folder, plan_of):
    trend_df = monitoring.dq_check_trend(spark, input_folder)
    trend_df.collect()

    plan = plan_of(trend_df).partition("== Initial Plan ==")[0]

    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "_period" in plan.partition("FileScan")[0].rpartition("Exchange")[2]


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_code_and_weather_lookups_use_broadcast_joins(inputs, plan_of):
    hours_df = weather.get_observed_hours(weather.observations(inputs.weather))
    valid_df = trips.get_valid_trips(inputs.trips)

    plan = plan_of(
        fact.build_trip_facts(
            valid_df, hours_df, inputs.labels, parse_timestamp("2026-06-01")
        )
    )

    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan


def test_merge_limits_rows_per_key_before_shuffle(inputs, plan_of):
    plan = plan_of(merge(inputs.zones, inputs.zones, ["location_id"]))

    assert plan.count("Exchange") == 2
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        audits.trip_merge_key_conflicts,
        audits.duplicate_rows_by_file,
        silver.trip_quarantine,
    ],
)
def test_prefilter_join_is_skipped_above_broadcast_limit(
    spark, input_folder, plan_of, monkeypatch, query
):
    prefiltered_df = query(spark, input_folder)
    monkeypatch.setattr("kerbside.operators.joins.MAX_BROADCAST_BYTES", 0)

    unfiltered_df = query(spark, input_folder)

    assert "Join" in plan_of(prefiltered_df) and "Join" not in plan_of(unfiltered_df)
    assert_same_rows(unfiltered_df, prefiltered_df)
