"""Verify that each estimate is within its documented error bound of the exact value."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr

from kerbside.analytics.estimates import QUANTILES, estimate_daily_distinct_trips
from kerbside.analytics.units import compute_station_ranges
from kerbside.queries import audits, monitoring
from kerbside.schemas import TRIP_KEY
from kerbside.sources.inputs import Inputs
from tests.comparing import assert_same_rows, fetch_rows
from tests.rows import values

KEY = f"({', '.join(TRIP_KEY)})"


@pytest.fixture(params=["awkward", "large"])
def folder(request, input_folder, data_root) -> str:
    return input_folder if request.param == "awkward" else str(data_root / "sf0.1")


def assert_near_quantile(
    estimate, sorted_values: list, quantile: float, tolerance: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_distinct_trips_and_routes_are_within_five_percent(spark, folder):
    exact = fetch_rows(
        folder,
        f"""SELECT lpep_pickup_datetime::DATE, count(*), count(DISTINCT {KEY}),
            count(DISTINCT (pu_location_id, do_location_id))
        FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS FIRST""",
    )

    assert values(audits.approx_daily_distinct_trips(spark, folder), "*") == [
        (
            day,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for day, row_count, *distinct_counts in exact
    ]


def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark, folder
):
    trips_df = Inputs(spark, folder).trips
    variants = (trips_df, trips_df.union(trips_df), trips_df.repartition(7))

    baseline_df, *other_dfs = (
        estimate_daily_distinct_trips(df).drop("total_rows") for df in variants
    )

    for estimates_df in other_dfs:
        assert_same_rows(estimates_df, baseline_df)


def test_temperature_unit_detection_tolerates_single_outlier(spark, folder):
    celsius_df = Inputs(spark, folder).weather
    fahrenheit_expr = expr("string(try_cast(temperature_2m AS double) * 1.8 + 32)")

    station_dfs = (celsius_df, celsius_df.withColumn("temperature_2m", fahrenheit_expr))

    assert [compute_station_ranges(df).first().verdict for df in station_dfs] == [
        "celsius",
        "fahrenheit",
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = fetch_rows(
        folder,
        """SELECT (vendor_id, measure), list(value ORDER BY value)
        FROM (SELECT vendor_id, trip_distance, fare_amount, seconds AS duration_seconds
            FROM charged_trips)
        UNPIVOT (value FOR measure IN (trip_distance, fare_amount, duration_seconds)) GROUP BY 1""",
    )
    values_by_key = dict(exact)

    estimates = audits.approx_measure_quantiles(spark, folder).collect()

    assert {row[:3] for row in estimates} == {
        (*key, q) for key in values_by_key for q in QUANTILES
    }
    for row in estimates:
        assert row.value_count == len(values_by_key[row[:2]])
        assert_near_quantile(
            row.estimate, values_by_key[row[:2]], row.quantile, tolerance=0.0002
        )


def test_overlap_estimate_has_no_false_negatives(spark, folder):
    exact = fetch_rows(
        folder,
        f"""SELECT file_path, count(*), count(known.trip)
        FROM trip_landing LEFT JOIN (SELECT DISTINCT {KEY} AS trip FROM taxi_trips) known
            ON trip IS NOT DISTINCT FROM (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
                pulocationid, dolocationid, trip_distance, total_amount)
        GROUP BY 1 ORDER BY 1""",
    )

    estimates = values(audits.approx_landing_overlap(spark, folder), "*")

    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (_, row_count, estimate), (_, _, exact_overlap) in zip(
        estimates, exact, strict=True
    ):
        assert (
            exact_overlap
            <= estimate
            <= min(row_count, exact_overlap + 3 + row_count / 100)
        )


def test_baselines_cover_every_provisional_rule(spark, folder):
    exact = fetch_rows(
        folder,
        """SELECT (layer, table_name, check_name),
            ifnull(list(failed_pct ORDER BY failed_pct) FILTER (failed_pct IS NOT NULL), [])
        FROM dq_rules LEFT JOIN dq_results USING (layer, table_name, check_name)
        WHERE rationale ^@ '[provisional]' GROUP BY 1""",
    )
    failed_pcts_by_rule = dict(exact)

    baselines = monitoring.approx_threshold_baselines(spark, folder).collect()

    assert {row[:3]: row.observations for row in baselines} == {
        k: len(v) for k, v in exact
    }
    for row in baselines:
        if row.observations:
            assert_near_quantile(
                row.median_pct, failed_pcts_by_rule[row[:3]], 0.5, tolerance=0.005
            )
            assert_near_quantile(
                row.p95_pct, failed_pcts_by_rule[row[:3]], 0.95, tolerance=0.005
            )
        else:
            assert row.median_pct is None and row.p95_pct is None
