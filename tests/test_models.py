"""Evaluate the models against simple baselines on a held-out month."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbside.analytics import models
from kerbside.errors import KerbsideError
from kerbside.layers.fact import build_base_facts
from kerbside.queries import travel
from kerbside.queries.derived import DerivedInputs
from kerbside.queries.travel import PREDICT_FROM, PREDICT_UNTIL, TRAIN_FROM
from tests.comparing import assert_same_rows, fetch_rows
from tests.rows import bronze_trips, make_trip, values

FARE_EXAMPLES_SQL = """(
    SELECT DISTINCT lpep_pickup_datetime AS pickup, lpep_dropoff_datetime, pu_location_id,
        do_location_id, trip_distance, fare_amount
    FROM charged_trips
    WHERE vendor_id IN (1, 2) AND ratecode_id = 1 AND trip_distance > 0 AND trip_distance < 100
        AND fare_amount > 0 AND fare_amount < 500 AND seconds BETWEEN 60 AND 10800
        AND year(pickup) = 2026
)"""


@pytest.fixture(params=["awkward", "large"])
def folder(request, input_folder, data_root) -> str:
    return input_folder if request.param == "awkward" else str(data_root / "sf0.1")


def test_fare_mae_is_at_most_a_quarter_of_median_baseline(spark, folder):
    [(median,)] = fetch_rows(
        folder,
        f"SELECT median(fare_amount) FROM {FARE_EXAMPLES_SQL} WHERE month(pickup) IN (3, 4)",
    )
    holdout_rows = fetch_rows(
        folder, f"FROM {FARE_EXAMPLES_SQL} WHERE month(pickup) = 5"
    )

    estimates = travel.learned_fare_estimate(spark, folder).collect()

    assert len(estimates) == len(holdout_rows) and {
        row[:6] for row in estimates
    } == set(holdout_rows)
    actual, predicted = np.array([row[5:] for row in estimates]).T
    assert (predicted >= 0).all()
    assert np.abs(actual - predicted).mean() <= np.abs(actual - median).mean() / 4


def test_holdout_fares_do_not_leak_into_fare_predictions(inputs):
    def predict(trips_df):
        estimates_df = models.estimate_fares(
            trips_df, TRAIN_FROM, PREDICT_FROM, PREDICT_UNTIL
        )
        return estimates_df.drop("fare_amount").distinct()

    halved_fare_expr = "IF(month(lpep_pickup_datetime) = 5 AND fare_amount < 500, 0.5, 1) * fare_amount"
    modified_df = inputs.trips.withColumn("fare_amount", expr(halved_fare_expr))
    assert_same_rows(predict(modified_df), predict(inputs.trips))


def test_holdout_trips_do_not_leak_into_demand_predictions(spark, input_folder):
    inputs = DerivedInputs(spark, input_folder)

    def predict(facts_df):
        return models.predict_hourly_demand(
            facts_df, inputs.typed_weather, PREDICT_FROM
        ).drop("trips")

    assert_same_rows(
        predict(inputs.facts.filter("month(pickup_date) != 5")), predict(inputs.facts)
    )


def test_demand_predictions_are_robust_to_outlier_hour(spark, input_folder):
    inputs = DerivedInputs(spark, input_folder)
    surge_df = spark.range(2_000).selectExpr("TIMESTAMP_NTZ '2026-04-14 18:00:00'")
    pickups_df = inputs.facts.select("lpep_pickup_datetime").union(surge_df)

    predictions_df = models.predict_hourly_demand(
        pickups_df, inputs.typed_weather, PREDICT_FROM
    )

    [(max_predicted, max_actual)] = values(
        predictions_df, "max(predicted_trips)", "max(trips)"
    )
    assert max_predicted < max_actual


def test_estimate_fares_raises_without_training_data(spark):
    with pytest.raises(KerbsideError, match="no metered trips"):
        models.estimate_fares(bronze_trips(), TRAIN_FROM, PREDICT_FROM, PREDICT_UNTIL)


@pytest.mark.parametrize("peak_hours", [[], [7, 7], [7, 7, 9], [7] * 9 + [8, 9, 10]])
def test_few_distinct_profiles_get_one_segment_each(spark, peak_hours):
    rows = [
        make_trip(f"2026-03-10 {hour:02}:00:00", pu_location_id=zone)
        for zone, hour in enumerate(peak_hours, start=1)
    ]

    segments_df = models.segment_zones(
        build_base_facts(bronze_trips(*rows)), min_trips=1
    )

    assert set(values(segments_df, "segment", "centre_distance")) == {
        (segment, 0.0) for segment in range(len(set(peak_hours)))
    }
