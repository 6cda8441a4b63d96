"""Analytical queries on trip demand, origin-destination flows and fares."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import demand, flows, models
from kerbside.queries.derived import DerivedInputs

# Train the models on March and April, and hold out May for evaluation.
TRAIN_FROM = datetime(2026, 3, 1)
PREDICT_FROM = datetime(2026, 5, 1)
PREDICT_UNTIL = datetime(2026, 6, 1)


def demand_by_hour_of_week(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count trips by borough, weekday and hour, with each time slot's share and rank."""
    inputs = DerivedInputs(spark, input_folder)
    return demand.compute_demand_by_hour_of_week(inputs.facts, inputs.dim_zone)


def peak_zone_hours(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the ten busiest (pickup zone, hour) pairs in each borough."""
    inputs = DerivedInputs(spark, input_folder)
    return demand.peak_hours(inputs.facts, inputs.dim_zone)


def weather_condition_demand(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare trip counts in each weather condition with the hour-of-week baseline."""
    inputs = DerivedInputs(spark, input_folder)
    return demand.compute_demand_by_weather_condition(
        inputs.facts, inputs.typed_weather, inputs.labels
    )


def borough_flow_matrix(spark: SparkSession, input_folder: str) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by origin and destination borough."""
    inputs = DerivedInputs(spark, input_folder)
    return flows.compute_borough_flows(inputs.facts, inputs.dim_zone)


def zone_activity_ranking(spark: SparkSession, input_folder: str) -> DataFrame:
    """Rank zones by pickups and dropoffs, with net flow and most frequent destination."""
    inputs = DerivedInputs(spark, input_folder)
    return flows.rank_zones_by_activity(inputs.facts, inputs.dim_zone)


def zone_flow_rank(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip flow graph."""
    return flows.compute_zone_page_rank(DerivedInputs(spark, input_folder).facts)


def learned_fare_estimate(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train a fare model and return the held-out metered trips with their predicted fares."""
    trips_df = DerivedInputs(spark, input_folder).trips
    return models.estimate_fares(trips_df, TRAIN_FROM, PREDICT_FROM, PREDICT_UNTIL)


def learned_weather_demand(spark: SparkSession, input_folder: str) -> DataFrame:
    """Predict held-out hourly trip counts from calendar and weather features, with actuals."""
    inputs = DerivedInputs(spark, input_folder)
    return models.predict_hourly_demand(
        inputs.facts, inputs.typed_weather, PREDICT_FROM
    )


def learned_zone_segments(spark: SparkSession, input_folder: str) -> DataFrame:
    """Cluster pickup zones into four segments by their time-of-day demand profile."""
    return models.segment_zones(DerivedInputs(spark, input_folder).facts)


def rain_route_slowdown(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare each route's median trip duration between wet and dry hours."""
    inputs = DerivedInputs(spark, input_folder)
    return demand.compare_route_durations_by_rain(inputs.facts, inputs.typed_weather)
