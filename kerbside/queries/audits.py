"""Queries for data profiling, reconciliation, and anomaly and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import (
    anomalies,
    demand,
    duplicates,
    estimates,
    profiles,
    reconciliation,
    units,
)
from kerbside.layers.trips import clean_trips
from kerbside.operators.classify import filter_quarantined
from kerbside.operators.profile import profile_columns
from kerbside.queries.derived import DerivedInputs
from kerbside.sources import weather_csv
from kerbside.sources.inputs import Inputs


def zone_lookup_profile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile the raw lookup: size, nulls, duplicate IDs, label counts and the first zone names."""
    return profiles.profile_zone_lookup(Inputs(spark, input_folder).zones)


def trip_column_profile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile each bronze trip column: nulls, exact distinct count and numeric range."""
    return profile_columns(Inputs(spark, input_folder).trips)


def trip_code_distribution(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return value counts and labels for the coded trip columns."""
    inputs = Inputs(spark, input_folder)
    return profiles.compute_code_distribution(inputs.trips, inputs.labels)


def vendor_reporting_conventions(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile how each vendor calculates totals and populates the dispatch fields, by month."""
    return profiles.profile_vendor_conventions(Inputs(spark, input_folder).trips)


def trip_month_mismatch(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the actual pickup months found in each file month."""
    return profiles.profile_pickup_months_by_file_month(
        Inputs(spark, input_folder).trips
    )


def archive_status_shares(spark: SparkSession, input_folder: str) -> DataFrame:
    """Aggregate archived trips and revenue by stored status."""
    return profiles.compute_status_distribution(
        Inputs(spark, input_folder).read("archived_trips")
    )


def quarantine_reason_counts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize the recorded quarantine reasons for archived trips."""
    archived_trips = Inputs(spark, input_folder).read("archived_trips")
    return profiles.summarize_quarantine_reasons(filter_quarantined(archived_trips))


def weather_unit_verdict(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute each grid point's measure ranges and infer whether it uses Celsius or Fahrenheit."""
    return units.compute_grid_point_ranges(
        Inputs(spark, input_folder).read("weather_responses")
    )


def station_measure_ranges(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute the station's time span and measure ranges, and infer whether it uses Celsius."""
    return units.compute_station_ranges(Inputs(spark, input_folder).weather)


def landed_file_inventory(spark: SparkSession, input_folder: str) -> DataFrame:
    """Classify each landed trip file as not loaded, loaded, or changed since it was loaded."""
    inputs = Inputs(spark, input_folder)
    return reconciliation.reconcile_landed_files(inputs.landing, inputs.trips)


def layer_reconciliation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Reconcile each file's rows and revenue as dropped, quarantined or in the fact table."""
    bronze = Inputs(spark, input_folder).trips
    return reconciliation.reconcile_rows_by_file(bronze, clean_trips(bronze))


def frozen_landing_diff(spark: SparkSession, input_folder: str) -> DataFrame:
    """Classify each weather delivery as new, duplicate or changed.

    Each delivery is compared with the first one that has the same file name.
    """
    return reconciliation.detect_delivery_changes(
        Inputs(spark, input_folder).read("weather_files")
    )


def zone_reference_gaps(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find zone IDs missing from the lookup, with the affected trips, and unused zones."""
    inputs = Inputs(spark, input_folder)
    return reconciliation.find_unmatched_zones(inputs.trips, inputs.zones)


def weather_coverage_gaps(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find hours with trips but no weather data, or with weather data but no trips."""
    inputs = DerivedInputs(spark, input_folder)
    return demand.find_weather_coverage_gaps(inputs.facts, inputs.typed_weather)


def weather_series_gaps(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find the gaps in each grid point's landed hourly time series."""
    deliveries = Inputs(spark, input_folder).read("weather_files")
    return anomalies.find_weather_series_gaps(
        weather_csv.parse_well_formed_lines(deliveries)
    )


def trip_outlier_dates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find pickup dates outside the weather date range, with an example file for each."""
    inputs = DerivedInputs(spark, input_folder)
    return anomalies.find_dates_outside_weather_range(
        clean_trips(inputs.trips), inputs.typed_weather
    )


def clock_change_trips(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find trips that span a daylight saving time (DST) transition."""
    return anomalies.find_dst_transition_trips(Inputs(spark, input_folder).trips)


def instant_fare_clusters(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find recurring high fares on zero-distance trips that last under a minute."""
    return anomalies.find_instant_fare_clusters(Inputs(spark, input_folder).trips)


def distance_outlier_fences(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute trip distance outlier thresholds per pickup zone after trimming extreme values."""
    return anomalies.compute_distance_outlier_thresholds(
        Inputs(spark, input_folder).trips
    )


def trip_merge_key_conflicts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find trip keys that would break a merge, as harmless duplicates or conflicting versions."""
    return duplicates.find_merge_key_conflicts(Inputs(spark, input_folder).trips)


def duplicate_rows_by_file(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count each file's exact duplicates, both within the file and against earlier files."""
    return duplicates.count_duplicates_by_file(Inputs(spark, input_folder).trips)


def resent_trip_chains(spark: SparkSession, input_folder: str) -> DataFrame:
    """Group near-duplicate trips that a meter resent with clock drift."""
    return duplicates.group_near_duplicate_trips(Inputs(spark, input_folder).trips)


def approx_daily_distinct_trips(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate distinct trips and routes per day to detect duplicate loads."""
    return estimates.estimate_daily_distinct_trips(Inputs(spark, input_folder).trips)


def approx_measure_quantiles(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of distance, fare and duration per vendor."""
    return estimates.estimate_measure_quantiles(Inputs(spark, input_folder).trips)


def approx_landing_overlap(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate an upper bound on how many rows of each landed file are already in bronze."""
    inputs = Inputs(spark, input_folder)
    return estimates.estimate_landing_overlap(inputs.landing, inputs.trips)
