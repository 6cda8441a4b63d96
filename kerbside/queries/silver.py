"""Queries over the cleaned silver tables and their quarantined records."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import profiles
from kerbside.layers import trips, weather
from kerbside.operators import classify
from kerbside.plans import silver
from kerbside.plans.run import Run
from kerbside.schemas import BRONZE_TRIPS, TRIP_KEY
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import Warehouse


def silver_trips_clean(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load and return the deduplicated, repaired silver trips with a quarantine flag."""
    warehouse = Warehouse.scratch(spark)
    silver.upsert_trips(warehouse, Inputs(spark, input_folder).trips, Run())
    silver.publish_trip_views(warehouse)
    silver_df = warehouse["silver_trips"].read()
    return silver_df.selectExpr(
        *BRONZE_TRIPS, f"{classify.IS_QUARANTINED} AS quarantined"
    )


def silver_weather_clean(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load and return silver weather: one typed, decoded and classified row per ``date_text``."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    silver.upsert_weather(warehouse, inputs.weather, inputs.labels, Run())
    return warehouse["silver_weather"].read().drop("qc_error_descriptions", "silver_at")


def silver_weather_months(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count cleaned weather rows per month, with observed and expected hours."""
    inputs = Inputs(spark, input_folder)
    return weather.count_rows_by_month(
        weather.clean_weather(inputs.weather, inputs.labels)
    )


def silver_zones_refresh(spark: SparkSession, input_folder: str) -> DataFrame:
    """Refresh and return the silver zone lookup: the latest row per zone, with strings trimmed."""
    warehouse = Warehouse.scratch(spark)
    silver.refresh_zones(warehouse, Inputs(spark, input_folder).zones, Run())
    return warehouse["silver_zones"].read().drop("silver_at")


def trip_issue_classification(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each raw trip with its row-level rule violations and data quality status."""
    classified_df = classify.classify(
        Inputs(spark, input_folder).trips, trips.build_row_rules()
    )
    return classified_df.selectExpr(
        *TRIP_KEY,
        "fare_amount",
        "source_file",
        "qc_error_descriptions AS issues",
        "dq_status",
    )


def trip_quarantine(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the quarantined trips excluded from gold, with failure reasons and lineage."""
    return trips.get_quarantined_trips(Inputs(spark, input_folder).trips).select(
        *TRIP_KEY, "fare_amount", "source_file", "ingestion_time", "fail_reasons"
    )


def silver_status_shares(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize cleaned trips and revenue by data quality status."""
    return profiles.compute_status_distribution(
        trips.clean_trips(Inputs(spark, input_folder).trips)
    )


def silver_quarantine_reasons(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize quarantined trips by reason, including how many fail for that reason alone."""
    return profiles.summarize_quarantine_reasons(
        trips.get_quarantined_trips(Inputs(spark, input_folder).trips)
    )


def archive_unclassified_trips(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return archived trips that appear in neither the valid nor the quarantine view."""
    unclassified_df = classify.filter_unclassified(
        Inputs(spark, input_folder).read("archived_trips")
    )
    return unclassified_df.select(*TRIP_KEY, "dq_status", "source_file", "silver_at")
