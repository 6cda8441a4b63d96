"""Full and monthly incremental pipeline runs, and per-layer data quality gates."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.layers.zones import clean_zones
from kerbside.plans import full_run, gold, monthly, silver
from kerbside.plans.quality import (
    check_layer,
    build_referential_report,
    get_input_tables,
)
from kerbside.plans.run import Run
from kerbside.quality.checks import ADVISORY, Check
from kerbside.quality.history import with_blocking_flag
from kerbside.quality.suite import Suite
from kerbside.quality.suites import BRONZE, GOLD, SILVER
from kerbside.queries.derived import DerivedInputs
from kerbside.session import run_concurrently, scratch_path
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import Warehouse


def _advisory_unless_blocking(check: Check) -> Check:
    return check if check.policy.blocking else replace(check, policy=ADVISORY)


# The minimal set of checks per layer needed for a quick go/no-go decision.
_ON_EVERY_TABLE = ["table_not_empty", "source_file_recorded"]
BRONZE_ESSENTIALS = BRONZE.only(
    taxi_trips=[
        *_ON_EVERY_TABLE,
        "pickup_datetime_not_null",
        "dropoff_datetime_not_null",
        "pickup_zone_not_null",
        "dropoff_zone_not_null",
        "trip_distance_not_negative",
        "passenger_count_not_negative",
        "pickup_zone_exists_in_lookup",
        "dropoff_zone_exists_in_lookup",
    ],
    taxi_zones=[*_ON_EVERY_TABLE, "location_id_not_null", "location_id_unique"],
    weather_hourly=[
        *_ON_EVERY_TABLE,
        "date_not_null",
        "date_parses",
        "one_row_per_hour",
    ],
)
SILVER_ESSENTIALS = SILVER.only(
    silver_trips=[
        "rows_reconcile_with_bronze",
        "revenue_preserved",
        "every_bronze_file_present",
        "dedup_removal_rate",
        "quarantine_rate_within_limit",
    ],
    silver_zones=["lookup_has_265_zones"],
)
GOLD_ESSENTIALS = GOLD.only(
    fact_trips=[
        "one_row_per_trip_key",
        "rows_reconcile_with_silver",
        "revenue_preserved",
        "pickup_zone_resolves",
        "dropoff_zone_resolves",
        "pickup_date_resolves",
        "dropoff_date_resolves",
        "trips_with_unmatched_pickup_zone",
        "trips_without_weather",
        "weather_hours_used_by_a_trip",
    ]
).revised(_advisory_unless_blocking)


def medallion_full_run(spark: SparkSession, input_folder: str) -> DataFrame:
    """Build and check all layers with report-only gates, and return each table's row count."""
    warehouse = full_run.run_all_layers(spark, input_folder, scratch_path(spark), Run())
    return full_run.row_counts(warehouse)


def full_quality_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return every check result from a full run, with a flag for blocking checks."""
    warehouse = full_run.run_all_layers(spark, input_folder, scratch_path(spark), Run())
    results_df = warehouse["dq_results"].read().drop("run_id", "run_ts")
    return with_blocking_flag(results_df, warehouse["dq_rules"].read())


def monthly_incremental_run(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load trips incrementally by file month and report silver and fact table growth."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    gold.upsert_dim_weather(warehouse, inputs.typed_weather, inputs.labels)
    return monthly.load_all_months(warehouse, inputs.trips, inputs.labels, Run())


def bronze_quality_run(spark: SparkSession, input_folder: str) -> DataFrame:
    """Run and record the essential bronze checks, returning results and the gate verdict."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    results_df = _run_layer_checks(BRONZE_ESSENTIALS, inputs, warehouse, Run())
    return results_df.select(
        "table_name", "check_name", "failed_rows", "status", "verdict"
    )


def silver_quality_run(spark: SparkSession, input_folder: str) -> DataFrame:
    """Reconcile stored silver with bronze, returning the recorded results and gate verdict."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    run = Run()
    run_concurrently(
        spark,
        partial(silver.upsert_trips, warehouse, inputs.trips, run),
        partial(silver.refresh_zones, warehouse, inputs.zones, run),
    )
    return _run_layer_checks(SILVER_ESSENTIALS, inputs, warehouse, run).select(
        "check_name", "failed_rows", "total_rows", "threshold_pct", "status", "verdict"
    )


def gold_quality_run(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check fact grain, revenue and foreign keys, returning recorded results and gate verdict."""
    inputs = DerivedInputs(spark, input_folder)
    run = Run()
    results_df = _run_layer_checks(
        GOLD_ESSENTIALS, inputs, _build_star_schema(inputs, run), run
    )
    return results_df.select(
        "check_name", "failed_rows", "total_rows", "status", "verdict"
    )


def gold_referential_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Report referential integrity between the stored fact and dimension tables."""
    return build_referential_report(
        _build_star_schema(DerivedInputs(spark, input_folder), Run())
    )


def _build_star_schema(inputs: DerivedInputs, run: Run) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    dimension_sources = (inputs.trips, inputs.typed_weather, clean_zones(inputs.zones))
    run_concurrently(
        inputs.spark,
        partial(silver.upsert_trips, warehouse, inputs.trips, run),
        partial(
            gold.upsert_dimensions, warehouse, *dimension_sources, inputs.labels, run
        ),
    )
    gold.refresh_facts(warehouse, inputs.labels, run)
    return warehouse


def _run_layer_checks(
    suite: Suite, inputs: Inputs, warehouse: Warehouse, run: Run
) -> DataFrame:
    tables = get_input_tables(inputs, warehouse)
    return check_layer(warehouse, replace(suite, empty_passes=True), tables, run)
