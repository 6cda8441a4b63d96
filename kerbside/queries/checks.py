"""Queries that run groups of data quality checks without persisting the results."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sql import literals
from kerbside.layers.trips import get_valid_trips
from kerbside.layers.weather import clean_weather
from kerbside.layers.zones import clean_zones
from kerbside.plans.gold import upsert_dimensions
from kerbside.plans.quality import get_input_tables
from kerbside.plans.run import Run
from kerbside.quality.checks import Check
from kerbside.quality.suite import GRADE_COLUMNS, Suite, Tables
from kerbside.quality.suites import (
    BRONZE,
    GOLD,
    SILVER,
    bronze_trips,
    silver_trips,
    weather,
    zones,
)
from kerbside.queries.derived import DerivedInputs
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import Warehouse

_SILVER_WEATHER_CHECKS = SILVER.only(
    silver_weather=[
        "one_row_per_hour",
        "temperature_parsed",
        "rain_parsed",
        "wind_speed_parsed",
        "visibility_parsed",
        "weather_code_parsed",
        "description_known_for_code",
        "hour_within_covered_months",
        "all_expected_days_present",
    ]
)

_KEY_CHECKS = ["key_not_null", "key_unique"]
_DIMENSION_CHECKS = GOLD.only(
    dim_date=[*_KEY_CHECKS, "key_matches_full_date", "is_weekend_matches_day_of_week"],
    dim_weather=[*_KEY_CHECKS, "key_matches_timestamp", "hour_temp_within_day_range"],
    dim_zone=[*_KEY_CHECKS, "borough_not_blank", "lookup_has_265_zones"],
)


def _build_bronze_suite(table: str, checks: Iterable[Check]) -> Suite:
    return BRONZE.only(**{table: [check.name for check in checks]})


def _run_suite(suite: Suite, tables: Tables, empty_passes: bool = True) -> DataFrame:
    results = replace(suite, empty_passes=empty_passes).run(tables)
    return results.select("check_name", *GRADE_COLUMNS)


def _get_bronze_tables(spark: SparkSession, input_folder: str) -> Tables:
    return get_input_tables(Inputs(spark, input_folder))


def checks_trip_completeness(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that bronze has trips and that their required and lineage columns are populated."""
    suite = _build_bronze_suite(bronze_trips.TABLE, bronze_trips.COMPLETENESS_CHECKS)
    return _run_suite(
        suite, _get_bronze_tables(spark, input_folder), empty_passes=False
    )


def checks_trip_validity(spark: SparkSession, input_folder: str) -> DataFrame:
    """Validate bronze trips against ranges, code lists and the month in the source file name."""
    suite = _build_bronze_suite(bronze_trips.TABLE, bronze_trips.VALIDITY_CHECKS)
    return _run_suite(suite, _get_bronze_tables(spark, input_folder))


def checks_trip_consistency(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check bronze trips for internal consistency and exact duplicates."""
    checks = (*bronze_trips.CONSISTENCY_CHECKS, bronze_trips.NO_EXACT_DUPLICATES)
    return _run_suite(
        _build_bronze_suite(bronze_trips.TABLE, checks),
        _get_bronze_tables(spark, input_folder),
    )


def checks_trip_charges(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that each vendor's totals reconcile and that fares, tips and speeds are plausible."""
    suite = _build_bronze_suite(bronze_trips.TABLE, bronze_trips.CHARGE_CHECKS)
    return _run_suite(suite, _get_bronze_tables(spark, input_folder))


def checks_load_fidelity(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that bronze contains every landed file, with matching row counts and no added nulls."""
    suite = _build_bronze_suite(bronze_trips.TABLE, bronze_trips.FIDELITY_CHECKS)
    return _run_suite(suite, _get_bronze_tables(spark, input_folder))


def checks_zone_lookup(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check the raw zone lookup's completeness, IDs, labels, required zones and duplicate names."""
    return _run_suite(
        Suite("bronze", zones.BRONZE_PROBES), _get_bronze_tables(spark, input_folder)
    )


def checks_weather_text(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check each bronze weather column for missing and unparseable values."""
    suite = _build_bronze_suite(weather.BRONZE_TABLE, weather.TEXT_CHECKS.values())
    map_entries = ", ".join(
        f"'{check.name}', array({literals(check_key)})"
        for check_key, check in weather.TEXT_CHECKS.items()
    )
    return (
        _run_suite(suite, _get_bronze_tables(spark, input_folder))
        .selectExpr(f"map({map_entries})[check_name] AS subject", *GRADE_COLUMNS)
        .selectExpr(
            "subject[0] AS column_name", "subject[1] AS check_name", *GRADE_COLUMNS
        )
    )


def checks_weather_values(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check bronze weather ranges, codes, month labels, out-of-range hours and lineage."""
    suite = _build_bronze_suite(weather.BRONZE_TABLE, weather.VALUE_CHECKS)
    return _run_suite(suite, _get_bronze_tables(spark, input_folder))


def checks_silver_weather(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that silver weather has one row per hour, parsed measures and no missing days."""
    inputs = Inputs(spark, input_folder)
    dataframes = {
        "silver_weather": clean_weather(inputs.weather, inputs.labels),
        "code_labels": inputs.labels,
    }
    return _run_suite(_SILVER_WEATHER_CHECKS, Tables.of(dataframes))


def checks_join_coverage(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check valid trips for unmatched zone and weather hour join keys before gold is built."""
    inputs = DerivedInputs(spark, input_folder)
    dataframes = {
        "silver_trips": get_valid_trips(inputs.trips),
        "silver_zones": clean_zones(inputs.zones),
        "silver_weather": inputs.typed_weather,
    }
    check_names = [
        check.name
        for check in (*bronze_trips.LOOKUP_CHECKS, silver_trips.HOUR_HAS_WEATHER)
    ]
    return _run_suite(SILVER.only(silver_trips=check_names), Tables.of(dataframes))


def checks_classification_audit(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that archived statuses match their issues and all invalid trips are quarantined."""
    tables = Tables.of(
        {"silver_trips": Inputs(spark, input_folder).read("archived_trips")}
    )
    return _run_suite(silver_trips.STANDALONE_AUDIT, tables).drop(
        "failed_pct", "threshold_pct"
    )


def checks_gold_dimensions(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write the three dimension tables, then check their keys and derived columns."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    silver_zones = clean_zones(inputs.zones)
    upsert_dimensions(
        warehouse,
        inputs.trips,
        inputs.typed_weather,
        silver_zones,
        inputs.labels,
        Run(),
    )
    suite = replace(_DIMENSION_CHECKS, empty_passes=True)
    results = suite.run(get_input_tables(inputs, warehouse))
    return results.select(
        "table_name", "check_name", "failed_rows", "total_rows", "status"
    )
