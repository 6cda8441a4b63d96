"""Queries for the gold star schema and data marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.demand import compute_revenue_by_month_and_payment
from kerbside.functions.sql import literal
from kerbside.layers import dates, marts
from kerbside.layers.fact import FACT_COLUMN_RENAMES
from kerbside.layers.trips import get_valid_trips
from kerbside.layers.weather import observations, get_observed_hours
from kerbside.layers.zones import clean_zones
from kerbside.operators.dedupe import resolve_repeats
from kerbside.operators.sieve import sparse_left_join
from kerbside.plans import gold
from kerbside.plans.run import Run
from kerbside.queries.derived import DerivedInputs
from kerbside.schemas import FACT_CORE, TRIP_KEY
from kerbside.sources.warehouse import Warehouse

# Start times of the two runs in ``fact_upsert_keep_created_at``.
FIRST_RUN_AT = datetime(2026, 5, 1)
SECOND_RUN_AT = datetime(2026, 7, 1)


def calendar_bounds_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Report trip and weather date ranges, the required calendar span and whether it is allowed."""
    inputs = DerivedInputs(spark, input_folder)
    return dates.calendar_bounds(inputs.trips, inputs.typed_weather)


def gold_dim_date(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the date dimension: every day from the first to the last trip or weather date."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    gold.upsert_dim_date(warehouse, inputs.trips, inputs.typed_weather, Run())
    return warehouse["dim_date"].read()


def calendar_verification(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize the date dimension: size, date range, and missing, duplicate and weekend days."""
    return dates.calendar_summary(gold_dim_date(spark, input_folder))


def calendar_weekday_counts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count date dimension rows by day of week, showing which two are flagged as the weekend."""
    return dates.weekday_counts(gold_dim_date(spark, input_folder))


def gold_dim_weather(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the weather dimension, with one keyed row per observed UTC hour."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    gold.upsert_dim_weather(warehouse, inputs.typed_weather, inputs.labels)
    return warehouse["dim_weather"].read()


def gold_dim_zone(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the zone dimension, with unknown labels normalized to a single value."""
    warehouse = Warehouse.scratch(spark)
    gold.upsert_dim_zone(
        warehouse, clean_zones(DerivedInputs(spark, input_folder).zones)
    )
    return warehouse["dim_zone"].read()


def gold_fact_trips(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the fact table and return its keys, actual duration, labels and amounts."""
    return _build_fact_table(DerivedInputs(spark, input_folder)).select(*FACT_CORE)


def fact_period_revenue_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Aggregate the fact table's fares, tips, tolls and revenue by month and payment method."""
    return compute_revenue_by_month_and_payment(
        _build_fact_table(DerivedInputs(spark, input_folder))
    )


def fact_upsert_keep_created_at(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the facts after two upserts, the first excluding late-arriving trips and weather."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    initial_trips = inputs.trips.filter(f"ingestion_time < {literal(FIRST_RUN_AT)}")
    initial_weather = inputs.weather.filter(
        f"ingestion_timestamp < {literal(FIRST_RUN_AT)}"
    )
    initial_facts = _upsert_facts(
        warehouse,
        initial_trips,
        initial_weather,
        inputs.labels,
        Run(started_at=FIRST_RUN_AT),
    )
    updated_facts = _upsert_facts(
        warehouse,
        inputs.trips,
        inputs.weather,
        inputs.labels,
        Run(started_at=SECOND_RUN_AT),
    )
    missing_weather = initial_facts.filter("weather_key IS NULL").selectExpr(
        "trip_key", "true AS lacked"
    )
    return sparse_left_join(updated_facts, missing_weather, ["trip_key"]).selectExpr(
        *(f"{FACT_COLUMN_RENAMES.get(name, name)} AS {name}" for name in TRIP_KEY),
        "fare_amount",
        "weather_key",
        "created_at",
        "lacked IS NOT NULL AND weather_key IS NOT NULL AS weather_repaired",
    )


def _build_fact_table(inputs: DerivedInputs) -> DataFrame:
    warehouse = Warehouse.scratch(inputs.spark)
    return _upsert_facts(warehouse, inputs.trips, inputs.weather, inputs.labels, Run())


def _upsert_facts(
    warehouse: Warehouse,
    trips: DataFrame,
    weather: DataFrame,
    labels: DataFrame,
    run: Run,
) -> DataFrame:
    observed_hours = get_observed_hours(observations(weather))
    gold.upsert_facts(
        warehouse,
        get_valid_trips(trips, choose=resolve_repeats),
        observed_hours,
        labels,
        run,
    )
    return warehouse["fact_trips"].read()


def mart_trip_analytics(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the mart of trips, passengers, fares and miles by date, pickup zone and vendor."""
    mart = marts.build_trip_analytics(DerivedInputs(spark, input_folder).facts)
    return _write_and_read_mart("mart_trip_analytics", mart)


def mart_weather_impact(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the mart of daily fares and distances per pickup zone, joined with weather."""
    inputs = DerivedInputs(spark, input_folder)
    mart = marts.build_weather_impact(inputs.facts, inputs.typed_weather)
    return _write_and_read_mart("mart_weather_impact", mart)


def mart_zone_performance(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the mart of daily demand and revenue per pickup zone, ranked within borough."""
    inputs = DerivedInputs(spark, input_folder)
    mart = marts.build_zone_performance(inputs.facts, inputs.dim_zone)
    return _write_and_read_mart("mart_zone_performance", mart)


def mart_daily_kpis(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the KPI mart, with one row per day: trips, revenue, averages and weather."""
    inputs = DerivedInputs(spark, input_folder)
    mart = marts.build_daily_kpis(inputs.facts, inputs.typed_weather, inputs.labels)
    return _write_and_read_mart("mart_daily_kpis", mart)


def _write_and_read_mart(name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession)[name]
    table.overwrite(df)
    return table.read()
