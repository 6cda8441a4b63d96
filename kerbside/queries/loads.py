"""Queries that validate, load and reload source files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reconciliation
from kerbside.functions.sql import to_aliased_columns
from kerbside.layers.trips import with_bronze_names
from kerbside.operators.dedupe import resolve_repeats
from kerbside.operators.joins import join_on
from kerbside.operators.merge import ACTION, preview_merge
from kerbside.operators.sieve import Sieve
from kerbside.plans import bronze, gold, restatement, silver, weather_extract
from kerbside.plans.run import Run
from kerbside.queries.derived import DerivedInputs
from kerbside.schemas import TRIP, TRIP_KEY, TRIP_SORT_KEY, subset
from kerbside.session import run_concurrently
from kerbside.sources import weather_csv, weather_responses
from kerbside.sources.inputs import Inputs
from kerbside.sources.landing import read_weather_files
from kerbside.sources.spec import TableSpec
from kerbside.sources.table import MERGE_COUNTS, Table
from kerbside.sources.warehouse import BY_PICKUP_DATE, Warehouse

_CORRECTABLE_COLUMNS = ("fare_amount", "tip_amount")
_TRIP_CHARGES_SPEC = TableSpec(
    subset(TRIP, *TRIP_KEY, *_CORRECTABLE_COLUMNS), TRIP_SORT_KEY, BY_PICKUP_DATE
)


def preload_source_check(spark: SparkSession, input_folder: str) -> DataFrame:
    """Validate the content, structure and values of every landed trip and weather file."""
    inputs = Inputs(spark, input_folder)
    inputs.verify("trip_landing", "weather_files")
    warehouse = Warehouse.scratch(spark)
    return bronze.check_sources(warehouse, inputs.landing, inputs.read("weather_files"))


def weather_response_validation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check that each weather API response has a complete hourly UTC window for all variables."""
    return weather_responses.validate_responses(
        Inputs(spark, input_folder).read("weather_responses")
    )


def weather_extract_monthly_csv(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write hourly rows from valid weather responses to monthly CSV files and read them back."""
    csv_folder = _extract_weather_csv(
        Inputs(spark, input_folder), Warehouse.scratch(spark)
    )
    return weather_extract.read_extract(spark, csv_folder)


def weather_extract_to_bronze(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the extracted CSV files into bronze and count hours per grid point and month."""
    warehouse = Warehouse.scratch(spark)
    csv_folder = _extract_weather_csv(Inputs(spark, input_folder), warehouse)
    bronze.load_weather_files(warehouse, read_weather_files(spark, csv_folder))
    hourly_weather = warehouse["bronze_grid_weather"].read()
    return hourly_weather.groupBy(
        *to_aliased_columns(latitude="double(latitude)", longitude="double(longitude)"),
        "month_text",
    ).agg(
        *to_aliased_columns(
            hours="count(*)", hours_with_temperature="count(temperature_2m)"
        )
    )


def _extract_weather_csv(inputs: Inputs, warehouse: Warehouse) -> str:
    csv_folder = f"{warehouse.path}/weather_extract"
    weather_extract.extract_months(
        warehouse, inputs.read("weather_responses"), csv_folder
    )
    return csv_folder


def bronze_trips_load(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load landed files whose names are not yet in bronze and return the bronze trips."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    bronze.adopt_trips(warehouse, inputs.trips)
    bronze.load_trip_files(warehouse, inputs.landing)
    return warehouse["bronze_trips"].read()


def bronze_weather_load(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load bronze weather as strings, using the first well-formed CSV per grid point and hour."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_weather_files(
        warehouse, Inputs(spark, input_folder).read("weather_files")
    )
    return warehouse["bronze_grid_weather"].read()


def rejected_weather_files(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the weather deliveries that the load rejects, with their malformed line counts."""
    return weather_csv.find_malformed_deliveries(
        Inputs(spark, input_folder).read("weather_files")
    )


def bronze_zones_load(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the bronze zone lookup, keeping each ID's rows from the first delivery containing it."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_zones(warehouse, Inputs(spark, input_folder).zones)
    return warehouse["bronze_zones"].read()


def trip_file_replace(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare rows and revenue per file before and after landed files replace same-named files."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    bronze.adopt_trips(warehouse, inputs.trips)
    trips_before = warehouse["bronze_trips"].read()
    bronze.reload_trip_files(warehouse, inputs.landing)
    return reconciliation.summarize_reload(
        trips_before, warehouse["bronze_trips"].read(), inputs.landing
    )


def corrected_files_restatement(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize daily fact changes after landed files replace same-named files in all layers."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    first_run = Run()
    run_concurrently(
        spark,
        partial(bronze.adopt_trips, warehouse, inputs.trips),
        partial(
            gold.upsert_dim_weather, warehouse, inputs.typed_weather, inputs.labels
        ),
    )
    silver.catch_up_trips(warehouse, first_run)
    gold.catch_up_facts(warehouse, inputs.labels, first_run)
    facts_before = warehouse["fact_trips"].read()
    restatement.restate(warehouse, inputs.landing, inputs.labels, Run())
    return reconciliation.summarize_daily_restatements(
        facts_before, warehouse["fact_trips"].read()
    )


def trip_corrections_upsert(spark: SparkSession, input_folder: str) -> DataFrame:
    """Upsert the landed trips and return each trip's fare, tip and merge action."""
    inputs = Inputs(spark, input_folder)
    return _apply_corrections(_load_charges_table(inputs), inputs)


def merge_rerun_proof(spark: SparkSession, input_folder: str) -> DataFrame:
    """Apply the same corrections twice to show whether the upsert is idempotent.

    Return the inserted, updated and unchanged row counts for each attempt.
    """
    inputs = Inputs(spark, input_folder)
    table = _load_charges_table(inputs)
    first_counts, second_counts = (
        _apply_corrections(table, inputs).agg(
            *to_aliased_columns(attempt=str(attempt), **MERGE_COUNTS)
        )
        for attempt in (1, 2)
    )
    return first_counts.union(second_counts)


def _load_charges_table(inputs: Inputs) -> Table:
    table = Warehouse.scratch(inputs.spark).table("trip_charges", _TRIP_CHARGES_SPEC)
    table.append(resolve_repeats(inputs.trips, TRIP_SORT_KEY, _CORRECTABLE_COLUMNS))
    return table


def _apply_corrections(table: Table, inputs: Inputs) -> DataFrame:
    """Upsert the landed trips and return the resulting table rows, each with its ``action``."""
    corrections = resolve_repeats(
        with_bronze_names(inputs.landing), TRIP_SORT_KEY, _CORRECTABLE_COLUMNS
    )
    key_filter = Sieve.of_rows(corrections, table.spec.hash_of(TRIP_SORT_KEY))
    actions = preview_merge(key_filter.keep(table.read()), corrections, TRIP_SORT_KEY)
    table.upsert(corrections)
    untouched = key_filter.rest(table.read()).selectExpr(
        "*", f"'untouched' AS {ACTION}"
    )
    return join_on(
        key_filter.keep(table.read()), actions, TRIP_SORT_KEY, "inner"
    ).union(untouched)
