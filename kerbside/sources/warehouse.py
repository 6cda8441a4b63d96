"""Catalog of warehouse tables, with their keys and partitioning."""

from pyspark.sql import SparkSession

from kerbside import schemas
from kerbside.functions.text import extract_month_or_default
from kerbside.functions.times import day_of, truncate_to_month
from kerbside.session import configure_task_limits, scratch_path
from kerbside.sources.spec import Partitioning, TableSpec
from kerbside.sources.table import Table

# The pickup time is part of the trip key, so all versions of a trip are in the same date partition.
BY_PICKUP_DATE = Partitioning(
    "pickup_date", "date", day_of(schemas.PICKUP), gather=True
)
BY_FILE_MONTH = Partitioning(
    "file_month", "string", extract_month_or_default("source_file")
)


def partition_by_month(time_column: str) -> Partitioning:
    """Partition a table by the month of a date or timestamp column."""
    return Partitioning("month_start", "date", truncate_to_month(time_column))


TABLES = {
    "bronze_trips": TableSpec(schemas.BRONZE_TRIPS, partitioning=BY_FILE_MONTH),
    "bronze_zones": TableSpec(schemas.BRONZE_ZONES),
    "bronze_weather": TableSpec(schemas.BRONZE_WEATHER),
    "bronze_grid_weather": TableSpec(
        schemas.BRONZE_GRID_WEATHER,
        schemas.GRID_HOUR_KEY,
        Partitioning("date_month", "string", extract_month_or_default("date_text")),
    ),
    "silver_trips": TableSpec(
        schemas.SILVER_TRIPS,
        schemas.TRIP_SORT_KEY,
        BY_PICKUP_DATE,
        schemas.TRIP_LOCATOR,
    ),
    "cleaned_files": TableSpec({"source_file": "string", "row_count": "bigint"}),
    "stale_dates": TableSpec({"pickup_date": "date"}),
    "stale_trips": TableSpec({"pickup_date": "date", "trip_hash": "bigint"}),
    "silver_zones": TableSpec(schemas.SILVER_ZONES, ("location_id",)),
    "silver_weather": TableSpec(schemas.SILVER_WEATHER, ("date_text",)),
    "dim_date": TableSpec(schemas.DIM_DATE, ("date_key",)),
    "dim_zone": TableSpec(schemas.DIM_ZONE, ("location_id",)),
    "dim_weather": TableSpec(schemas.DIM_WEATHER, ("weather_key",)),
    "fact_trips": TableSpec(
        schemas.FACT_TRIPS, ("trip_key",), BY_PICKUP_DATE, schemas.TRIP_LOCATOR
    ),
    "mart_trip_analytics": TableSpec(schemas.MART_TRIP_ANALYTICS),
    "mart_weather_impact": TableSpec(schemas.MART_WEATHER_IMPACT),
    "mart_zone_performance": TableSpec(schemas.MART_ZONE_PERFORMANCE),
    "mart_daily_kpis": TableSpec(schemas.MART_DAILY_KPIS),
    "dq_results": TableSpec(
        schemas.DQ_RESULTS, partitioning=partition_by_month("run_ts")
    ),
    "dq_run_log": TableSpec(schemas.DQ_RUN_LOG, schemas.RUN_KEY),
    "dq_rules": TableSpec(schemas.DQ_RULES, schemas.CHECK_KEY),
    "source_checks": TableSpec(schemas.SOURCE_CHECKS, ("source", "file_id")),
    "rejected_weather_files": TableSpec(
        schemas.REJECTED_WEATHER_FILES, ("delivery_id",)
    ),
    "rejected_weather_responses": TableSpec(
        schemas.REJECTED_WEATHER_RESPONSES, ("response_id",)
    ),
}

STALE_TRIP_HASH = TABLES["fact_trips"].hash_of(schemas.TRIP_LOCATOR)


class Warehouse:
    """Tables under one root directory. Access those in ``TABLES`` by name: ``warehouse["dim_date"]``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        configure_task_limits(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._opened: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark))

    def __getitem__(self, name: str) -> Table:
        return self.table(name, TABLES[name])

    def table(self, name: str, spec: TableSpec) -> Table:
        """Open a table with an explicit spec, such as a job-specific table not in ``TABLES``."""
        if name not in self._opened:
            self._opened[name] = Table(self.spark, f"{self.path}/{name}", spec)
        return self._opened[name]

    def create_tables(self) -> None:
        """Create any missing tables in ``TABLES`` and validate the schemas of existing ones."""
        for name in TABLES:
            self[name].create()
