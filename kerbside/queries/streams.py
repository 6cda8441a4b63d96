"""Queries that run a stream until all available input is processed, then read its output."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.numbers import exact_sum_or_zero
from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.classify import IS_QUARANTINED
from kerbside.queries.derived import DerivedInputs
from kerbside.schemas import LINEAGE, PICKUP, TRIP_KEY
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import demand, quality, trips


def stream_bronze_trip_ingest(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stream trip files into bronze and return row count, pickup range and revenue per file."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    landing_stream = inputs.stream("trip_landing")
    trips.ingest_trip_files(landing_stream, inputs.trips, warehouse).awaitTermination()
    bronze_df = warehouse["bronze_trips"].read()
    return bronze_df.groupBy("source_file").agg(
        *to_aliased_columns(
            loaded_rows="count(*)",
            first_pickup=f"min({PICKUP})",
            last_pickup=f"max({PICKUP})",
            revenue=exact_sum_or_zero("total_amount"),
        )
    )


def stream_silver_trip_upsert(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the deduplicated streamed trips, each with the number of copies received."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    trips.upsert_silver_trips(inputs.stream("taxi_trips"), warehouse).awaitTermination()
    return trips.read_streamed_trips(warehouse).selectExpr(
        *TRIP_KEY, "fare_amount", *LINEAGE, "copies", f"{IS_QUARANTINED} AS quarantined"
    )


def stream_hourly_zone_demand(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return deduplicated trip counts and revenue per pickup hour and zone."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    demand.track_zone_demand(inputs.stream("taxi_trips"), warehouse).awaitTermination()
    return demand.get_hourly_zone_demand_table(warehouse).read()


def stream_weather_enrichment(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return daily trip counts, fares and temperatures, split by wet and dry hours."""
    inputs = DerivedInputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    bronze_stream = inputs.stream("taxi_trips")
    demand.enrich_with_weather(
        bronze_stream, inputs.typed_weather, warehouse
    ).awaitTermination()
    return demand.read_daily_rain_demand(warehouse)


def stream_file_quality(spark: SparkSession, input_folder: str) -> DataFrame:
    """Evaluate five quality checks per source file on the trip stream and return the results."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    quality.grade_files(inputs.stream("taxi_trips"), warehouse).awaitTermination()
    return quality.get_file_grades_table(warehouse).read()


def stream_check_alerts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return open alerts for checks that are still failing, with how long each has failed."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    quality.track_alerts(inputs.stream("dq_results"), warehouse).awaitTermination()
    return quality.get_open_alerts_table(warehouse).read()
