"""Schemas of all sources and stored tables, as ordered mappings from column name to SQL type.

All timestamps are ``timestamp_ntz``. Pickup and dropoff are in local time; all others are UTC.
"""

from pyspark.sql import DataFrame

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def subset(schema: Schema, *names: str) -> Schema:
    """Select columns from a schema, in the order given."""
    return {name: schema[name] for name in names}


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast and order columns to match ``schema``. Extra columns are dropped; missing ones raise."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


# Trips

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

TRIP: Schema = {
    "vendor_id": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecode_id": "int",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "int",
    "trip_type": "int",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}

# Meter records have no trip ID, so these seven columns form the natural key.
TRIP_KEY = (
    "vendor_id",
    PICKUP,
    DROPOFF,
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "total_amount",
)

# The trip key with its most selective column first, for faster sorting.
TRIP_SORT_KEY = (PICKUP, *(name for name in TRIP_KEY if name != PICKUP))

# The key columns that are unchanged in every layer. Nearly, but not strictly, unique per trip.
TRIP_LOCATOR = ("vendor_id", PICKUP, DROPOFF)

# Source trip files differ from bronze in four column names and four integers stored as doubles.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "vendorid",
    "ratecode_id": "ratecodeid",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
}
SOURCE_DOUBLE_COLUMNS = ("ratecode_id", "passenger_count", "payment_type", "trip_type")

TRIP_FILE: Schema = {
    SOURCE_COLUMN_NAMES.get(name, name): (
        "double" if name in SOURCE_DOUBLE_COLUMNS else sql_type
    )
    for name, sql_type in TRIP.items()
}
TRIP_LANDING: Schema = {
    "file_path": "string",
    "landed_at": "timestamp_ntz",
    **TRIP_FILE,
}

LINEAGE: Schema = {"ingestion_time": "timestamp_ntz", "source_file": "string"}
BRONZE_TRIPS: Schema = TRIP | LINEAGE

CLASSIFICATION: Schema = {
    "qc_error_descriptions": "array<string>",
    "dq_status": "string",
}
CLEANED_AT: Schema = {"silver_at": "timestamp_ntz"}

# The columns that cleaning may change. Silver keeps their original values in ``raw_values``.
REPAIRABLE: Schema = subset(
    TRIP,
    "ratecode_id",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
SILVER_TRIPS: Schema = {
    **BRONZE_TRIPS,
    **CLASSIFICATION,
    **CLEANED_AT,
    "raw_values": f"struct<{to_ddl(REPAIRABLE)}>",
}
ARCHIVED_TRIPS: Schema = {
    **subset(TRIP, *TRIP_KEY, "fare_amount"),
    **CLASSIFICATION,
    **LINEAGE,
    **CLEANED_AT,
}

FACT_CORE: Schema = {
    "trip_key": "string",
    "pickup_date": "date",
    "dropoff_date": "date",
    "weather_key": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "trip_duration_minutes": "double",
    "trip_distance": "double",
    "vendor_id": "int",
    "vendor_name": "string",
    "payment_type_id": "int",
    "payment_type": "string",
    "ratecode_id": "int",
    "ratecode_description": "string",
    "trip_type_id": "int",
    "trip_type_description": "string",
    "fare_amount": "double",
    "total_amount": "double",
}
FACT_TRIPS: Schema = {
    **FACT_CORE,
    **subset(
        SILVER_TRIPS,
        "passenger_count",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "cbd_congestion_fee",
        "store_and_fwd_flag",
        "qc_error_descriptions",
    ),
    "created_at": "timestamp_ntz",
}

# Zones, code lookups and the date dimension

DIM_ZONE: Schema = {
    "location_id": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
BRONZE_ZONES: Schema = DIM_ZONE | LINEAGE
SILVER_ZONES: Schema = (
    DIM_ZONE | subset(LINEAGE, "source_file", "ingestion_time") | CLEANED_AT
)

CODE_LABELS: Schema = {"code_set": "string", "code": "int", "label": "string"}

DIM_DATE: Schema = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
}

# Weather

# The weather service's hourly variables, in source file column order.
MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "precipitation_probability",
    "rain",
    "weather_code",
    "cloud_cover",
    "visibility",
    "wind_speed_10m",
    "wind_gusts_10m",
)

WEATHER_RESPONSES: Schema = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "start_date": "date",
    "end_date": "date",
    "utc_offset_seconds": "int",
    "time_start": "bigint",
    "time_end": "bigint",
    "interval_seconds": "int",
    **dict.fromkeys(MEASURES, "array<double>"),
}
WEATHER_CSV: Schema = dict.fromkeys(
    ("date", *MEASURES, "month", "latitude", "longitude", "source_series"), "string"
)
WEATHER_FILES: Schema = {
    "delivery_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "csv_text": "string",
}

WEATHER_LINEAGE: Schema = {
    "ingestion_timestamp": "timestamp_ntz",
    "source_file_month": "string",
}
STATION_CSV: Schema = dict.fromkeys(("date_text", *MEASURES, "month_text"), "string")
BRONZE_WEATHER: Schema = STATION_CSV | WEATHER_LINEAGE
BRONZE_GRID_WEATHER: Schema = {
    "latitude": "string",
    "longitude": "string",
    **BRONZE_WEATHER,
}
GRID_HOUR_KEY = ("date_text", "latitude", "longitude")

SILVER_WEATHER: Schema = {
    "date_text": "string",
    "weather_hour": "timestamp_ntz",
    "temperature_2m": "double",
    "apparent_temperature": "double",
    "precipitation_probability": "double",
    "rain": "double",
    "weather_code": "int",
    "weather_description": "string",
    "cloud_cover": "double",
    "visibility": "double",
    "wind_speed_10m": "double",
    "wind_gusts_10m": "double",
    "month_text": "string",
    **WEATHER_LINEAGE,
    **CLASSIFICATION,
    **CLEANED_AT,
}
DIM_WEATHER: Schema = {
    "weather_key": "string",
    "weather_date": "date",
    "weather_timestamp": "timestamp_ntz",
    "temp_max_c": "double",
    "temp_min_c": "double",
    "temp_avg_c": "double",
    "feels_like_avg_c": "double",
    "precipitation_mm": "double",
    "rain_hours": "int",
    "wind_speed": "double",
    "wind_gust": "double",
    "weather_code": "int",
    "weather_condition": "string",
}

# Marts

MART_TRIP_ANALYTICS: Schema = {
    "pickup_date": "date",
    "location_id": "bigint",
    "vendor_id": "int",
    "trip_count": "bigint",
    "passenger_count": "bigint",
    "total_fare": "double",
    "total_distance": "double",
    "average_fare": "double",
}
MART_WEATHER_IMPACT: Schema = {
    "weather_date": "date",
    "location_id": "bigint",
    "average_temperature": "double",
    "precipitation_probability": "double",
    "rain": "double",
    "average_fare": "double",
    "average_distance": "double",
}
MART_ZONE_PERFORMANCE: Schema = {
    "reporting_date": "date",
    "location_id": "bigint",
    "borough": "string",
    "trip_count": "bigint",
    "revenue": "double",
    "average_trip_distance": "double",
    "average_fare": "double",
    "borough_ranking": "int",
}
MART_DAILY_KPIS: Schema = {
    "calendar_date": "date",
    "total_trips": "bigint",
    "total_revenue": "double",
    "average_fare": "double",
    "average_distance": "double",
    "average_temperature": "double",
    "weather_conditions": "string",
}

# Data quality

RUN_KEY = ("run_id", "layer")
CHECK_KEY = ("layer", "table_name", "check_name")

DQ_RESULTS: Schema = {
    "run_id": "string",
    "run_ts": "timestamp_ntz",
    "layer": "string",
    "table_name": "string",
    "check_category": "string",
    "check_name": "string",
    "failed_rows": "bigint",
    "total_rows": "bigint",
    "failed_pct": "double",
    "threshold_pct": "double",
    "status": "string",
}
DQ_RUN_LOG: Schema = {
    "run_id": "string",
    "layer": "string",
    "run_ts": "timestamp_ntz",
    "tables_checked": "bigint",
    "checks_run": "bigint",
    "checks_passed": "bigint",
    "checks_warned": "bigint",
    "checks_failed": "bigint",
    "overall_status": "string",
}
DQ_RULES: Schema = {
    "layer": "string",
    "table_name": "string",
    "check_category": "string",
    "check_name": "string",
    "threshold_pct": "double",
    "rule_description": "string",
    "rationale": "string",
    "silver_action": "string",
    "blocking": "boolean",
    "denominator_scope": "string",
}
SOURCE_CHECKS: Schema = {
    "source": "string",
    "file_id": "string",
    "data_rows": "bigint",
    "bad_rows": "bigint",
    "verdict": "string",
}
REJECTED_WEATHER_FILES: Schema = {
    "delivery_id": "bigint",
    "file_name": "string",
    "data_rows": "bigint",
    "bad_rows": "bigint",
}
REJECTED_WEATHER_RESPONSES: Schema = {"response_id": "bigint", "verdict": "string"}
