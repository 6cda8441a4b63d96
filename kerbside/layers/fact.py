"""The trip fact table."""

from datetime import datetime

from pyspark.sql import DataFrame

from kerbside.functions.keys import surrogate_key
from kerbside.functions.sql import literal, to_aliased_columns
from kerbside.functions.times import (
    day_of,
    elapsed_seconds,
    from_epoch_hours,
    hour_key,
    to_epoch_seconds,
)
from kerbside.layers.codes import decode
from kerbside.operators.joins import lookup_join
from kerbside.schemas import DROPOFF, FACT_TRIPS, PICKUP, TRIP, TRIP_KEY, subset
from kerbside.settings import DEFAULTS, Settings

TRIP_HASH = surrogate_key(subset(TRIP, *TRIP_KEY))

FACT_COLUMN_RENAMES = {
    "pu_location_id": "pickup_location_id",
    "do_location_id": "dropoff_location_id",
    "payment_type": "payment_type_id",
    "trip_type": "trip_type_id",
}

# Maps each code set to its (code column, label column) in the fact table.
DECODED_COLUMNS = {
    "vendor": ("vendor_id", "vendor_name"),
    "payment_type": ("payment_type_id", "payment_type"),
    "ratecode": ("ratecode_id", "ratecode_description"),
    "trip_type": ("trip_type_id", "trip_type_description"),
}


def pickup_hour_utc(settings: Settings) -> str:
    """Return SQL for a trip's UTC pickup hour, the join key for weather."""
    return from_epoch_hours(
        f"floor({to_epoch_seconds(PICKUP, settings.time_zone)} / 3600)"
    )


def elapsed_minutes(settings: Settings) -> str:
    """Return SQL for a trip's duration in minutes, accounting for DST transitions."""
    return f"({elapsed_seconds(PICKUP, DROPOFF, settings.time_zone)} / 60)"


def build_base_facts(valid_trips_df: DataFrame) -> DataFrame:
    """Apply fact column names to valid trips and add their dates, without labels or keys.

    Marts and reports need only these columns, so they accept this result or the stored table.
    """
    return valid_trips_df.withColumnsRenamed(FACT_COLUMN_RENAMES).selectExpr(
        "*", f"{day_of(PICKUP)} AS pickup_date", f"{day_of(DROPOFF)} AS dropoff_date"
    )


def build_trip_facts(
    valid_trips_df: DataFrame,
    weather_hours_df: DataFrame,
    labels_df: DataFrame,
    created_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one fact per valid trip, left-joined to the distinct weather hours on ``hour_utc``."""
    derived_cols = to_aliased_columns(
        trip_key=TRIP_HASH,
        trip_duration_minutes=f"round({elapsed_minutes(settings)}, 2)",
        hour_utc=pickup_hour_utc(settings),
        created_at=literal(created_at),
    )
    facts_df = build_base_facts(valid_trips_df.select("*", *derived_cols))
    for code_set, (code_col, label_col) in DECODED_COLUMNS.items():
        facts_df = decode(facts_df, labels_df, code_set, code_col, label_col)
    weather_keys_df = weather_hours_df.select(
        "hour_utc", *to_aliased_columns(weather_key=hour_key("hour_utc"))
    )
    return lookup_join(facts_df, weather_keys_df, ["hour_utc"], "left").selectExpr(
        *FACT_TRIPS
    )
