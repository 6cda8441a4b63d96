"""Streaming demand metrics computed from bronze trips."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.numbers import to_cents, exact_sum_or_zero
from kerbside.functions.sql import case_when, to_aliased_columns
from kerbside.functions.times import day_of, hour_key, truncate_to_hour
from kerbside.layers.fact import pickup_hour_utc
from kerbside.layers.trips import filter_valid_keys
from kerbside.layers.weather import build_hourly_weather
from kerbside.operators.joins import join_on, lookup_join
from kerbside.schemas import BRONZE_TRIPS, PICKUP, TRIP, TRIP_SORT_KEY, subset
from kerbside.session import materialize
from kerbside.settings import DEFAULTS, Settings
from kerbside.sources.spec import TableSpec
from kerbside.sources.table import Table
from kerbside.sources.versions import MicroBatch
from kerbside.sources.warehouse import (
    BY_FILE_MONTH,
    BY_PICKUP_DATE,
    Warehouse,
    partition_by_month,
)
from kerbside.streaming.runner import merge_increments, start

_SEEN_TRIPS = TableSpec(subset(TRIP, *TRIP_SORT_KEY), TRIP_SORT_KEY, BY_PICKUP_DATE)

_ZONE_HOURS = TableSpec(
    {
        "hour_start": "timestamp_ntz",
        "location_id": "bigint",
        "trips": "bigint",
        "revenue": "double",
    },
    key=("hour_start", "location_id"),
    partitioning=partition_by_month("hour_start"),
)

_TRIPS_WITH_WEATHER = TableSpec(
    BRONZE_TRIPS
    | {"weather_key": "string", "rain_state": "string", "temperature_2m": "double"},
    partitioning=BY_FILE_MONTH,
)

# Store counts and sums in hundredths rather than averages, so batches add up exactly in any order.
_RAIN_AGGREGATIONS = {
    "trips": "count(*)",
    "fare_sum": f"sum({to_cents('fare_amount')})",
    "fare_count": "count(fare_amount)",
    "temperature_sum": f"sum({to_cents('temperature_2m')})",
    "temperature_count": "count(temperature_2m)",
}
_DAILY_RAIN_TOTALS = TableSpec(
    {
        "pickup_date": "date",
        "rain_state": "string",
        **{
            name: "double" if name.endswith("_sum") else "bigint"
            for name in _RAIN_AGGREGATIONS
        },
    },
    key=("pickup_date", "rain_state"),
)


def get_hourly_zone_demand_table(warehouse: Warehouse) -> Table:
    """Return the table of trip counts and revenue per pickup hour and zone."""
    return warehouse.table("hourly_zone_demand", _ZONE_HOURS)


def track_zone_demand(
    bronze: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a stream that aggregates deduplicated trips into the ``hourly_zone_demand`` table.

    Each micro-batch adds only previously unseen trips to the totals. Their keys are committed
    last, so a batch retried after a failure identifies the same trips as new.
    """
    seen_trips_table = warehouse.table("seen_trips", _SEEN_TRIPS)
    aggregations = {"trips": "sum(trips)", "revenue": exact_sum_or_zero("revenue")}

    def process_batch(keys_df: DataFrame, batch: MicroBatch) -> None:
        seen_df = seen_trips_table.matching(keys_df)
        new_trips_df = materialize(
            join_on(keys_df.distinct(), seen_df, TRIP_SORT_KEY, "left_anti")
        )
        increments_df = new_trips_df.selectExpr(
            truncate_to_hour(PICKUP), "pu_location_id", "1L", "total_amount"
        )
        merge_increments(
            get_hourly_zone_demand_table(warehouse),
            increments_df.toDF(*_ZONE_HOURS.schema),
            batch,
            **aggregations,
        )
        seen_trips_table.append(new_trips_df, batch)

    valid_df = filter_valid_keys(bronze, settings).filter("source_file IS NOT NULL")
    return start(
        valid_df.select(*TRIP_SORT_KEY),
        warehouse,
        "hourly_zone_demand",
        process_batch,
        interval,
    )


def get_trips_with_weather_table(warehouse: Warehouse) -> Table:
    """Return the table of streamed trips with a pickup time, enriched with that hour's weather."""
    return warehouse.table("trips_with_weather", _TRIPS_WITH_WEATHER)


def _get_rain_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("daily_rain_totals", _DAILY_RAIN_TOTALS)


def read_daily_rain_demand(warehouse: Warehouse) -> DataFrame:
    """Return the trip count, average fare and average temperature per date and rain state.

    The rain state is ``wet``, ``dry`` or ``unknown``, based on the pickup hour's weather.
    """
    average_exprs = {
        f"average_{name}": f"try_divide({name}_sum, 100 * {name}_count)"
        for name in ("fare", "temperature")
    }
    return (
        _get_rain_totals_table(warehouse)
        .read()
        .select(*_DAILY_RAIN_TOTALS.key, "trips", *to_aliased_columns(**average_exprs))
    )


def enrich_with_weather(
    bronze: DataFrame,
    weather_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a stream that joins trips to typed weather data by pickup hour.

    It updates the ``trips_with_weather`` table and the totals used by :func:`read_daily_rain_demand`.
    """
    hourly_weather_df = build_hourly_weather(weather_df).select(
        "hour_utc",
        "rain",
        "temperature_2m",
        *to_aliased_columns(weather_key=hour_key("hour_utc")),
    )
    rain_state_expr = case_when(
        {"wet": "rain > 0", "dry": "rain <= 0"}, otherwise="unknown"
    )
    aggregations = {name: f"sum({name})" for name in _RAIN_AGGREGATIONS}

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        enriched_df = lookup_join(
            batch_df, hourly_weather_df, ["hour_utc"], "left"
        ).select(
            "*",
            *to_aliased_columns(pickup_date=day_of(PICKUP), rain_state=rain_state_expr),
        )
        get_trips_with_weather_table(warehouse).append(enriched_df, batch)
        increments_df = enriched_df.groupBy(*_DAILY_RAIN_TOTALS.key).agg(
            *to_aliased_columns(**_RAIN_AGGREGATIONS)
        )
        merge_increments(
            _get_rain_totals_table(warehouse), increments_df, batch, **aggregations
        )

    trips_df = bronze.filter(f"{PICKUP} IS NOT NULL").select(
        "*", *to_aliased_columns(hour_utc=pickup_hour_utc(settings))
    )
    return start(trips_df, warehouse, "weather_enrichment", process_batch, interval)
