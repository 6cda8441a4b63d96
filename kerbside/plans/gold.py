"""Gold layer jobs that refresh the star schema and the marts."""

from functools import partial

from pyspark.sql import DataFrame

from kerbside.errors import CalendarError
from kerbside.functions.sql import to_aliased_columns
from kerbside.layers import marts
from kerbside.layers.dates import calendar_bounds, calendar_summary, date_dimension
from kerbside.layers.fact import pickup_hour_utc, build_trip_facts
from kerbside.layers.weather import build_weather_dimension
from kerbside.layers.zones import build_zone_dimension
from kerbside.operators.classify import filter_valid
from kerbside.operators.joins import dimension_join
from kerbside.operators.sieve import Sieve
from kerbside.plans.run import Run
from kerbside.session import run_concurrently
from kerbside.sources.parquet import Partitions
from kerbside.sources.warehouse import BY_PICKUP_DATE, STALE_TRIP_HASH, Warehouse

_INSERT_ONLY_COLUMNS = ["created_at"]


def upsert_dim_date(
    warehouse: Warehouse, trips: DataFrame, weather: DataFrame, run: Run
) -> None:
    """Extend ``dim_date`` to cover all trip and weather dates and check for gaps and duplicates."""
    table = warehouse["dim_date"]
    required_range = calendar_bounds(trips, weather, run.settings).select(
        "date_from", "date_to"
    )
    existing_dates = table.read().selectExpr(
        "full_date AS date_from", "full_date AS date_to"
    )
    bounds = (
        required_range.union(existing_dates)
        .selectExpr("min(date_from)", "max(date_to)")
        .first()
    )
    table.upsert(date_dimension(warehouse.spark, bounds, run.settings))
    summary = calendar_summary(table.read()).first()
    if summary.missing_days or summary.repeated_days:
        raise CalendarError(
            f"{table.path} misses {summary.missing_days} days and repeats {summary.repeated_days}"
        )


def upsert_dim_weather(
    warehouse: Warehouse, weather: DataFrame, labels: DataFrame
) -> None:
    """Upsert typed or silver hourly weather into ``dim_weather``."""
    warehouse["dim_weather"].upsert(build_weather_dimension(weather, labels))


def upsert_dim_zone(warehouse: Warehouse, silver_zones: DataFrame) -> None:
    """Upsert zone labels, retaining zones removed from the lookup as facts may reference them."""
    warehouse["dim_zone"].upsert(build_zone_dimension(silver_zones))


def upsert_dimensions(
    warehouse: Warehouse,
    trips: DataFrame,
    weather: DataFrame,
    silver_zones: DataFrame,
    labels: DataFrame,
    run: Run,
) -> None:
    """Upsert the date, weather and zone dimensions concurrently."""
    run_concurrently(
        warehouse.spark,
        partial(upsert_dim_date, warehouse, trips, weather, run),
        partial(upsert_dim_weather, warehouse, weather, labels),
        partial(upsert_dim_zone, warehouse, silver_zones),
    )


def upsert_facts(
    warehouse: Warehouse,
    valid_trips: DataFrame,
    weather_hours: DataFrame,
    labels: DataFrame,
    run: Run,
) -> None:
    """Upsert all valid trips into ``fact_trips``, preserving ``created_at``. Deletes no rows."""
    facts = build_trip_facts(
        valid_trips, weather_hours, labels, run.started_at, run.settings
    )
    warehouse["fact_trips"].reload(
        facts, keep=_INSERT_ONLY_COLUMNS, delete_missing=False
    )


def refresh_facts(
    warehouse: Warehouse,
    labels: DataFrame,
    run: Run,
    dates: Partitions = None,
    within: Sieve | None = None,
) -> None:
    """Sync ``fact_trips`` with the valid silver trips for the given pickup dates (default: all).

    Facts are rebuilt with the current labels and weather, and only changed rows are written.
    ``within`` restricts the refresh to trips that pass the filter.
    """
    trips = filter_valid(warehouse["silver_trips"].read(dates))
    if within:
        trips = within.keep(trips)
    facts = build_trip_facts(
        trips, _read_weather_hours(warehouse), labels, run.started_at, run.settings
    )
    warehouse["fact_trips"].reload(
        facts,
        _INSERT_ONLY_COLUMNS,
        delete_missing=True,
        partitions=dates,
        within=within,
        gathered=True,
    )


def catch_up_facts(warehouse: Warehouse, labels: DataFrame, run: Run) -> None:
    """Incrementally refresh facts affected by silver trip changes or late-arriving weather."""
    stale_dates = warehouse["stale_dates"]
    stale_trips = warehouse["stale_trips"]
    if warehouse["fact_trips"].is_empty():
        refresh_facts(warehouse, labels, run)
    else:
        trips = stale_trips.read().union(_find_late_weather_matches(warehouse, run))
        full_refresh_dates = _collect_pickup_dates(stale_dates.read())
        if partial_refresh_dates := _collect_pickup_dates(trips) - full_refresh_dates:
            stale_filter = Sieve.of(
                trips.select("trip_hash"),
                STALE_TRIP_HASH,
                BY_PICKUP_DATE.among(full_refresh_dates),
            )
            refresh_facts(
                warehouse,
                labels,
                run,
                full_refresh_dates | partial_refresh_dates,
                stale_filter,
            )
        elif full_refresh_dates:
            refresh_facts(warehouse, labels, run, full_refresh_dates)
    stale_dates.clear()
    stale_trips.clear()


def _find_late_weather_matches(warehouse: Warehouse, run: Run) -> DataFrame:
    facts_without_weather = warehouse["fact_trips"].read().filter("weather_key IS NULL")
    pickup_hours = facts_without_weather.select(
        "pickup_date",
        *to_aliased_columns(
            trip_hash=STALE_TRIP_HASH, hour_utc=pickup_hour_utc(run.settings)
        ),
    )
    matched = dimension_join(
        pickup_hours, _read_weather_hours(warehouse), ["hour_utc"], "left_semi"
    )
    return matched.drop("hour_utc")


def _collect_pickup_dates(df: DataFrame) -> set[str | None]:
    return {
        date for (date,) in df.selectExpr("string(pickup_date)").distinct().collect()
    }


def _read_weather_hours(warehouse: Warehouse) -> DataFrame:
    return warehouse["dim_weather"].read().selectExpr("weather_timestamp AS hour_utc")


def refresh_marts(warehouse: Warehouse, labels: DataFrame, run: Run) -> None:
    """Rebuild the four marts from the stored star schema."""
    facts = warehouse["fact_trips"].read()
    weather = warehouse["silver_weather"].read()
    marts_by_name = {
        "mart_trip_analytics": marts.build_trip_analytics(facts),
        "mart_weather_impact": marts.build_weather_impact(facts, weather, run.settings),
        "mart_zone_performance": marts.build_zone_performance(
            facts, warehouse["dim_zone"].read()
        ),
        "mart_daily_kpis": marts.build_daily_kpis(facts, weather, labels, run.settings),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse[name].overwrite, df) for name, df in marts_by_name.items()),
    )
