"""Reports on trip demand by time and location, revenue, and the impact of weather."""

from datetime import date

from pyspark.sql import DataFrame

from kerbside.functions.numbers import exact_sum_or_zero, percent, sum_where
from kerbside.functions.sql import literal, to_aliased_columns
from kerbside.functions.times import (
    day_of,
    elapsed_seconds,
    truncate_to_hour,
    is_weekend,
    month_text,
    to_local,
)
from kerbside.layers.codes import decode
from kerbside.layers.fact import pickup_hour_utc
from kerbside.layers.weather import build_hourly_weather, get_observed_hours
from kerbside.layers.zones import with_borough
from kerbside.operators.joins import count_key_references, lookup_join
from kerbside.schemas import DROPOFF, PICKUP
from kerbside.settings import DEFAULTS, Settings


def compute_demand_by_hour_of_week(facts: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Count trips by borough, day of week and hour, with share and rank within the borough."""
    # The total uses the same ordering as the rank, so both share one window operator and one sort.
    rank_window = "PARTITION BY borough ORDER BY trips DESC"
    total_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        with_borough(facts, dim_zone, "pickup_location_id", "borough")
        .groupBy(
            "borough",
            *to_aliased_columns(
                day_of_week="dayofweek(pickup_date)", pickup_hour=f"hour({PICKUP})"
            ),
        )
        .agg(*to_aliased_columns(trips="count(*)"))
        .select(
            "borough",
            "day_of_week",
            "pickup_hour",
            *to_aliased_columns(
                is_weekend=is_weekend("day_of_week"),
                trips="trips",
                pct=percent("trips", f"sum(trips) OVER ({total_window})"),
                demand_rank=f"rank() OVER ({rank_window})",
            ),
        )
    )


def peak_hours(facts: DataFrame, dim_zone: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` (pickup zone, hour) pairs by trip count in each borough."""
    zone_hours = facts.groupBy(
        *to_aliased_columns(
            location_id="pickup_location_id", hour_start=truncate_to_hour(PICKUP)
        )
    ).agg(*to_aliased_columns(trips="count(*)", passengers="sum(passenger_count)"))
    rank = "row_number() OVER (PARTITION BY borough ORDER BY trips DESC, hour_start, location_id)"
    return (
        with_borough(zone_hours, dim_zone, "location_id", "borough")
        .select("borough", *to_aliased_columns(peak_rank=rank), *zone_hours.columns)
        .filter(f"peak_rank <= {top_n:d}")
    )


def compute_demand_by_weather_hour(
    facts: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hourly weather with the local day of week, local hour and trip count (0 if none)."""
    demand = facts.groupBy(
        *to_aliased_columns(hour_utc=pickup_hour_utc(settings))
    ).count()
    local_time = to_local("hour_utc", settings.time_zone)
    return (
        build_hourly_weather(weather)
        .join(demand, "hour_utc", "left")
        .selectExpr(
            "* EXCEPT (count)",
            "coalesce(count, 0) AS trips",
            f"dayofweek({day_of(local_time)}) AS day_of_week",
            f"hour({local_time}) AS local_hour",
        )
    )


def compute_demand_by_weather_condition(
    facts: DataFrame,
    weather: DataFrame,
    labels: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute demand lift per weather condition, relative to the hour-of-week average."""
    hourly_demand = compute_demand_by_weather_hour(facts, weather, settings).selectExpr(
        "weather_code",
        "trips",
        "avg(trips) OVER (PARTITION BY day_of_week, local_hour) AS norm",
    )
    return (
        decode(
            hourly_demand, labels, "weather_code", "weather_code", "weather_condition"
        )
        .groupBy("weather_condition")
        .agg(
            *to_aliased_columns(
                hours="count(*)", trips="sum(trips)", expected_trips="sum(norm)"
            )
        )
        .select("*", *to_aliased_columns(lift="try_divide(trips, expected_trips)"))
    )


def find_weather_coverage_gaps(
    facts: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find hours that have trips but no weather data, or weather data but no trips."""
    reference_counts = count_key_references(
        facts, {"pickup": pickup_hour_utc(settings)}, get_observed_hours(weather)
    )
    return reference_counts.filter("uses = 0 OR NOT listed").select(
        *to_aliased_columns(
            hour_utc="key", problem="IF(listed, 'no_trips', 'no_weather')", trips="uses"
        )
    )


def compute_revenue_by_month_and_payment(
    fact_trips: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Sum fares, tips, tolls and revenue by month and payment type.

    Only dates within the inclusive range are read from the stored fact table.
    """
    if first_date:
        fact_trips = fact_trips.filter(f"pickup_date >= {literal(first_date)}")
    if last_date:
        fact_trips = fact_trips.filter(f"pickup_date <= {literal(last_date)}")
    return fact_trips.groupBy(
        *to_aliased_columns(
            pickup_month=month_text("pickup_date"), payment_label="payment_type"
        )
    ).agg(
        *to_aliased_columns(
            trips="count(*)",
            fares=exact_sum_or_zero("fare_amount"),
            tips=exact_sum_or_zero("tip_amount"),
            tolls=exact_sum_or_zero("tolls_amount"),
            revenue=exact_sum_or_zero("total_amount"),
        )
    )


def compare_route_durations_by_rain(
    facts: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each route's trip count and exact median duration between wet and dry hours.

    ``slowdown`` is the wet-to-dry ratio of median minutes. Trips are pre-aggregated by duration in
    seconds, which reduces high-volume routes to a small histogram.
    """
    rain_flags = build_hourly_weather(weather).selectExpr("hour_utc", "rain > 0 AS wet")
    trips = facts.select(
        *to_aliased_columns(
            pu_location_id="pickup_location_id",
            do_location_id="dropoff_location_id",
            seconds=elapsed_seconds(PICKUP, DROPOFF, settings.time_zone),
            hour_utc=pickup_hour_utc(settings),
        )
    )
    median = "percentile(seconds, 0.5, count)"
    return (
        lookup_join(trips, rain_flags, ["hour_utc"], "left")
        .groupBy("pu_location_id", "do_location_id", "wet", "seconds")
        .count()
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            *to_aliased_columns(
                wet_trips=sum_where("count", "wet"),
                dry_trips=sum_where("count", "NOT wet"),
                wet_minutes=f"{median} FILTER (WHERE wet) / 60",
                dry_minutes=f"{median} FILTER (WHERE NOT wet) / 60",
            )
        )
        .selectExpr("*", "try_divide(wet_minutes, dry_minutes) AS slowdown")
    )
