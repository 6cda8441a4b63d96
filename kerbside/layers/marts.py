"""The four daily marts.

Each mart aggregates the facts before joining dimensions, so partial aggregation reduces a skewed
zone or date to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside import schemas
from kerbside.functions.numbers import exact_sum
from kerbside.functions.sql import to_aliased_columns
from kerbside.layers.codes import decode
from kerbside.layers.weather import build_daily_weather
from kerbside.layers.zones import with_borough
from kerbside.settings import DEFAULTS, Settings


def build_trip_analytics(facts_df: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, fares and miles by date, pickup zone and vendor."""
    return facts_df.groupBy(
        "pickup_date",
        *to_aliased_columns(location_id="pickup_location_id"),
        "vendor_id"
    ).agg(
        *to_aliased_columns(
            trip_count="count(*)",
            passenger_count="sum(passenger_count)",
            total_fare=exact_sum("fare_amount"),
            total_distance=exact_sum("trip_distance"),
            average_fare="avg(fare_amount)",
        )
    )


def build_weather_impact(
    facts_df: DataFrame, weather_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each pickup zone's daily average fare and distance to the city's daily weather."""
    return (
        facts_df.groupBy(
            *to_aliased_columns(
                weather_date="pickup_date", location_id="pickup_location_id"
            )
        )
        .agg(
            *to_aliased_columns(
                average_fare="avg(fare_amount)", average_distance="avg(trip_distance)"
            )
        )
        .join(
            build_daily_weather(weather_df, settings),
            expr("weather_date = local_date"),
            "left",
        )
        .select(*schemas.MART_WEATHER_IMPACT)
    )


def build_zone_performance(facts_df: DataFrame, dim_zone_df: DataFrame) -> DataFrame:
    """Aggregate daily demand and revenue per pickup zone, ranked by trips within its borough."""
    zone_daily_df = facts_df.groupBy(
        *to_aliased_columns(
            reporting_date="pickup_date", location_id="pickup_location_id"
        )
    ).agg(
        *to_aliased_columns(
            trip_count="count(*)",
            revenue=exact_sum("total_amount"),
            average_trip_distance="avg(trip_distance)",
            average_fare="avg(fare_amount)",
        )
    )
    rank_expr = (
        "rank() OVER (PARTITION BY reporting_date, borough ORDER BY trip_count DESC)"
    )
    return (
        with_borough(zone_daily_df, dim_zone_df, "location_id", "borough")
        .withColumn("borough_ranking", expr(rank_expr))
        .select(*schemas.MART_ZONE_PERFORMANCE)
    )


def build_daily_kpis(
    facts_df: DataFrame,
    weather_df: DataFrame,
    labels_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row per date with trips, revenue, averages, temperature and prevailing weather."""
    daily_df = (
        facts_df.groupBy(*to_aliased_columns(calendar_date="pickup_date"))
        .agg(
            *to_aliased_columns(
                total_trips="count(*)",
                total_revenue=exact_sum("total_amount"),
                average_fare="avg(fare_amount)",
                average_distance="avg(trip_distance)",
            )
        )
        .join(
            build_daily_weather(weather_df, settings),
            expr("calendar_date = local_date"),
            "left",
        )
    )
    labelled_df = decode(
        daily_df, labels_df, "weather_code", "prevailing_code", "weather_conditions"
    )
    return labelled_df.select(*schemas.MART_DAILY_KPIS)
