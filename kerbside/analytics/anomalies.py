"""Odd times, fares and distances, and holes in the weather series."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import to_cents
from kerbside.functions.sql import literal, to_aliased_columns, struct
from kerbside.functions.text import parse_utc_timestamp
from kerbside.functions.times import (
    day_of,
    from_epoch_hours,
    to_epoch_hours,
    seconds_between,
    to_utc,
)
from kerbside.layers.codes import is_valid_zone_id
from kerbside.layers.dates import weather_range
from kerbside.layers.trips import IS_INSTANT_FARE, WALL_CLOCK_SECONDS
from kerbside.schemas import DROPOFF, PICKUP, TRIP_KEY
from kerbside.settings import DEFAULTS, Settings


def find_dst_transition_trips(
    trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The pairs of times between which the clocks changed, so that subtracting them misleads."""
    timed = trips.select(
        PICKUP,
        DROPOFF,
        *to_aliased_columns(
            pickup_utc=to_utc(PICKUP, settings.time_zone),
            dropoff_utc=to_utc(DROPOFF, settings.time_zone),
            wall_seconds=WALL_CLOCK_SECONDS,
            elapsed_seconds=seconds_between("pickup_utc", "dropoff_utc"),
        ),
    )
    return (
        timed.filter("wall_seconds != elapsed_seconds")
        .groupBy(*timed.columns)
        .agg(*to_aliased_columns(trips="count(*)"))
    )


def find_instant_fare_clusters(bronze: DataFrame) -> DataFrame:
    """Large fares that recur on trips without distance and under a minute."""
    return (
        bronze.filter(IS_INSTANT_FARE)
        .groupBy("fare_amount")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                trips=f"count(DISTINCT {struct(TRIP_KEY)})",
                pickup_zones="count(DISTINCT pu_location_id)",
                average_seconds=f"avg({WALL_CLOCK_SECONDS})",
                first_pickup=f"min({PICKUP})",
                last_pickup=f"max({PICKUP})",
            )
        )
    )


def find_dates_outside_weather_range(
    silver: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The pickup dates before or after the weather series, which stretch the calendar."""
    first, last = map(literal, weather_range(weather, settings).first())
    # Constant bounds on the pickup itself reach the scan, even through a deduplication.
    outside = (
        f"{PICKUP} < CAST({first} AS timestamp_ntz)"
        f" OR {PICKUP} >= CAST(date_add({last}, 1) AS timestamp_ntz)"
    )
    return (
        silver.filter(outside)
        .groupBy(*to_aliased_columns(pickup_date=day_of(PICKUP)))
        .agg(*to_aliased_columns(trips="count(*)", example_file="min(source_file)"))
    )


def compute_distance_outlier_thresholds(
    bronze: DataFrame, deviations: float = 4.0
) -> DataFrame:
    """Per pickup zone, trim distances above mean plus ``deviations`` until none is left above.

    Trimming always leaves a prefix of the sorted distances, so running sums over each zone's
    histogram give the fence of every state that it could reach, and no job has to iterate.
    Dropping values more than one deviation above the mean only lowers the fence, so trimming
    ends at the longest prefix that lies within its own fence. A zone's histogram has one row per
    hundredth of a mile that occurs, however many trips the zone has.
    """
    if deviations < 1:
        raise ValueError(
            "the fence must lie at least one standard deviation above the mean"
        )
    upward = "OVER (PARTITION BY location_id ORDER BY distance)"
    spread = "sqrt(greatest(kept * squares - total * total, 0))"
    prefixes = (
        bronze.filter(f"{is_valid_zone_id('pu_location_id')} AND trip_distance > 0")
        .groupBy(
            *to_aliased_columns(
                location_id="pu_location_id", distance=to_cents("trip_distance")
            )
        )
        .count()
        # Measured from the shortest distance, equal distances have a spread of exactly zero.
        .select("*", *to_aliased_columns(shortest=f"min(distance) {upward}"))
        .select(
            "*",
            *to_aliased_columns(
                kept=f"sum(count) {upward}",
                total=f"sum(count * (distance - shortest)) {upward}",
                squares=f"sum(count * pow(distance - shortest, 2)) {upward}",
            ),
        )
        .select(
            "*",
            *to_aliased_columns(
                mean="shortest + total / kept",
                fence=f"shortest + (total + {deviations} * {spread}) / kept",
            ),
        )
    )
    settled = (
        "max(IF(distance <= fence, distance, NULL)) OVER (PARTITION BY location_id)"
    )
    # Going down the dropped distances, a new pass starts at the first one within the last fence.
    passes = """aggregate(
        sort_array(collect_list(struct(distance, fence)) FILTER (WHERE distance > settled), false),
        struct(double('inf') AS fence, 0 AS passes),
        (state, top) -> IF(top.distance > state.fence, state,
                           struct(top.fence AS fence, state.passes + 1 AS passes))
    ).passes"""
    return (
        prefixes.select("*", *to_aliased_columns(settled=settled))
        .filter("distance >= settled")
        .groupBy("location_id")
        .agg(
            *to_aliased_columns(
                kept_rows="min(kept)",
                dropped_rows="max(kept) - min(kept)",
                rounds=passes,
                raw_mean="max_by(mean, distance) / 100",
                trimmed_mean="min_by(mean, distance) / 100",
                max_kept="min(distance) / 100",
                fence="min_by(fence, distance) / 100",
            )
        )
    )


def find_weather_series_gaps(weather_lines: DataFrame) -> DataFrame:
    """Every stretch of missing hours inside a grid point's series of CSV lines.

    Repeats are removed before the window, so a series has at most one row per calendar hour.
    """
    hours = weather_lines.select(
        *to_aliased_columns(
            latitude="coalesce(trim(latitude), '')",
            longitude="coalesce(trim(longitude), '')",
            hour=to_epoch_hours(parse_utc_timestamp("date")),
        )
    ).distinct()
    first_missing = (
        "lag(hour) OVER (PARTITION BY longitude, latitude ORDER BY hour) + 1"
    )
    return (
        hours.select("*", *to_aliased_columns(first_missing=first_missing))
        .filter("first_missing < hour")
        .select(
            "latitude",
            "longitude",
            *to_aliased_columns(
                gap_start=from_epoch_hours("first_missing"),
                gap_end=from_epoch_hours("hour - 1"),
                missing_hours="hour - first_missing",
                missing_days="greatest(floor(hour / 24) - ceil(first_missing / 24), 0)",
            ),
        )
    )
