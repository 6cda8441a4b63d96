"""Transform bronze weather station data into the hourly dimension and daily aggregates."""

from datetime import datetime, time

from pyspark.sql import DataFrame

from kerbside.functions.numbers import truncate_to_int
from kerbside.functions.sql import any_of, literal, to_aliased_columns
from kerbside.functions.text import parse_number, parse_utc_timestamp
from kerbside.functions.times import (
    day_of,
    hour_key,
    truncate_to_hour,
    month_text,
    to_local,
)
from kerbside.layers.codes import UNKNOWN, decode
from kerbside.operators.classify import RowRule, classify
from kerbside.operators.dedupe import keep_greatest
from kerbside.schemas import CLEANED_AT, MEASURES, SILVER_WEATHER, WEATHER_LINEAGE
from kerbside.settings import DEFAULTS, Settings

# Keep the most recently ingested row, then the latest observation. The measures break ties.
DEDUP_ORDER = (
    "ingestion_timestamp",
    "weather_hour",
    "temperature_2m",
    "apparent_temperature",
    "rain",
    "wind_speed_10m",
    "wind_gusts_10m",
    "weather_code",
    "precipitation_probability",
    "cloud_cover",
    "visibility",
    "month_text",
    "source_file_month",
)

# The plausible (min, max) of each measure; None means unbounded.
PLAUSIBLE_RANGES = {
    "temperature_2m": (-30, 50),
    "precipitation_probability": (0, 100),
    "cloud_cover": (0, 100),
    "rain": (0, None),
    "visibility": (0, None),
    "wind_speed_10m": (0, None),
}
GUSTS_BELOW_WIND = "wind_gusts_10m < wind_speed_10m"

ROW_RULES = (
    RowRule("FAIL", "no_measures", f"coalesce({', '.join(MEASURES)}) IS NULL"),
    RowRule("WARN", "missing_measure", any_of(f"{name} IS NULL" for name in MEASURES)),
    *(
        RowRule(
            "WARN", f"implausible_{name}", f"{name} < {low} OR {name} > {literal(high)}"
        )
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    ),
    RowRule("WARN", "gusts_below_wind", GUSTS_BELOW_WIND),
    RowRule(
        "WARN",
        "unknown_code",
        f"weather_code IS NOT NULL AND weather_description = '{UNKNOWN}'",
    ),
    RowRule("WARN", "lineage", "coalesce(trim(source_file_month), '') = ''"),
)


def observations(bronze_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse rows with a valid timestamp in the configured period. Malformed values become null."""

    def parse_measure(name: str) -> str:
        number = parse_number(name)
        return (
            truncate_to_int(number) if name == "weather_code" else f"round({number}, 2)"
        )

    period_start = literal(datetime.combine(settings.weather_from, time.min))
    period_end = literal(datetime.combine(settings.weather_until, time.min))
    return bronze_df.selectExpr(
        "date_text",
        f"{parse_utc_timestamp('date_text')} AS weather_hour",
        *(f"{parse_measure(name)} AS {name}" for name in MEASURES),
        "month_text",
        *WEATHER_LINEAGE,
    ).filter(f"weather_hour >= {period_start} AND weather_hour < {period_end}")


def clean_weather(
    bronze_df: DataFrame, labels_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one parsed, decoded and classified row per raw ``date_text`` value."""
    deduped_df = keep_greatest(
        observations(bronze_df, settings), ["date_text"], DEDUP_ORDER
    )
    decoded_df = decode(
        deduped_df, labels_df, "weather_code", "weather_code", "weather_description"
    )
    return classify(decoded_df, ROW_RULES).selectExpr(
        *(name for name in SILVER_WEATHER if name not in CLEANED_AT)
    )


def count_rows_by_month(silver_df: DataFrame) -> DataFrame:
    """Count rows, duplicate ``date_text`` values, and observed and expected hours per UTC month."""
    return silver_df.groupBy(*to_aliased_columns(month=month_text("weather_hour"))).agg(
        *to_aliased_columns(
            row_count="count(*)",
            repeated_date_texts="count(*) - count(DISTINCT date_text)",
            observed_hours=f"count(DISTINCT {truncate_to_hour('weather_hour')})",
            expected_hours=f"max(day(last_day({day_of('weather_hour')}))) * 24L",
        )
    )


def get_observed_hours(observations_df: DataFrame) -> DataFrame:
    """Return the distinct UTC hours (``hour_utc``) of parsed observations or silver rows."""
    return observations_df.select(
        *to_aliased_columns(hour_utc=truncate_to_hour("weather_hour"))
    ).distinct()


def build_hourly_weather(observations_df: DataFrame) -> DataFrame:
    """Deduplicate to one row of measures per ``hour_utc``. Missing hours are not filled."""
    with_hour_df = observations_df.selectExpr(
        "*", f"{truncate_to_hour('weather_hour')} AS hour_utc"
    )
    return keep_greatest(with_hour_df, ["hour_utc"], DEDUP_ORDER).selectExpr(
        "hour_utc", *MEASURES
    )


def build_weather_dimension(
    observations_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Build one keyed row per observed hour, with the min and max temperature of its UTC day."""
    decoded_df = decode(
        build_hourly_weather(observations_df),
        labels_df,
        "weather_code",
        "weather_code",
        "weather_condition",
    )
    day_window = f"OVER (PARTITION BY {day_of('hour_utc')})"
    return decoded_df.select(
        *to_aliased_columns(
            weather_key=hour_key("hour_utc"),
            weather_date=day_of("hour_utc"),
            weather_timestamp="hour_utc",
            temp_max_c=f"max(temperature_2m) {day_window}",
            temp_min_c=f"min(temperature_2m) {day_window}",
            temp_avg_c="temperature_2m",
            feels_like_avg_c="apparent_temperature",
            precipitation_mm="rain",
            rain_hours="CAST(rain > 0 AS int)",
            wind_speed="wind_speed_10m",
            wind_gust="wind_gusts_10m",
        ),
        "weather_code",
        "weather_condition",
    )


def build_daily_weather(
    observations_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weather by local date, to match how trips are dated."""
    local_date = day_of(to_local("hour_utc", settings.time_zone))
    return (
        build_hourly_weather(observations_df)
        .groupBy(*to_aliased_columns(local_date=local_date))
        .agg(
            *to_aliased_columns(
                average_temperature="avg(temperature_2m)",
                precipitation_probability="avg(precipitation_probability)",
                rain="sum(rain)",
                # Deterministic mode breaks ties by lowest value; negate to get the most severe code.
                prevailing_code="-mode(-CAST(weather_code AS bigint), true)",
            )
        )
    )
