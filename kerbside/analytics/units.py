"""Range profiling of weather measures, used to detect temperatures in the wrong unit."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.functions.sql import case_when, to_aliased_columns
from kerbside.functions.text import parse_number, parse_utc_timestamp

# Local temperatures never exceed this in Celsius, so a higher reading suggests Fahrenheit.
MAX_PLAUSIBLE_CELSIUS = 45

# Up to this percentage of readings may exceed the limit and be treated as faulty values.
_MAX_FAULTY_READINGS_PCT = 5


def _build_range_aggs(build_agg: Callable[[str, str], str]) -> dict[str, str]:
    """Build the range metrics; ``build_agg`` returns SQL for a measure's ``min`` or ``max``."""
    max_temp = build_agg("max", "temperature_2m")
    return {
        "min_temp": f"round({build_agg('min', 'temperature_2m')}, 1)",
        "max_temp": f"round({max_temp}, 1)",
        "max_rain": f"round({build_agg('max', 'rain')}, 2)",
        "max_visibility": f"round({build_agg('max', 'visibility')}, 0)",
        "max_wind": f"round({build_agg('max', 'wind_speed_10m')}, 1)",
        "verdict": case_when(
            {"fahrenheit": f"{max_temp} > {MAX_PLAUSIBLE_CELSIUS}"}, "celsius"
        ),
    }


def compute_grid_point_ranges(responses_df: DataFrame) -> DataFrame:
    """Compute measure ranges per grid point, aggregating the arrays without exploding them."""
    return responses_df.groupBy("latitude", "longitude").agg(
        *to_aliased_columns(
            responses="count(*)",
            readings="coalesce(sum(array_size(array_compact(temperature_2m))), 0)",
            **_build_range_aggs(lambda agg, measure: f"{agg}(array_{agg}({measure}))"),
        )
    )


def compute_station_ranges(bronze_df: DataFrame) -> DataFrame:
    """Return one row with the time span and measure ranges of the station's parseable values.

    The unit is inferred from the share of ``hot_readings``, as a lone outlier is just a bad value.
    """
    temperature = parse_number("temperature_2m")
    outlier_count = f"count_if({temperature} > {MAX_PLAUSIBLE_CELSIUS})"
    exceeds_threshold = (
        f"100 * {outlier_count} > {_MAX_FAULTY_READINGS_PCT} * count({temperature})"
    )
    aggs = _build_range_aggs(lambda agg, measure: f"{agg}({parse_number(measure)})") | {
        "verdict": case_when({"fahrenheit": exceeds_threshold}, "celsius"),
        "hot_readings": outlier_count,
    }
    return bronze_df.agg(
        *to_aliased_columns(
            row_count="count(*)",
            first_time=f"min({parse_utc_timestamp('date_text')})",
            last_time=f"max({parse_utc_timestamp('date_text')})",
            **aggs,
        )
    )
