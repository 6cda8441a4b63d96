"""Data quality checks for the weather station data in bronze and silver."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import sum_where
from kerbside.functions.sql import to_aliased_columns
from kerbside.functions.text import blank_to_null, parse_number, parse_utc_timestamp
from kerbside.functions.times import day_of, truncate_to_month, month_text, to_local
from kerbside.layers.codes import UNKNOWN, get_code_lookup
from kerbside.layers.weather import GUSTS_BELOW_WIND, PLAUSIBLE_RANGES
from kerbside.operators.joins import count_rows_per_side, flag_members
from kerbside.quality.checks import (
    ADVISORY,
    BLOCKING,
    BUSINESS,
    COMPLETENESS,
    CONSISTENCY,
    NOT_EMPTY,
    STRICT,
    TOLERANT,
    VALIDITY,
    Check,
    Policy,
    forbid,
    not_null,
    require,
    unique,
    within,
)
from kerbside.quality.suite import CheckGroup, Tables
from kerbside.quality.suites.classification import STATUS_CHECKS
from kerbside.schemas import MEASURES
from kerbside.settings import Settings

BRONZE_TABLE = "weather_hourly"

# Short name of each measure, used as the prefix of its check names.
SHORT_NAMES = {
    "temperature_2m": "temperature",
    "apparent_temperature": "apparent_temp",
    "precipitation_probability": "precip_probability",
    "rain": "rain",
    "weather_code": "weather_code",
    "cloud_cover": "cloud_cover",
    "visibility": "visibility",
    "wind_speed_10m": "wind_speed",
    "wind_gusts_10m": "wind_gusts",
}


def _month_coverage(weather_df: DataFrame, settings: Settings) -> DataFrame:
    """Return a coverage flag and the number of missing days for each month in local time.

    A UTC month starts on the last evening of the previous local month, so a single day of data
    does not count as coverage.
    """
    local_time = to_local("weather_hour", settings.time_zone)
    return (
        weather_df.groupBy(
            *to_aliased_columns(local_month=truncate_to_month(local_time))
        )
        .agg(*to_aliased_columns(days=f"count(DISTINCT {day_of(local_time)})"))
        .select(
            "local_month",
            *to_aliased_columns(
                covered="days >= 2", missing_days="day(last_day(local_month)) - days"
            ),
        )
    )


def _with_context(weather_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``code_listed``, ``local_month``, ``covered`` and ``missing_days`` columns."""
    local_month = truncate_to_month(to_local("weather_hour", tables.settings.time_zone))
    known_codes = get_code_lookup(tables["code_labels"], "weather_code").select("code")
    return (
        flag_members(weather_df, "weather_code", known_codes, "code_listed")
        .select("*", *to_aliased_columns(local_month=local_month))
        .join(_month_coverage(weather_df, tables.settings), "local_month", "left")
    )


def in_plausible_range(measure: str) -> Check:
    """Build a range check for the measure using its bounds in ``PLAUSIBLE_RANGES``."""
    low, high = PLAUSIBLE_RANGES[measure]
    suffix = {(0, None): "not_negative", (0, 100): "0_to_100"}.get(
        (low, high), "plausible"
    )
    return within(f"{SHORT_NAMES[measure]}_{suffix}", measure, low, high)


_ONE_ROW_PER_HOUR = unique("one_row_per_hour", "weather_hour")
_GUSTS_AT_LEAST_WIND = forbid(
    "gusts_at_least_wind_speed", GUSTS_BELOW_WIND, CONSISTENCY
)
_IN_COVERED_MONTH = forbid(
    "hour_within_covered_months", "NOT covered", VALIDITY, STRICT
)
_UNLISTED_CODE = "weather_code IS NOT NULL AND NOT code_listed"

# Bronze


def _parse_bronze_weather(tables: Tables) -> DataFrame:
    """Parse bronze weather without rounding, keeping the trimmed strings in the ``cell`` struct."""
    text_columns = ("date_text", *MEASURES, "month_text", "source_file_month")
    struct_fields = ", ".join(
        f"{blank_to_null(name)} AS {name}" for name in text_columns
    )
    return tables["bronze_weather"].selectExpr(
        f"struct({struct_fields}, ingestion_timestamp) AS cell",
        f"{parse_utc_timestamp('date_text')} AS weather_hour",
        *(f"{parse_number(name)} AS {name}" for name in MEASURES),
    )


def _build_parse_check(
    name: str, column: str, parsed_column: str, policy: Policy = TOLERANT
) -> Check:
    return forbid(
        name, f"cell.{column} IS NOT NULL AND {parsed_column} IS NULL", VALIDITY, policy
    )


# Keyed by (column, check type). Missing and unparseable values have different causes, so a value
# never fails both checks.
TEXT_CHECKS = {
    ("date_text", "not_null"): not_null("date_not_null", "cell.date_text", BLOCKING),
    ("date_text", "parses"): _build_parse_check(
        "date_parses", "date_text", "weather_hour", BLOCKING
    ),
    **{
        (measure, "not_null"): not_null(f"{short_name}_not_null", f"cell.{measure}")
        for measure, short_name in SHORT_NAMES.items()
    },
    **{
        (measure, "parses"): _build_parse_check(
            f"{short_name}_parses", measure, measure
        )
        for measure, short_name in SHORT_NAMES.items()
    },
    ("month_text", "not_null"): not_null("month_not_null", "cell.month_text"),
    ("ingestion_timestamp", "not_null"): not_null(
        "ingestion_time_recorded", "cell.ingestion_timestamp"
    ),
    ("source_file_month", "not_null"): not_null(
        "source_file_recorded", "cell.source_file_month", BLOCKING
    ),
}

_MONTH_FORMATS = (
    month_text("local_month"),
    "CAST(month(local_month) AS string)",
    "lpad(month(local_month), 2, '0')",
)

VALUE_CHECKS = (
    *map(in_plausible_range, PLAUSIBLE_RANGES),
    _GUSTS_AT_LEAST_WIND,
    forbid("weather_code_in_domain", _UNLISTED_CODE, VALIDITY),
    forbid(
        "month_agrees_with_date",
        f"cell.month_text NOT IN ({', '.join(_MONTH_FORMATS)})",
        CONSISTENCY,
    ),
    _IN_COVERED_MONTH,
    forbid(
        "source_file_is_not_placeholder",
        "cell.source_file_month LIKE '%{%}%'",
        CONSISTENCY,
        ADVISORY,
    ),
)

BRONZE_CHECK_GROUPS = (
    CheckGroup(
        BRONZE_TABLE,
        _parse_bronze_weather,
        (NOT_EMPTY, _ONE_ROW_PER_HOUR, *TEXT_CHECKS.values()),
    ),
    CheckGroup(
        BRONZE_TABLE,
        lambda tables: _with_context(_parse_bronze_weather(tables), tables),
        VALUE_CHECKS,
    ),
)

# Silver

_SILVER_ROW_CHECKS = (
    NOT_EMPTY,
    *STATUS_CHECKS,
    not_null("weather_hour_not_null", "weather_hour", BLOCKING),
    _ONE_ROW_PER_HOUR,
    _IN_COVERED_MONTH,
    *(
        forbid(f"{SHORT_NAMES[measure]}_parsed", f"{measure} IS NULL", VALIDITY, STRICT)
        for measure in ("temperature_2m", "rain", "wind_speed_10m", "visibility")
    ),
    forbid("weather_code_parsed", "weather_code IS NULL", VALIDITY),
    # The range allows both Celsius and Fahrenheit; the bronze check enforces Celsius.
    within("temperature_plausible", "temperature_2m", -40, 130),
    *map(in_plausible_range, ("rain", "cloud_cover", "precipitation_probability")),
    _GUSTS_AT_LEAST_WIND,
    forbid("description_known_for_code", _UNLISTED_CODE, CONSISTENCY, STRICT),
    forbid(
        "description_matches_code",
        f"NOT code_listed AND weather_description != '{UNKNOWN}'",
        CONSISTENCY,
        STRICT,
    ),
    forbid(
        "source_file_month_is_real",
        "contains(source_file_month, '{') IS NOT FALSE",
        COMPLETENESS,
        ADVISORY,
    ),
)

_ALL_DAYS_PRESENT = Check(
    "all_expected_days_present",
    BUSINESS,
    BLOCKING,
    failed=sum_where("missing_days", "covered"),
    total="1",
    scope="scalar",
)

# Silver drops unparseable and out-of-range timestamps, so it may have fewer rows than bronze but
# never more.
_ROWS_RECONCILE_WITH_BRONZE = require(
    "rows_reconcile_with_bronze",
    "count_if(silver_rows > bronze_rows) = 0",
    CONSISTENCY,
    BLOCKING,
)

SILVER_CHECK_GROUPS = (
    CheckGroup(
        "silver_weather",
        lambda tables: _with_context(tables["silver_weather"], tables),
        _SILVER_ROW_CHECKS,
    ),
    CheckGroup(
        "silver_weather",
        lambda tables: _month_coverage(tables["silver_weather"], tables.settings),
        (_ALL_DAYS_PRESENT,),
    ),
    CheckGroup(
        "silver_weather",
        lambda tables: count_rows_per_side(
            ["date_text"],
            bronze_rows=tables["bronze_weather"],
            silver_rows=tables["silver_weather"],
        ),
        (_ROWS_RECONCILE_WITH_BRONZE,),
    ),
)
