"""Validate and flatten weather API responses, which store each variable as an hourly array."""

from pyspark.sql import DataFrame

from kerbside.functions.sql import case_when, to_aliased_columns
from kerbside.functions.times import from_epoch_hours, format_iso_utc, month_text
from kerbside.operators.dedupe import keep_first
from kerbside.schemas import MEASURES

VERDICT_EXPR = case_when(
    {
        "bad_interval": "time_start IS NULL OR time_end IS NULL OR NOT interval_seconds <=> 3600",
        "missing_variable": " OR ".join(f"{name} IS NULL" for name in MEASURES),
        "length_mismatch": " OR ".join(
            f"size({name}) * 3600L != time_end - time_start" for name in MEASURES
        ),
        "incomplete_window": (
            "time_start != unix_date(start_date) * 86400L"
            " OR time_end != (unix_date(end_date) + 1) * 86400L"
        ),
        "not_utc": "NOT utc_offset_seconds <=> 0",
    },
    otherwise="ok",
)


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Set each response's ``verdict`` to its first failed check, or ``ok`` if all checks pass."""
    null_count_exprs = (
        f"coalesce(array_size(filter({name}, v -> v IS NULL)), 0L)" for name in MEASURES
    )
    return responses_df.select(
        "response_id",
        *to_aliased_columns(
            expected_hours="(datediff(end_date, start_date) + 1) * 24L",
            null_values=" + ".join(null_count_exprs),
            verdict=VERDICT_EXPR,
        ),
    )


def extract_hourly_rows(responses_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per grid point and hour, keeping the earliest fetch."""
    passthrough_columns = ("latitude", "longitude", "fetched_at", "response_id")
    readings_expr = (
        f"posexplode(arrays_zip({', '.join(MEASURES)})) AS (position, reading)"
    )
    hourly_df = (
        responses_df.filter(f"{VERDICT_EXPR} = 'ok'")
        .selectExpr(*passthrough_columns, "time_start", readings_expr)
        .selectExpr(
            *passthrough_columns,
            "time_start DIV 3600 + position AS hour_number",
            "reading.*",
        )
    )
    deduplicated_df = keep_first(
        hourly_df,
        ["hour_number", "latitude", "longitude"],
        ["fetched_at", "response_id"],
    )
    hour_expr = from_epoch_hours("hour_number")
    return deduplicated_df.select(
        "latitude",
        "longitude",
        *to_aliased_columns(
            date_text=format_iso_utc(hour_expr), month_text=month_text(hour_expr)
        ),
        *MEASURES,
        "response_id",
    )
