"""Parse weather CSV deliveries, each stored as a whole file in the ``csv_text`` column.

Fields are never quoted, and one malformed line rejects the whole file. Splitting the text with
array functions validates each file within a single row, which avoids a shuffle.
"""

from pyspark.sql import DataFrame

from kerbside.functions.keys import content_digest
from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.dedupe import keep_first
from kerbside.schemas import BRONZE_GRID_WEATHER, MEASURES, WEATHER_CSV, conform

HEADER = ",".join(WEATHER_CSV)

_COMMA_COUNT = "octet_length(line) - octet_length(replace(line, ','))"
_HAS_ALL_FIELDS = f"({_COMMA_COUNT} = {len(WEATHER_CSV) - 1})"
_DELIVERY_COLUMNS = ("delivery_id", "file_name", "landed_at")
_BRONZE_COLUMN_MAPPING = {
    "date": "date_text",
    "month": "month_text",
    "landed_at": "ingestion_timestamp",
    "file_name": "source_file_month",
}


def _split_csv_lines(deliveries_df: DataFrame) -> DataFrame:
    """Split ``csv_text`` into a ``header`` and an array of non-empty data ``lines``."""
    all_lines_expr = (
        r"array_remove(split(replace(csv_text, '\r\n', '\n'), '\n'), '') AS all_lines"
    )
    return deliveries_df.selectExpr(*_DELIVERY_COLUMNS, all_lines_expr).selectExpr(
        *_DELIVERY_COLUMNS,
        "get(all_lines, 0) AS header",
        "slice(all_lines, 2, size(all_lines)) AS lines",
    )


def profile_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each delivery's header, data row count and number of rows with the wrong field count."""
    return _split_csv_lines(deliveries_df).select(
        "delivery_id",
        "file_name",
        "header",
        *to_aliased_columns(
            data_rows="CAST(size(lines) AS bigint)",
            bad_rows=f"CAST(size(filter(lines, line -> NOT {_HAS_ALL_FIELDS})) AS bigint)",
        ),
    )


def find_malformed_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return deliveries that contain malformed lines and are rejected on load."""
    return profile_deliveries(deliveries_df).filter("bad_rows > 0").drop("header")


def _parse_fields(lines_df: DataFrame, lines_expr: str) -> DataFrame:
    """Explode ``lines_expr`` into rows with one string column per field. Empty fields become null."""
    field_exprs = (
        f"nullif(fields[{index}], '') AS `{name}`"
        for index, name in enumerate(WEATHER_CSV)
    )
    return (
        lines_df.selectExpr(
            "* EXCEPT (header, lines)", f"explode({lines_expr}) AS line"
        )
        .selectExpr("* EXCEPT (line)", "split(line, ',') AS fields")
        .selectExpr("* EXCEPT (fields)", *field_exprs)
    )


def parse_well_formed_lines(deliveries_df: DataFrame) -> DataFrame:
    """Parse every data line with the expected field count, even in malformed deliveries."""
    return _parse_fields(
        _split_csv_lines(deliveries_df), f"filter(lines, line -> {_HAS_ALL_FIELDS})"
    )


def parse_deduplicated_hours(deliveries_df: DataFrame) -> DataFrame:
    """Return one bronze row per grid point and timestamp string, from the earliest valid delivery.

    Duplicates within a delivery use a content hash as the tiebreaker, so the result does not
    depend on line order. Hashing is skipped for deliveries without duplicate timestamps.
    """
    timestamps_expr = "transform(lines, line -> substring_index(line, ',', 1))"
    flagged_df = _split_csv_lines(deliveries_df).selectExpr(
        "*", f"size(array_distinct({timestamps_expr})) < size(lines) AS repeats_a_time"
    )
    tiebreaker_expr = (
        f"IF(repeats_a_time, {content_digest([*MEASURES, 'month'])}, NULL)"
    )
    deduplicated_df = keep_first(
        _parse_fields(
            flagged_df, f"IF(forall(lines, line -> {_HAS_ALL_FIELDS}), lines, NULL)"
        ),
        key=["xxhash64(latitude, longitude, date)", "latitude", "longitude", "date"],
        order=["landed_at", "delivery_id", f"{tiebreaker_expr} DESC"],
    )
    return conform(
        deduplicated_df.withColumnsRenamed(_BRONZE_COLUMN_MAPPING), BRONZE_GRID_WEATHER
    )
