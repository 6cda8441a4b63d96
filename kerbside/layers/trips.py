"""Landing-to-silver trip transformations: conform, deduplicate, classify and repair."""

from datetime import datetime

from pyspark.sql import DataFrame

from kerbside import schemas
from kerbside.functions.keys import fingerprint
from kerbside.functions.numbers import truncate_to_int
from kerbside.functions.sql import literal, literals, struct
from kerbside.functions.text import file_name
from kerbside.functions.times import seconds_between
from kerbside.layers import codes
from kerbside.operators.classify import (
    RowRule,
    violates_any,
    classify,
    filter_quarantined,
)
from kerbside.operators.dedupe import DedupeStrategy, keep_greatest
from kerbside.operators.joins import prefilter
from kerbside.schemas import DROPOFF, PICKUP, TRIP_SORT_KEY
from kerbside.settings import DEFAULTS, Settings

WALL_CLOCK_SECONDS = seconds_between(PICKUP, DROPOFF)
HAS_BOTH_TIMES = f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"
IS_DROPOFF_BEFORE_PICKUP = f"{DROPOFF} < {PICKUP}"
IS_CASH_TIP = f"payment_type = {codes.CASH} AND tip_amount > 0"
IS_INSTANT_FARE = (
    f"fare_amount > 100 AND trip_distance = 0 AND {WALL_CLOCK_SECONDS} < 60"
)

ZONE_ROLES = {"pickup": "pu_location_id", "dropoff": "do_location_id"}

_NON_NEGATIVE_CHARGES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# Replacements for invalid values in silver. Fares and totals are unchanged, since negative ones are
# refunds. Missing codes default to "unknown" (rate 99, payment 5) and "street hail" (trip type 1).
REPAIR_EXPRESSIONS = {
    **{
        zone: f"IF({codes.is_valid_zone_id(zone)}, {zone}, NULL)"
        for zone in ZONE_ROLES.values()
    },
    **{charge: f"IF({charge} < 0, 0, {charge})" for charge in _NON_NEGATIVE_CHARGES},
    "tip_amount": f"IF(tip_amount < 0 OR payment_type = {codes.CASH}, 0, tip_amount)",
    "passenger_count": "greatest(passenger_count, 1)",
    "ratecode_id": "coalesce(ratecode_id, 99)",
    "payment_type": "coalesce(payment_type, 5)",
    "trip_type": "coalesce(trip_type, 1)",
}

# The deduplication key for silver: the trip key with out-of-range zones treated as null.
SILVER_KEY = tuple(REPAIR_EXPRESSIONS.get(name, name) for name in TRIP_SORT_KEY)

# Keep the version with the highest fare, then the latest ingestion time. Other columns break ties.
DEDUP_ORDER = ("fare_amount", "ingestion_time", *schemas.BRONZE_TRIPS)

_LINEAGE_RULE = RowRule("FAIL", "lineage", "source_file IS NULL")


def _is_null_or_not_in(column: str, allowed: tuple) -> str:
    return f"({column} IN ({literals(allowed)})) IS NOT TRUE"


def _build_key_rules(settings: Settings) -> list[RowRule]:
    """Build the quarantine rules on the trip key; all versions of a trip get the same result."""
    period_start = literal(datetime(settings.first_year, 1, 1))
    period_end = literal(datetime(settings.run_year + 1, 1, 1))
    return [
        RowRule("FAIL", "null_time", f"NOT ({HAS_BOTH_TIMES})"),
        RowRule("FAIL", "reversed", IS_DROPOFF_BEFORE_PICKUP),
        RowRule(
            "FAIL", "era", f"{PICKUP} < {period_start} OR {PICKUP} >= {period_end}"
        ),
        *(
            RowRule(
                "FAIL",
                f"{role}_zone",
                f"{zone} IS NULL OR NOT {codes.is_valid_zone_id(zone)}",
            )
            for role, zone in ZONE_ROLES.items()
        ),
    ]


def build_row_rules(settings: Settings = DEFAULTS) -> list[RowRule]:
    """Build the data quality rules for raw trips: six failures and fourteen field warnings."""
    warnings = {
        "zero_duration": f"{DROPOFF} = {PICKUP}",
        "negative_fare": "fare_amount < 0",
        "negative_total": "total_amount < 0",
        "negative_tip": "tip_amount < 0",
        "negative_distance": "trip_distance < 0",
        "zero_distance": "trip_distance = 0",
        "passengers": "(passenger_count >= 1) IS NOT TRUE",
        "ratecode": _is_null_or_not_in("ratecode_id", codes.RATE_CODES),
        "payment": _is_null_or_not_in("payment_type", codes.PAYMENT_TYPES),
        "trip_type": _is_null_or_not_in("trip_type", codes.TRIP_TYPES),
        "vendor": _is_null_or_not_in("vendor_id", codes.VENDORS),
        "cash_tip": IS_CASH_TIP,
        "flag": f"store_and_fwd_flag NOT IN ({literals(codes.STORE_AND_FORWARD_FLAGS)})",
        "instant_fare": IS_INSTANT_FARE,
    }
    return [
        *_build_key_rules(settings),
        _LINEAGE_RULE,
        *(RowRule("WARN", code, condition) for code, condition in warnings.items()),
    ]


def with_bronze_names(landing_df: DataFrame) -> DataFrame:
    """Rename landing columns to their bronze names and add lineage, without changing values."""
    return landing_df.selectExpr(
        *(
            f"{schemas.SOURCE_COLUMN_NAMES.get(name, name)} AS {name}"
            for name in schemas.TRIP
        ),
        "landed_at AS ingestion_time",
        f"{file_name('file_path')} AS source_file",
    )


def to_bronze(landing_df: DataFrame) -> DataFrame:
    """Conform landing rows to the bronze schema. Codes that overflow their type become null."""
    int_casts = {name: truncate_to_int(name) for name in schemas.SOURCE_DOUBLE_COLUMNS}
    return _replace_columns(with_bronze_names(landing_df), int_casts)


def _replace_columns(df: DataFrame, replacements: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{replacements[name]} AS {name}" if name in replacements else name
            for name in df.columns
        )
    )


def apply_repairs(raw_df: DataFrame) -> DataFrame:
    """Replace invalid values using ``REPAIR_EXPRESSIONS``."""
    return _replace_columns(raw_df, REPAIR_EXPRESSIONS)


def deduplicate_trips(bronze_df: DataFrame) -> DataFrame:
    """Return one raw row per trip, selected by ``DEDUP_ORDER``."""
    return keep_greatest(bronze_df, SILVER_KEY, DEDUP_ORDER)


def clean_trips(bronze_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one repaired row per trip, with issues and status based on its raw values."""
    return apply_repairs(
        classify(deduplicate_trips(bronze_df), build_row_rules(settings))
    )


def filter_valid_keys(bronze_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows whose times and zones are valid for gold. The filter is pushed down to the scan."""
    return bronze_df.filter(f"NOT {violates_any(_build_key_rules(settings), 'FAIL')}")


def get_valid_versions(
    bronze_df: DataFrame,
    settings: Settings = DEFAULTS,
    choose: DedupeStrategy = keep_greatest,
) -> DataFrame:
    """Return the rows of :func:`deduplicate_trips` that pass every quarantine rule.

    Only the lineage rule depends on which version is kept; the others run before the shuffle.
    """
    deduped_df = choose(
        filter_valid_keys(bronze_df, settings), TRIP_SORT_KEY, DEDUP_ORDER
    )
    return deduped_df.filter(f"NOT {_LINEAGE_RULE.condition}")


def get_valid_trips(
    bronze_df: DataFrame,
    settings: Settings = DEFAULTS,
    choose: DedupeStrategy = keep_greatest,
) -> DataFrame:
    """Return the rows of :func:`clean_trips` that are not quarantined."""
    return apply_repairs(
        classify(
            get_valid_versions(bronze_df, settings, choose), build_row_rules(settings)
        )
    )


def get_quarantined_trips(
    bronze_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quarantined rows of :func:`clean_trips`, with their ``fail_reasons``.

    A trip can fail only if its key is invalid or one of its versions is missing lineage, so no
    other trip needs to be deduplicated.
    """
    key_hash = fingerprint(TRIP_SORT_KEY)
    missing_lineage_df = (
        bronze_df.filter(_LINEAGE_RULE.condition).selectExpr(key_hash).distinct()
    )
    candidates_df = prefilter(
        bronze_df,
        key_hash,
        missing_lineage_df,
        or_else=violates_any(_build_key_rules(settings), "FAIL"),
    )
    return filter_quarantined(clean_trips(candidates_df, settings))


def upsert_silver(
    silver_df: DataFrame,
    bronze_df: DataFrame,
    cleaned_at: datetime,
    settings: Settings = DEFAULTS,
    choose: DedupeStrategy = keep_greatest,
) -> DataFrame:
    """Upsert new bronze rows into the existing silver rows.

    Existing rows are deduplicated on their raw values, so the result matches a full refresh
    regardless of arrival order. An existing row takes precedence over an exact duplicate, which
    preserves its ``silver_at``.
    """
    raw_value_exprs = {
        name: f"IF(raw_values IS NULL, {name}, raw_values.{name})"
        for name in REPAIR_EXPRESSIONS
    }
    versions_df = (
        _replace_columns(silver_df, raw_value_exprs)
        .drop("raw_values", *schemas.CLASSIFICATION)
        .unionByName(bronze_df, allowMissingColumns=True)
    )
    deduped_df = choose(versions_df, SILVER_KEY, (*DEDUP_ORDER, "silver_at"))
    needs_no_repair = " AND ".join(
        f"{name} <=> {repair}" for name, repair in REPAIR_EXPRESSIONS.items()
    )
    classified_df = classify(deduped_df, build_row_rules(settings)).selectExpr(
        "*", f"IF({needs_no_repair}, NULL, {struct(schemas.REPAIRABLE)}) AS raw_values"
    )
    audit_exprs = {"silver_at": f"coalesce(silver_at, {literal(cleaned_at)})"}
    return _replace_columns(classified_df, REPAIR_EXPRESSIONS | audit_exprs)
