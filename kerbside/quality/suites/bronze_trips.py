"""Bronze trip checks: data validation, zone referential integrity and source file reconciliation."""

from dataclasses import replace

from pyspark.sql import DataFrame

from kerbside.functions.numbers import sum_where
from kerbside.functions.sql import to_aliased_columns
from kerbside.functions.text import file_name, extract_month
from kerbside.functions.times import month_text
from kerbside.layers import charges, codes, trips
from kerbside.layers.trips import ZONE_ROLES
from kerbside.operators.dedupe import count_by_key, build_duplicate_filter
from kerbside.operators.joins import count_key_references
from kerbside.quality.checks import (
    ADVISORY,
    BLOCKING,
    BUSINESS,
    COMPLETENESS,
    CONSISTENCY,
    NOT_EMPTY,
    STRICT,
    TOLERANT,
    UNIQUENESS,
    VALIDITY,
    Check,
    Policy,
    forbid,
    foreign_keys_exist,
    not_null,
    one_of,
    no_orphan_rows,
    within,
)
from kerbside.quality.suite import CheckGroup, Tables
from kerbside.schemas import DROPOFF, PICKUP, TRIP

TABLE = "taxi_trips"

COMPLETENESS_CHECKS = (
    NOT_EMPTY,
    not_null("pickup_datetime_not_null", PICKUP, BLOCKING),
    not_null("dropoff_datetime_not_null", DROPOFF, BLOCKING),
    *(
        not_null(f"{role}_zone_not_null", zone, BLOCKING)
        for role, zone in ZONE_ROLES.items()
    ),
    *(
        not_null(f"{column}_not_null", column)
        for column in ("trip_distance", "fare_amount", "total_amount", "vendor_id")
    ),
    forbid(
        "passenger_count_not_null",
        f"passenger_count IS NULL AND vendor_id != {codes.APP_VENDOR}",
        COMPLETENESS,
    ),
    not_null("source_file_recorded", "source_file", BLOCKING),
    not_null("ingestion_time_recorded", "ingestion_time"),
)

DISTANCE_NOT_NEGATIVE = within(
    "trip_distance_not_negative", "trip_distance", 0, policy=BLOCKING
)
VALIDITY_CHECKS = (
    DISTANCE_NOT_NEGATIVE,
    forbid("trip_distance_plausible", "trip_distance > 200", VALIDITY),
    within("passenger_count_not_negative", "passenger_count", 0, policy=BLOCKING),
    forbid("passenger_count_not_zero", "passenger_count = 0", VALIDITY),
    forbid("passenger_count_plausible", "passenger_count > 9", VALIDITY),
    *(
        within(f"{column}_not_negative", column, 0)
        for column in ("fare_amount", "total_amount")
    ),
    *(
        within(f"{role}_zone_in_range", zone, 1, codes.ZONE_COUNT)
        for role, zone in ZONE_ROLES.items()
    ),
    one_of("vendor_id_in_domain", "vendor_id", codes.VENDORS),
    one_of("ratecode_in_domain", "ratecode_id", codes.RATE_CODES),
    one_of("payment_type_in_domain", "payment_type", codes.PAYMENT_TYPES),
    one_of("trip_type_in_domain", "trip_type", codes.TRIP_TYPES),
    one_of(
        "store_and_fwd_flag_in_domain",
        "store_and_fwd_flag",
        codes.STORE_AND_FORWARD_FLAGS,
    ),
    forbid(
        "pickup_month_matches_source_file",
        f"{month_text(PICKUP)} != {extract_month('source_file')}",
        VALIDITY,
    ),
)

DROPOFF_AFTER_PICKUP = forbid(
    "dropoff_after_pickup", trips.IS_DROPOFF_BEFORE_PICKUP, CONSISTENCY
)
CONSISTENCY_CHECKS = (
    DROPOFF_AFTER_PICKUP,
    forbid("duration_not_zero", f"{DROPOFF} = {PICKUP}", CONSISTENCY),
    forbid(
        "duration_under_24_hours",
        f"{trips.WALL_CLOCK_SECONDS} > 24 * 3600",
        CONSISTENCY,
    ),
    forbid(
        "vendor6_dispatch_fields_stay_null",
        f"vendor_id = {codes.APP_VENDOR} AND passenger_count IS NOT NULL",
        CONSISTENCY,
        STRICT,
    ),
    forbid(
        "dispatch_fields_null_as_a_set",
        charges.DISPATCH_PARTIALLY_NULL,
        CONSISTENCY,
        STRICT,
    ),
)

NO_EXACT_DUPLICATES = Check(
    "no_exact_duplicate_rows",
    UNIQUENESS,
    TOLERANT,
    failed="coalesce(sum(copies - 1), 0)",
    total="coalesce(sum(copies), 0)",
)


def _forbid_for_vendor(
    name: str, vendor: int, condition: str, policy: Policy = TOLERANT
) -> Check:
    """Build a check scoped to one vendor's rows, so a small vendor's failure rate is not diluted."""
    vendor_filter = f"vendor_id = {vendor}"
    check = forbid(name, f"{vendor_filter} AND {condition}", BUSINESS, policy)
    return replace(check, total=f"count_if({vendor_filter})", scope="vendor_rows")


FARE_IMPLIES_DISTANCE = forbid(
    "fare_implies_some_distance", "fare_amount > 0 AND trip_distance = 0", BUSINESS
)
CHARGE_CHECKS = (
    *(
        _forbid_for_vendor(
            f"total_equals_sum_of_charges_v{vendor}",
            vendor,
            f"NOT {charges.charges_match_total(columns)}",
        )
        for vendor, columns in {1: charges.BASE_CHARGES, 2: charges.ALL_CHARGES}.items()
    ),
    _forbid_for_vendor(
        "vendor6_fare_stays_placeholder", codes.APP_VENDOR, "fare_amount > 10", STRICT
    ),
    forbid("fare_plausible_for_duration", trips.IS_INSTANT_FARE, BUSINESS),
    forbid("no_tip_recorded_on_cash", trips.IS_CASH_TIP, BUSINESS),
    FARE_IMPLIES_DISTANCE,
    # Use hundredths of a mile so floating-point error cannot push exactly 100 mph over the limit.
    forbid(
        "implied_speed_under_100mph",
        f"try_divide(rint(trip_distance * 100) * 36, {trips.WALL_CLOCK_SECONDS}) > 100",
        BUSINESS,
    ),
)

LOOKUP_CHECKS = tuple(
    check
    for role in ZONE_ROLES
    for check in (
        foreign_keys_exist(
            f"{role}_zone_exists_in_lookup", role, CONSISTENCY, BLOCKING
        ),
        no_orphan_rows(
            f"trips_with_unmatched_{role}_zone", role, CONSISTENCY, ADVISORY
        ),
    )
)

# Older files have no cbd_congestion_fee column, so its nulls do not indicate a load problem.
_COMPARED_COLUMNS = tuple(name for name in TRIP if name != "cbd_congestion_fee")
_ON_BOTH_SIDES = "landed_rows > 0 AND loaded_rows > 0"
_COMPARED_ROWS = sum_where("landed_rows", _ON_BOTH_SIDES)

FIDELITY_CHECKS = (
    Check(
        "every_landed_file_is_loaded",
        BUSINESS,
        BLOCKING,
        failed="count_if(landed_rows > 0 AND loaded_rows = 0)",
        total="count_if(landed_rows > 0)",
        scope="source_files",
    ),
    Check(
        "row_count_matches_source",
        BUSINESS,
        BLOCKING,
        failed=f"abs({sum_where('loaded_rows - landed_rows', _ON_BOTH_SIDES)})",
        total=_COMPARED_ROWS,
        scope="source_rows",
    ),
    *(
        Check(
            f"no_nulls_added_{column}",
            COMPLETENESS,
            BLOCKING,
            failed=f"greatest({sum_where(column, _ON_BOTH_SIDES)}, 0)",
            total=_COMPARED_ROWS,
            scope="source_rows",
        )
        for column in _COMPARED_COLUMNS
    ),
)


def _reconcile_files(tables: Tables) -> DataFrame:
    """Return landed and loaded row counts and each column's null count delta, per file name."""

    def compute_file_stats(df: DataFrame, is_loaded: bool) -> DataFrame:
        null_counts = {
            column: f"count_if({column} IS NULL)" for column in _COMPARED_COLUMNS
        }
        return df.groupBy("source_file").agg(
            *to_aliased_columns(
                loaded=str(is_loaded), row_count="count(*)", **null_counts
            )
        )

    landed_df = compute_file_stats(
        trips.with_bronze_names(tables["trip_landing"]), is_loaded=False
    )
    return (
        landed_df.union(compute_file_stats(tables["bronze_trips"], is_loaded=True))
        .groupBy(*to_aliased_columns(file_name=file_name("source_file")))
        .agg(
            *to_aliased_columns(
                landed_rows=sum_where("row_count", "NOT loaded"),
                loaded_rows=sum_where("row_count", "loaded"),
                **{
                    name: f"sum(IF(loaded, {name}, -{name}))"
                    for name in _COMPARED_COLUMNS
                },
            )
        )
    )


def _count_row_occurrences(tables: Tables) -> DataFrame:
    """Count the ``copies`` of each distinct row. Only candidate duplicates are shuffled in full."""
    trips_df = tables["bronze_trips"]
    duplicate_filter = build_duplicate_filter(trips_df, [*TRIP])
    counts_df = count_by_key(duplicate_filter.keep(trips_df), [*TRIP]).select("copies")
    return counts_df.union(duplicate_filter.rest(trips_df).selectExpr("1L"))


def _count_zone_references(tables: Tables) -> DataFrame:
    return count_key_references(
        tables["bronze_trips"], ZONE_ROLES, tables["bronze_zones"].select("location_id")
    )


CHECK_GROUPS = (
    CheckGroup(
        TABLE,
        lambda tables: tables["bronze_trips"],
        COMPLETENESS_CHECKS + VALIDITY_CHECKS + CONSISTENCY_CHECKS + CHARGE_CHECKS,
    ),
    CheckGroup(TABLE, _count_row_occurrences, (NO_EXACT_DUPLICATES,)),
    CheckGroup(TABLE, _count_zone_references, LOOKUP_CHECKS),
    CheckGroup(TABLE, _reconcile_files, FIDELITY_CHECKS),
)
