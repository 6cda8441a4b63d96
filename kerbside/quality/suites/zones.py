"""Data quality checks for the zone lookup in bronze and silver."""

from pyspark.sql import DataFrame

from kerbside.functions.sql import literals
from kerbside.layers.codes import (
    AIRPORT_ZONES,
    UNKNOWN_ZONES,
    ZONE_COUNT,
    get_code_lookup,
)
from kerbside.layers.zones import LABEL_COLUMNS
from kerbside.operators.dedupe import count_by_key
from kerbside.operators.joins import count_rows_per_side, flag_members
from kerbside.quality.checks import (
    ADVISORY,
    BLOCKING,
    BUSINESS,
    CONSISTENCY,
    NOT_EMPTY,
    STRICT,
    TOLERANT,
    VALIDITY,
    Check,
    Policy,
    forbid,
    includes,
    not_blank,
    not_null,
    require,
    unique,
    within,
)
from kerbside.quality.suite import CheckGroup, Tables

# These columns take their allowed values from the code set of the same name.
_LABEL_COLUMNS = ("borough", "service_zone")


def _with_domain_flags(tables: Tables, table_name: str) -> DataFrame:
    zones = tables[table_name]
    for column in _LABEL_COLUMNS:
        allowed_labels = get_code_lookup(tables["code_labels"], column).select("label")
        zones = flag_members(zones, column, allowed_labels, f"{column}_listed")
    return zones


def _labels_in_domain(policy: Policy) -> list[Check]:
    return [
        forbid(
            f"{name}_in_domain",
            f"{name} IS NOT NULL AND NOT {name}_listed",
            VALIDITY,
            policy,
        )
        for name in _LABEL_COLUMNS
    ]


def has_all_zones(policy: Policy) -> Check:
    """Build a check that the lookup has exactly ``ZONE_COUNT`` rows."""
    return require(
        f"lookup_has_{ZONE_COUNT}_zones", f"count(*) = {ZONE_COUNT}", BUSINESS, policy
    )


_COMMON_CHECKS = (
    NOT_EMPTY,
    not_null("location_id_not_null", "location_id", BLOCKING),
    not_null("source_file_recorded", "source_file", BLOCKING),
    unique("location_id_unique", "location_id"),
    includes("airport_zones_present", "location_id", AIRPORT_ZONES, STRICT),
)


def _count_zone_names(tables: Tables) -> DataFrame:
    is_known_zone = f"(location_id IN ({literals(UNKNOWN_ZONES)})) IS NOT TRUE"
    return count_by_key(tables["bronze_zones"].filter(is_known_zone), ["zone_name"])


BRONZE_PROBES = (
    CheckGroup(
        "taxi_zones",
        lambda tables: _with_domain_flags(tables, "bronze_zones"),
        (
            *_COMMON_CHECKS,
            *(not_null(f"{column}_not_null", column) for column in LABEL_COLUMNS),
            not_null("ingestion_time_recorded", "ingestion_time"),
            within("location_id_in_range", "location_id", 1, ZONE_COUNT),
            *_labels_in_domain(TOLERANT),
            has_all_zones(STRICT),
        ),
    ),
    # Three island zones share a name. Any other count means that the lookup has changed.
    CheckGroup(
        "taxi_zones",
        _count_zone_names,
        (
            require(
                "zone_names_shared_is_3",
                "sum(nullif(copies, 1)) = 3",
                BUSINESS,
                ADVISORY,
            ),
        ),
    ),
)


def _reconcile_location_ids(tables: Tables) -> DataFrame:
    bronze = tables["bronze_zones"].filter("location_id IS NOT NULL")
    return count_rows_per_side(
        ["location_id"], bronze_rows=bronze, silver_rows=tables["silver_zones"]
    )


SILVER_PROBES = (
    CheckGroup(
        "silver_zones",
        lambda tables: _with_domain_flags(tables, "silver_zones"),
        (
            *_COMMON_CHECKS,
            *map(not_blank, LABEL_COLUMNS),
            within("location_id_in_range", "location_id", 1, ZONE_COUNT, BLOCKING),
            *_labels_in_domain(STRICT),
            has_all_zones(BLOCKING),
            includes(
                "two_unknown_zones_present", "location_id", UNKNOWN_ZONES, BLOCKING
            ),
        ),
    ),
    CheckGroup(
        "silver_zones",
        _reconcile_location_ids,
        (
            require(
                "rows_reconcile_with_bronze",
                "count_if(silver_rows != 1 OR bronze_rows = 0) = 0",
                CONSISTENCY,
                BLOCKING,
            ),
        ),
    ),
)
