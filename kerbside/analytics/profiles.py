"""Data profiling reports for checking the raw and classified tables before downstream use."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import exact_sum, percent
from kerbside.functions.sql import case_when, literal, to_aliased_columns
from kerbside.functions.text import extract_month
from kerbside.functions.times import truncate_to_month, month_text
from kerbside.layers import charges
from kerbside.layers.codes import UNKNOWN
from kerbside.operators.classify import VIEW_NAME
from kerbside.operators.dedupe import count_by_key
from kerbside.operators.profile import with_percent_of_total
from kerbside.schemas import DIM_ZONE, PICKUP

# Maps each code set to the bronze column that uses it.
CODED_COLUMNS = {
    "vendor": "vendor_id",
    "ratecode": "ratecode_id",
    "payment_type": "payment_type",
    "trip_type": "trip_type",
}


def profile_zone_lookup(zones: DataFrame, name_limit: int = 20) -> DataFrame:
    """Profile the zone lookup table, returning one row per ``metric`` and ``item``.

    Reports row and null counts, distinct and duplicate IDs, label frequencies, and the first
    ``name_limit`` zone names in sort order.
    """
    metrics = [
        "'total_rows', NULL, count(*)",
        "'distinct_location_ids', NULL, count(DISTINCT location_id)",
        *(
            f"'null_rows', '{column}', count_if({column} IS NULL)"
            for column in DIM_ZONE
        ),
    ]
    totals = zones.selectExpr(
        f"stack({len(metrics)}, {', '.join(metrics)}) AS (metric, item, row_count)"
    )
    items = zones.selectExpr(
        "stack(3, 'repeated_id', CAST(location_id AS string), 'borough', borough,"
        " 'service_zone', service_zone) AS (metric, item)"
    )
    frequencies = count_by_key(items, ["metric", "item"]).filter(
        "metric != 'repeated_id' OR copies > 1"
    )
    name_counts = (
        count_by_key(zones, ["zone_name"]).orderBy("zone_name").limit(name_limit)
    )
    return totals.union(frequencies).union(
        name_counts.selectExpr("'first_zone_names'", "*")
    )


def compute_code_distribution(bronze: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each value of the coded trip columns and flag whether it exists in ``labels``."""
    stack_args = ", ".join(
        f"{literal(code_set)}, {column}" for code_set, column in CODED_COLUMNS.items()
    )
    codes = bronze.selectExpr(
        f"stack({len(CODED_COLUMNS)}, {stack_args}) AS (code_set, code)"
    )
    return (
        count_by_key(codes, ["code_set", "code"])
        .join(labels, ["code_set", "code"], "left")
        .selectExpr(
            "code_set",
            "code",
            f"coalesce(label, '{UNKNOWN}') AS label",
            "label IS NOT NULL AS listed",
            "copies AS trips",
            f"{percent('copies', 'sum(copies) OVER (PARTITION BY code_set)', digits=3)} AS pct",
        )
    )


def profile_vendor_conventions(bronze: DataFrame) -> DataFrame:
    """Profile charge reconciliation and dispatch field completeness by vendor and month."""
    monthly_stats = bronze.groupBy(
        "vendor_id", *to_aliased_columns(month=truncate_to_month(PICKUP))
    ).agg(
        *to_aliased_columns(
            pickup_month=month_text(truncate_to_month(PICKUP)),
            trips="count(*)",
            base_identity_rows=f"count_if({charges.charges_match_total(charges.BASE_CHARGES)})",
            full_identity_rows=f"count_if({charges.charges_match_total(charges.ALL_CHARGES)})",
            dispatch_full_rows=f"count_if({charges.DISPATCH_ALL_PRESENT})",
            dispatch_empty_rows=f"count_if({charges.DISPATCH_ALL_NULL})",
            dispatch_mixed_rows=f"count_if({charges.DISPATCH_PARTIALLY_NULL})",
        )
    )
    return monthly_stats.drop("month")


def profile_pickup_months_by_file_month(bronze: DataFrame) -> DataFrame:
    """Count trips by file month and pickup month, flagging late-arriving and future-dated rows."""
    # Pre-aggregate by file so that the regex and date formatting run on only a few rows.
    counts_by_file = bronze.groupBy(
        "source_file", *to_aliased_columns(month=truncate_to_month(PICKUP))
    ).count()
    relation_conditions = {
        "same": "pickup_month = file_month",
        "late": "pickup_month < file_month",
        "ahead": "pickup_month > file_month",
    }
    return (
        counts_by_file.select(
            "*",
            *to_aliased_columns(
                file_month=extract_month("source_file"),
                pickup_month=month_text("month"),
            ),
        )
        .groupBy("file_month", "pickup_month")
        .agg(
            *to_aliased_columns(
                relation=case_when(relation_conditions, otherwise="unknown"),
                trips="sum(count)",
                files="count(source_file)",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                pct=percent("trips", "sum(trips) OVER (PARTITION BY file_month)")
            ),
        )
    )


def compute_status_distribution(silver: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by stored data quality status, with the view each maps to."""
    counts = silver.groupBy("dq_status").agg(
        *to_aliased_columns(
            view_name=VIEW_NAME, trips="count(*)", revenue=exact_sum("total_amount")
        )
    )
    distribution = with_percent_of_total(counts, "trips", "pct", digits=3)
    return distribution.select("dq_status", "view_name", "trips", "pct", "revenue")


def summarize_quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """Count each failure reason's occurrences, affected trips and trips with no other reason."""
    return (
        quarantined.selectExpr(
            "fail_reasons", "explode(array_distinct(fail_reasons)) AS reason"
        )
        .select(
            "*",
            *to_aliased_columns(
                other_entries="size(array_remove(fail_reasons, reason))"
            ),
        )
        .groupBy("reason")
        .agg(
            *to_aliased_columns(
                mentions="sum(size(fail_reasons) - other_entries)",
                trips="count(*)",
                sole_reason_trips="count_if(other_entries = 0)",
            )
        )
    )
