"""Reconciliation reports across the landing folder, the warehouse layers and the zone lookup."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import to_cents, exact_sum, exact_sum_or_zero
from kerbside.functions.sql import case_when, to_aliased_columns
from kerbside.functions.text import file_name
from kerbside.layers.trips import ZONE_ROLES, with_bronze_names
from kerbside.operators.classify import IS_QUARANTINED
from kerbside.operators.joins import (
    count_rows_per_side,
    count_key_references,
    lookup_join,
)
from kerbside.operators.sieve import build_unmatched_filter
from kerbside.schemas import TRIP
from kerbside.session import materialize


def reconcile_landed_files(landing_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compare each landed file with bronze and mark it ``unloaded``, ``same`` or ``changed``.

    Rows are compared as multisets, by counting each distinct row on both sides.
    """
    landed_df = with_bronze_names(landing_df).withColumnRenamed(
        "source_file", "file_name"
    )
    loaded_df = lookup_join(
        bronze_df.select("*", *to_aliased_columns(file_name=file_name("source_file"))),
        landed_df.select("file_name").distinct(),
        ["file_name"],
        "left_semi",
    )
    state_conditions = {
        "unloaded": "loaded_rows = 0",
        "same": "only_landed + only_loaded = 0",
    }
    return (
        count_rows_per_side(["file_name", *TRIP], landed=landed_df, loaded=loaded_df)
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                landed_rows="sum(landed)",
                loaded_rows="sum(loaded)",
                only_landed="sum(greatest(landed - loaded, 0))",
                only_loaded="sum(greatest(loaded - landed, 0))",
            )
        )
        .select(
            "*",
            *to_aliased_columns(state=case_when(state_conditions, otherwise="changed")),
        )
    )


def _build_row_and_revenue_aggs(
    weights: dict[str, str], rows_template: str, revenue_template: str
) -> dict[str, str]:
    """Build a row count and a revenue aggregate per weight, aliased using the two templates."""
    amount_cents = f"coalesce({to_cents('total_amount')}, 0)"
    return {
        **{
            rows_template.format(name): f"sum({weight})"
            for name, weight in weights.items()
        },
        **{
            revenue_template.format(name): f"sum({weight} * {amount_cents}) / 100"
            for name, weight in weights.items()
        },
    }


def reconcile_rows_by_file(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Split each file's bronze rows and revenue into removed duplicates, quarantine and facts."""
    stages_df = bronze_df.selectExpr(
        "source_file", "total_amount", "'bronze' AS stage"
    ).union(
        silver_df.selectExpr(
            "source_file",
            "total_amount",
            f"IF({IS_QUARANTINED}, 'quarantined', 'fact')",
        )
    )
    weights = {
        "bronze": "IF(stage = 'bronze', 1, 0)",
        "removed": "IF(stage = 'bronze', 1, -1)",
        "quarantined": "IF(stage = 'quarantined', 1, 0)",
        "fact": "IF(stage = 'fact', 1, 0)",
    }
    aggs = _build_row_and_revenue_aggs(weights, "{}_rows", "{}_revenue")
    return stages_df.groupBy("source_file").agg(*to_aliased_columns(**aggs))


def summarize_reload(
    before_df: DataFrame, after_df: DataFrame, landing_df: DataFrame
) -> DataFrame:
    """Summarize a bronze reload by file name, marking each ``replaced``, ``added`` or ``kept``."""
    stages_df = (
        before_df.selectExpr("source_file", "total_amount", "'before' AS stage")
        .union(after_df.selectExpr("source_file", "total_amount", "'after'"))
        .union(landing_df.selectExpr("file_path", "NULL", "'landed'"))
    )
    is_landed = "bool_or(stage = 'landed')"
    was_loaded = "bool_or(stage = 'before')"
    weights = {stage: f"IF(stage = '{stage}', 1, 0)" for stage in ("before", "after")}
    return stages_df.groupBy(
        *to_aliased_columns(file_name=file_name("source_file"))
    ).agg(
        *to_aliased_columns(
            action=case_when(
                {"replaced": f"{is_landed} AND {was_loaded}", "added": is_landed},
                "kept",
            ),
            **_build_row_and_revenue_aggs(weights, "rows_{}", "revenue_{}"),
        )
    )


def detect_delivery_changes(deliveries_df: DataFrame) -> DataFrame:
    """Mark each delivery ``new``, ``unchanged`` or ``changed`` against its file's first delivery.

    Content is hashed once, before any shuffle; only the digests are materialized and compared.
    """
    digests_df = materialize(
        deliveries_df.selectExpr(
            "delivery_id",
            "file_name",
            "landed_at",
            "sha2(csv_text, 256) AS content_sha256",
        )
    )
    first_deliveries_df = digests_df.groupBy("file_name").agg(
        *to_aliased_columns(
            frozen="min(struct(landed_at, delivery_id, content_sha256))"
        )
    )
    state_conditions = {
        "new": "delivery_id = frozen.delivery_id",
        "unchanged": "content_sha256 = frozen.content_sha256",
    }
    return lookup_join(digests_df, first_deliveries_df, ["file_name"]).select(
        "delivery_id",
        "file_name",
        "content_sha256",
        *to_aliased_columns(
            frozen_delivery_id="frozen.delivery_id",
            state=case_when(state_conditions, "changed"),
        ),
    )


def find_unmatched_zones(bronze_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return trip zone ids missing from the lookup, and lookup zones that no trip references."""
    usage_df = count_key_references(
        bronze_df,
        ZONE_ROLES,
        zones_df.select("location_id"),
        revenue=exact_sum("total_amount"),
    )
    return usage_df.filter("key IS NOT NULL AND (uses = 0 OR NOT listed)").select(
        *to_aliased_columns(
            zone_role="role",
            location_id="key",
            problem="IF(listed, 'unused', 'unmatched')",
            trips="uses",
            revenue="coalesce(revenue, 0)",
        )
    )


def summarize_daily_restatements(
    before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Diff two fact snapshots by pickup date: trips added, withdrawn and repriced, plus totals.

    Facts that are identical in both snapshots bypass the join and are aggregated directly.
    """
    join_keys = ["pickup_date", "trip_key"]

    def select_amounts(facts_df: DataFrame, *aliases: str) -> DataFrame:
        amounts = (f"struct(fare_amount, total_amount) AS {alias}" for alias in aliases)
        return facts_df.selectExpr(*join_keys, *amounts)

    change_filter = build_unmatched_filter(
        before_df, after_df, [*join_keys, "fare_amount", "total_amount"]
    )
    sum_aggs = {
        f"{metric}_{snapshot}": exact_sum_or_zero(f"{snapshot}.{amount_col}")
        for metric, amount_col in (
            ("fares", "fare_amount"),
            ("revenue", "total_amount"),
        )
        for snapshot in ("before", "after")
    }
    in_both = "before IS NOT NULL AND after IS NOT NULL"
    return (
        select_amounts(change_filter.keep(before_df), "before")
        .join(select_amounts(change_filter.keep(after_df), "after"), join_keys, "full")
        .union(select_amounts(change_filter.rest(before_df), "before", "after"))
        .groupBy("pickup_date")
        .agg(
            *to_aliased_columns(
                trips_before="count(before)",
                trips_after="count(after)",
                added="count_if(before IS NULL)",
                withdrawn="count_if(after IS NULL)",
                repriced=f"count_if({in_both} AND NOT before.fare_amount <=> after.fare_amount)",
                **sum_aggs,
            )
        )
    )
