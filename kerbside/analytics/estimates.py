"""Approximate aggregations that avoid the cost of a full deduplication or sort."""

from pyspark.sql import DataFrame

from kerbside.functions.keys import fingerprint
from kerbside.functions.numbers import sum_where
from kerbside.functions.sql import literals, to_aliased_columns
from kerbside.functions.times import day_of
from kerbside.layers.trips import WALL_CLOCK_SECONDS, ZONE_ROLES
from kerbside.operators.dedupe import count_by_key
from kerbside.operators.joins import lookup_join
from kerbside.schemas import SOURCE_COLUMN_NAMES, PICKUP, TRIP_KEY

QUANTILES = (0.5, 0.9, 0.99, 0.999)

# 2**14 registers give a standard error below 1% and near-exact counts at low cardinality.
_HLL_BITS = 14

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_daily_distinct_trips(bronze: DataFrame) -> DataFrame:
    """Return daily row counts with HyperLogLog estimates of distinct trips and routes."""

    def approx_distinct(columns: tuple[str, ...]) -> str:
        # A sketch built by a single task depends on row order. After a self-union the estimate
        # uses only the registers, so duplicates and partitioning cannot affect it.
        sketch = f"hll_sketch_agg({fingerprint(columns)}, {_HLL_BITS})"
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return bronze.groupBy(*to_aliased_columns(pickup_date=day_of(PICKUP))).agg(
        *to_aliased_columns(
            total_rows="count(*)",
            approx_trips=approx_distinct(TRIP_KEY),
            approx_routes=approx_distinct(tuple(ZONE_ROLES.values())),
        )
    )


def estimate_measure_quantiles(
    bronze: DataFrame, quantiles: tuple[float, ...] = QUANTILES
) -> DataFrame:
    """Estimate distance, fare and duration quantiles per vendor using mergeable sketches."""
    measures = {
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "duration_seconds": f"CAST({WALL_CLOCK_SECONDS} AS double)",
    }
    quantile_array = f"array({literals(quantiles)})"
    summaries = (
        f"struct('{name}' AS measure, count({expr}) AS value_count,"
        f" percentile_approx({expr}, {quantile_array}, {_QUANTILE_ACCURACY}) AS estimates)"
        for name, expr in measures.items()
    )
    return (
        bronze.groupBy("vendor_id")
        .agg(*to_aliased_columns(summaries=f"array({', '.join(summaries)})"))
        .selectExpr("vendor_id", "inline(summaries)")
        .selectExpr(
            "*",
            f"inline(arrays_zip({quantile_array}, estimates)) AS (quantile, estimate)",
        )
        .select("vendor_id", "measure", "quantile", "value_count", "estimate")
    )


def estimate_landing_overlap(landing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Estimate how many rows of each landing file already exist in bronze, from any source file.

    Only bronze rows with a pickup date present in ``landing`` are shuffled, and only as 64-bit
    fingerprints of the trip key. There are no false negatives, but a hash collision can cause a
    new trip to be counted as existing.
    """
    day_columns = to_aliased_columns(day=day_of(PICKUP))
    bronze_keys = bronze.select(
        *day_columns, *to_aliased_columns(trip=fingerprint(TRIP_KEY))
    )
    existing_keys = lookup_join(
        bronze_keys, landing.select(*day_columns).distinct(), ["day"], "left_semi"
    )
    landing_key = fingerprint(SOURCE_COLUMN_NAMES.get(name, name) for name in TRIP_KEY)
    return (
        count_by_key(
            landing.select("file_path", *to_aliased_columns(trip=landing_key)),
            ["file_path", "trip"],
        )
        .join(
            existing_keys.select("trip").distinct().selectExpr("*", "true AS known"),
            "trip",
            "left",
        )
        .groupBy("file_path")
        .agg(
            *to_aliased_columns(
                landed_rows="sum(copies)",
                approx_known_rows=sum_where("copies", "known"),
            )
        )
    )
