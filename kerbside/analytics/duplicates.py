"""Detect exact duplicate trips, merge key conflicts and near-duplicates caused by clock drift."""

from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns, struct
from kerbside.functions.times import EPOCH, seconds_between
from kerbside.layers.trips import HAS_BOTH_TIMES
from kerbside.operators.components import connected_components
from kerbside.operators.dedupe import count_by_key, find_duplicate_candidates
from kerbside.operators.joins import lookup_join, uniform_salted_join
from kerbside.schemas import DROPOFF, PICKUP, TRIP, TRIP_KEY
from kerbside.session import materialize

# Trip key columns that do not change when a meter resends a trip.
_NON_TIME_KEY_COLUMNS = tuple(
    name for name in TRIP_KEY if name not in (PICKUP, DROPOFF)
)

_TIME_BUCKET_SECONDS = 6 * 3600


def find_merge_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Find trip keys shared by multiple rows. ``versions > 1`` indicates conflicting values."""
    non_key_struct = struct(name for name in TRIP if name not in TRIP_KEY)
    return (
        find_duplicate_candidates(bronze, TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            *to_aliased_columns(
                copies="count(*)",
                excess_rows="count(*) - 1",
                versions=f"count(DISTINCT {non_key_struct})",
                files="count(DISTINCT source_file)",
                min_fare="min(fare_amount)",
                max_fare="max(fare_amount)",
            )
        )
        .filter("copies > 1")
    )


def count_duplicates_by_file(bronze: DataFrame) -> DataFrame:
    """Count each file's new rows, within-file duplicates and duplicates of rows in earlier files.

    Rows count as new by default. Only the few duplicate candidates are compared in full.
    """
    earliest_or_null = "IF(count(ingestion_time) = count(*), min(ingestion_time), NULL)"
    copies_per_file = (
        find_duplicate_candidates(bronze, list(TRIP))
        .groupBy(*to_aliased_columns(content=struct(TRIP)), "source_file")
        .agg(*to_aliased_columns(copies="count(*)", arrival=earliest_or_null))
    )
    # After aggregation, each window partition has one row per file regardless of duplicate count.
    is_first_file = (
        "row_number() OVER (PARTITION BY content ORDER BY arrival, source_file) = 1"
    )
    duplicate_counts = copies_per_file.select(
        "source_file",
        *to_aliased_columns(
            own_repeats="copies - 1", of_others=f"IF({is_first_file}, 0, 1)"
        ),
    )
    return (
        count_by_key(bronze, ["source_file"])
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            *to_aliased_columns(
                total_rows="sum(copies)",
                repeats_within="coalesce(sum(own_repeats), 0)",
                repeats_of_other_files="coalesce(sum(of_others), 0)",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                new_rows="total_rows - repeats_within - repeats_of_other_files"
            ),
        )
    )


def group_near_duplicate_trips(bronze: DataFrame, max_drift: int = 60) -> DataFrame:
    """Transitively group trip keys that differ only by up to ``max_drift`` seconds per timestamp.

    Each key is treated as a 2D point (pickup, dropoff). To avoid enumerating point pairs, a sort
    first collapses most groups into a single run of consecutive matches. A grid index then finds
    the few edges between runs, and connected components merges the linked runs.
    """
    points = materialize(_assign_runs(bronze, max_drift))
    components = connected_components(_find_edges_between_runs(points, max_drift)).toDF(
        "run", "root"
    )
    grouped_keys = uniform_salted_join(
        points, components, ["run"], "x, y", "left"
    ).selectExpr(*TRIP_KEY, "coalesce(root, run) AS chain")
    group_sizes = count_by_key(grouped_keys, ["chain"]).filter("copies > 1")
    return lookup_join(grouped_keys, group_sizes, ["chain"]).selectExpr(
        *TRIP_KEY,
        f"chain.{PICKUP} AS chain_pickup",
        f"chain.{DROPOFF} AS chain_dropoff",
        "copies AS chain_size",
    )


def _assign_runs(bronze: DataFrame, max_drift: int) -> DataFrame:
    """Return near-duplicate candidate keys, each labelled with the first key of its ``run``.

    A run is a sequence of sorted keys, each within ``max_drift`` of the previous one. The window
    is partitioned by time bucket as well as the non-time key columns to spread hot keys across
    tasks. Keys near a bucket boundary are kept because they may have a match in another bucket.
    """
    partition_columns = ", ".join(["slice", *_NON_TIME_KEY_COLUMNS])
    window = f"OVER (PARTITION BY {partition_columns} ORDER BY x, y)"
    near_boundary = f"pmod(x + {max_drift}, {_TIME_BUCKET_SECONDS}) < {2 * max_drift}"
    near_previous = f"x - lag(x) {window} <= {max_drift}"
    near_next = f"lead(x) {window} - x <= {max_drift}"
    key_struct = struct([PICKUP, DROPOFF, *_NON_TIME_KEY_COLUMNS])
    return (
        bronze.filter(HAS_BOTH_TIMES)
        .select(*TRIP_KEY)
        .distinct()
        .select(
            "*",
            *to_aliased_columns(
                x=seconds_between(EPOCH, PICKUP),
                y=seconds_between(EPOCH, DROPOFF),
                slice=f"floor(x / {_TIME_BUCKET_SECONDS})",
            ),
        )
        .select(
            "*",
            *to_aliased_columns(
                may_link=f"{near_boundary} OR {near_previous} OR {near_next}",
                continues=f"{near_previous} AND abs(y - lag(y) {window}) <= {max_drift}",
            ),
        )
        .filter("may_link")
        .selectExpr(
            *TRIP_KEY,
            "x",
            "y",
            f"last(IF(continues, NULL, {key_struct}), true) {window} AS run",
        )
    )


def _find_edges_between_runs(points: DataFrame, max_drift: int) -> DataFrame:
    """Return pairs of runs that share a grid cell or have matching points in adjacent cells.

    Times are whole seconds and cells are ``max_drift + 1`` wide, so all points in a cell match
    each other and the number of points per cell is bounded. The minimum and maximum dropoff per
    pickup second are enough to test for a match between cells.
    """
    cell_width = max_drift + 1
    cell_key = ("cell_x", "cell_y", "ride")
    cells = materialize(
        points.groupBy(
            *to_aliased_columns(
                cell_x=f"floor(x / {cell_width})",
                cell_y=f"floor(y / {cell_width})",
                ride=struct(_NON_TIME_KEY_COLUMNS),
            ),
            "x",
        )
        .agg(*to_aliased_columns(low="min(y)", high="max(y)", runs="collect_set(run)"))
        .groupBy(*cell_key)
        .agg(
            *to_aliased_columns(
                outline="collect_list(struct(x, low, high))",
                runs="sort_array(flatten(collect_list(runs)))",
            )
        )
    )
    # By symmetry, four of the eight neighbour offsets cover each pair of adjacent cells once.
    shifted_cells = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"
    ).selectExpr(
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
        "ride",
        "runs[0] AS other_run",
        "outline AS other_outline",
    )
    within_max_drift = (
        f"greatest(abs(a.x - b.x), a.low - b.high, b.low - a.high) <= {max_drift}"
    )
    cross_cell_edges = (
        cells.join(shifted_cells, list(cell_key))
        .filter(f"exists(outline, a -> exists(other_outline, b -> {within_max_drift}))")
        .selectExpr("runs[0]", "other_run")
    )
    return cells.selectExpr("runs[0]", "explode(runs)").union(cross_cell_edges)
