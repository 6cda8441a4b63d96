"""Origin-destination flows between zones and boroughs."""

import numpy as np
from pyspark.sql import DataFrame

from kerbside.functions.numbers import exact_sum, percent, sum_where
from kerbside.functions.sql import to_aliased_columns
from kerbside.layers.codes import ZONE_COUNT, is_valid_zone_id
from kerbside.layers.fact import elapsed_minutes
from kerbside.layers.zones import with_borough
from kerbside.settings import DEFAULTS, Settings
from kerbside.sources.inline import create_inline_df

_PAGE_RANK_SCHEMA = {
    "location_id": "bigint",
    "pickups": "bigint",
    "dropoffs": "bigint",
    "score": "double",
}


def count_trips_by_route(facts: DataFrame) -> DataFrame:
    """Count trips by ``origin`` and ``destination`` zone. Returns at most 265 x 265 rows."""
    return (
        facts.filter(
            f"{is_valid_zone_id('pickup_location_id')} AND {is_valid_zone_id('dropoff_location_id')}"
        )
        .groupBy(
            *to_aliased_columns(
                origin="pickup_location_id", destination="dropoff_location_id"
            )
        )
        .agg(*to_aliased_columns(trips="count(*)"))
    )


def compute_borough_flows(
    facts: DataFrame, dim_zone: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by pickup and dropoff borough."""
    for role in ("pickup", "dropoff"):
        facts = with_borough(facts, dim_zone, f"{role}_location_id", f"{role}_borough")
    return facts.groupBy("pickup_borough", "dropoff_borough").agg(
        *to_aliased_columns(
            trips="count(*)",
            origin_pct=percent(
                "count(*)", "sum(count(*)) OVER (PARTITION BY pickup_borough)"
            ),
            revenue=exact_sum("total_amount"),
            average_distance="avg(trip_distance)",
            average_minutes=f"avg({elapsed_minutes(settings)})",
        )
    )


def rank_zones_by_activity(facts: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Rank zones by total pickups and dropoffs, including net inflow and top destination."""
    unpivot_expr = "stack(2, origin, true, destination, false) AS (location_id, starts)"
    endpoints = count_trips_by_route(facts).selectExpr(
        "destination", "trips", unpivot_expr
    )
    zone_stats = endpoints.groupBy("location_id").agg(
        *to_aliased_columns(
            pickups=sum_where("trips", "starts"),
            dropoffs=sum_where("trips", "NOT starts"),
            top_destination="max_by(destination, (trips, -destination)) FILTER (WHERE starts)",
        )
    )
    return with_borough(zone_stats, dim_zone, "location_id", "borough").selectExpr(
        "location_id",
        "borough",
        "pickups",
        "dropoffs",
        "dropoffs - pickups AS net_inflow",
        "top_destination",
        # An unpartitioned window is safe here because there is only one row per zone.
        "rank() OVER (ORDER BY pickups + dropoffs DESC) AS activity_rank",
    )


def compute_zone_page_rank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank in the route graph, weighted by trip count.

    The output of :func:`count_trips_by_route` is bounded by the number of zones, so it is collected
    and solved exactly on the driver. Iterating in Spark would take over a hundred additional jobs.
    """
    origins, destinations, counts = (
        column.to_numpy() for column in count_trips_by_route(facts).toArrow()
    )
    adjacency = np.zeros((ZONE_COUNT + 1, ZONE_COUNT + 1), dtype=np.int64)
    adjacency[origins, destinations] = counts
    zone_ids = np.flatnonzero(adjacency.sum(axis=0) + adjacency.sum(axis=1))
    adjacency = adjacency[np.ix_(zone_ids, zone_ids)]
    columns = (
        zone_ids,
        adjacency.sum(axis=1),
        adjacency.sum(axis=0),
        _solve_page_rank(adjacency, damping),
    )
    rows = zip(*(column.tolist() for column in columns), strict=True)
    return create_inline_df(facts.sparkSession, rows, _PAGE_RANK_SCHEMA)


def _solve_page_rank(weights: np.ndarray, damping: float) -> np.ndarray:
    """Solve the PageRank linear system. Dangling nodes distribute their score uniformly."""
    num_nodes = len(weights)
    weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, 1 - damping) / num_nodes,
    )
