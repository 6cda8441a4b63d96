"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and halves long paths on every iteration. Both steps are salted to
distribute the edges of a high-degree node across many tasks.
"""

from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.joins import with_group_totals
from kerbside.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Nodes may be of any orderable type. A node that is its own root is omitted.
    """
    current_edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_totals(adjacency, ["centre"], "neighbour", lowest="min(neighbour)")
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(lowest, centre) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_totals(edges, ["node"], "root", lowest="min(root)")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (member, has_root)")
        .groupBy("member")
        .agg(*to_aliased_columns(unsettled="bool_or(has_root) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
