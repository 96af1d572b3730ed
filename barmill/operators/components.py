"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.operators.joins import checkpoint_and_coalesce


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its component, ``least``.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in component
    size, even for a long chain, and no step collects the neighbours of a high-degree node.
    """
    src, dst = edge_list.columns
    edges = checkpoint_and_coalesce(
        edge_list.filter(f"{src} != {dst}")
        .selectExpr(f"greatest({src}, {dst}) as node", f"least({src}, {dst}) as least")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_coalesce(_small_star(_large_star(edges)))
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(least) as lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbour(edges).toDF("least", "lowest")
    return edges.join(min_neighbours, "least", "left").selectExpr(
        "node", "coalesce(lowest, least) as least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    edges_with_min = edges.join(_min_neighbour(edges), "node")
    return edges_with_min.selectExpr(
        "if(least = lowest, node, least) as node", "lowest as least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, least, false) as (member, is_leaf)"
    )
    degrees = endpoints.groupBy("member").agg(
        expr("count(*) as degree"), expr("bool_or(is_leaf) as is_leaf")
    )
    return degrees.filter("is_leaf and degree > 1").isEmpty()
