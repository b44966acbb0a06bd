"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tillroll.operators.joins import prepare_skew_join
from tillroll.sources.scratch import checkpoint


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node. A component's root is its smallest node.

    ``raw_edges`` has two columns of node ids. Edge direction and duplicates are ignored.
    """
    edges = checkpoint(_orient_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("greatest(a, b) as high", "least(a, b) as low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = prepare_skew_join(edges.groupBy("high").agg(F.min("low"))).toDF(
        "low", "smallest"
    )
    new_edges = edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low")
    )
    return _orient_edges(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_edges = edges.join(prepare_skew_join(min_neighbours), "high").select(
        "low", "smallest"
    )
    return _orient_edges(new_edges.union(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, links_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(links_down) and count(*) > 1 as tangled")
    )
    return nodes.filter("tangled").isEmpty()
