"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows logarithmically with component size, regardless of graph diameter. Each
step is an aggregation and a join, so no task has to collect a node's neighbors.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.keys import aggregate_per_key
from quotemill.storage.scratch import materialize, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected ``(node, parent)`` edges, return one row per node with its component's root as ``parent``.

    The root is the smallest node in the component and has no row of its own.
    """
    edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    with ExitStack() as staged_tables:
        while True:
            # Drop the previous iteration's table once the next one is written.
            with staged_tables.pop_all():
                edges = staged_tables.enter_context(staged(edges.distinct(), "links"))
            if _is_star_forest(edges):
                return materialize(edges, "components")
            edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(parent AS node, 0 AS up)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(up) > 0 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = aggregate_per_key(edges, "node", F.min("parent")).toDF(
        "parent", "least"
    )
    return (
        edges.join(min_neighbors, "parent", "left")
        .selectExpr("node", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = aggregate_per_key(edges, "node", F.min("parent").alias("least"))
    return edges.join(min_neighbors, "node").selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
