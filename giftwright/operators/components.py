"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.sources.scratch import materialize, materialize_result


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the component's smallest node. Roots themselves and isolated nodes have no row.
    """

    def compute_roots() -> DataFrame:
        edges = materialize(_orient_edges(edge_list).distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
        return edges.withColumnRenamed("parent", "root")

    return materialize_result(compute_roots)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``parent`` and drop self-loops."""
    return (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS parent")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], lowest=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    return (
        lookup(edges, _get_min_parents(edges), "node")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    nodes = aggregate(
        endpoints, ["id"], has_parent=bool_or("is_child"), links=count("*")
    )
    return nodes.filter("has_parent AND links > 1").isEmpty()
