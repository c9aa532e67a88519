"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows and the number of iterations is polylogarithmic, even for long chains. Neighbours are
only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if

from orgdata.operators.joins import inner_join, lookup
from orgdata.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of undirected (``a``, ``b``) edges, ignoring self-loops and null ids.

    Returns each ``id`` with its ``group_id``, the minimum id in its component.
    """
    links = materialize(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        links, metrics = materialize_with_metrics(
            _small_star(_large_star(links)), moved=count_if("moved")
        )
        if metrics["moved"] == 0:
            members = links.selectExpr("high AS id", "low AS group_id")
            return members.unionByName(
                links.selectExpr("low AS id", "low AS group_id").distinct()
            )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired = inner_join(edges, _get_min_neighbours(edges), "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
