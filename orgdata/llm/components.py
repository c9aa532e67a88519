"""Connected components of a graph with integer node IDs, computed in few Spark iterations.

The algorithm alternates two steps, as in Kiveris et al. (2014). First, edges are hash-partitioned
by their larger endpoint into buckets of bounded size, and each bucket contracts its local
components into stars. Then a join reattaches each star's leaves to its centre's smallest neighbour.
The leaves of a high-degree node are spread across all buckets and a skewed join can be split, so a
large component is never forced into a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from orgdata.operators.joins import lookup
from orgdata.storage.scratch import materialize_with_metrics


def find_connected_components(edges: DataFrame, lane_edges: int = 100_000) -> DataFrame:
    """Map each ``high`` node to the smallest node in its component. Requires ``high`` > ``low``."""
    edges, metrics = materialize_with_metrics(edges, count=count("*"))
    edges = edges.withColumn("moved", lit(True))
    while True:
        num_buckets = metrics["count"] // lane_edges + 1
        bucketed = edges.groupBy(pmod(xxhash64("high"), lit(num_buckets)))
        edges, metrics = materialize_with_metrics(
            bucketed.applyInArrow(
                _contract_edges, "high long, low long, moved boolean"
            ),
            count=count("*"),
            moved=count_if("moved"),
        )
        if num_buckets == 1 or not metrics["moved"]:
            return edges.drop("moved")
        parents = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("least")
        )
        edges = lookup(edges, parents, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points to the smallest node in its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def forest_to_edges(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Convert a union-find forest over the ascending ``ids`` into node-to-root edges."""
    has_parent = roots != np.arange(len(ids))
    return pa.table({"high": ids[has_parent], "low": ids[roots[has_parent]]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.array([edges["high"].to_numpy(), edges["low"].to_numpy()])
    ids, (high, low) = np.unique(endpoints, return_inverse=True)
    roots = merge_trees(np.arange(len(ids)), high, low)
    changed = edges["moved"].to_numpy().any() or (roots[high] != low).any()
    contracted = forest_to_edges(ids, roots)
    return contracted.append_column("moved", pa.repeat(bool(changed), len(contracted)))
