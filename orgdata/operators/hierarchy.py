"""Parallel traversal of parent-child hierarchies of any depth, handling orphans and cycles.

Traversal uses pointer jumping: each path is extended by the entire path computed so far for its
next node. Each pass quadruples the path length, so sixteen levels take two passes and a million
take ten. Completed paths are kept separately and not materialized again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from orgdata.operators.joins import inner_join, lookup
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize_with_metrics

Combine = Callable[[Column, Column, Column], Column]
IsComplete = Callable[[Column, Column], Column]

_HOPS_PER_PASS = 3


def aggregate_ancestors(
    nodes: DataFrame,
    combine: Combine,
    *,
    cycles: Literal["abandon", "settle", "lap"],
    is_complete: IsComplete = lambda value, next_id: lit(False),
) -> DataFrame:
    """Aggregate values along the path from each node to its root.

    ``nodes`` has a unique ``id``, a ``parent`` and a ``value``. ``combine(prefix, suffix, steps)``
    merges the values of two adjacent path segments, where the prefix is ``steps`` nodes long; it
    must be associative. A path ends at a null or unknown parent, or when
    ``is_complete(value, next)`` is true.

    Paths that enter a cycle do not terminate. ``cycles`` sets when to stop extending them: once all
    other paths have ended ("abandon"), once their values have also converged ("settle"), or once
    each has traversed its full cycle ("lap").

    Returns one row per node: ``id``; the aggregated ``value``; ``steps``, the number of nodes
    visited; ``last``, the last node visited; ``next``, its parent, null at a root; and ``open``,
    true if the path did not terminate.
    """
    should_continue = ~is_complete(col("value"), col("next"))
    hop = _make_hop_step(combine, should_continue)
    paths = all_paths = nodes.selectExpr(
        "id", "value", "1L AS steps", "id AS last", "parent AS next"
    ).withColumn("open", col("next").isNotNull() & should_continue)
    completed: list[DataFrame] = []
    path_length = 1
    while True:
        segments = all_paths.selectExpr(
            "id AS via", "struct(value, steps, last, next, open) AS far"
        )
        for _ in range(_HOPS_PER_PASS):
            paths = hop(paths, segments)
        path_length *= _HOPS_PER_PASS + 1
        paths, metrics = materialize_with_metrics(
            paths,
            open=count_if("open"),
            ended=count_if("just_ended"),
            changed=count_if("just_changed"),
        )
        paths = paths.drop("just_ended", "just_changed")
        all_paths = union_by_name(paths, *completed)
        # Path lengths are contiguous, so if the last hop completed no path, only cycles remain.
        stop_conditions = {
            "abandon": metrics["ended"] == 0,
            "settle": metrics["ended"] == 0 and metrics["changed"] == 0,
            "lap": metrics["ended"] == 0 and path_length >= metrics["open"],
        }
        if metrics["open"] == 0 or stop_conditions[cycles]:
            return all_paths
        completed.append(paths.where("NOT open"))
        paths = paths.where("open")


def _make_hop_step(
    combine: Combine, should_continue: Column
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that extends each open path by the segment starting at its next node."""
    # Completed paths join on their own id to avoid skew.
    join_key = expr("if(open, next, id)")
    can_extend = expr("open AND far IS NOT NULL")
    combined = combine(col("value"), col("far.value"), col("steps"))
    path_updates = {
        "before": struct("value", "open"),
        "value": when(can_extend, combined).otherwise(col("value")),
        "steps": when(can_extend, expr("steps + far.steps")).otherwise(col("steps")),
        "last": when(can_extend, col("far.last")).otherwise(col("last")),
        "next": when(can_extend, col("far.next")).otherwise(col("next")),
        "open": can_extend & col("far.open"),
    }
    still_open = col("open") & should_continue
    status_cols = {
        "open": still_open,
        "just_ended": col("before.open") & ~still_open,
        "just_changed": expr("value IS DISTINCT FROM before.value"),
    }

    def hop(paths: DataFrame, segments: DataFrame) -> DataFrame:
        joined = lookup(paths.withColumn("via", join_key), segments, "via")
        return (
            joined.withColumns(path_updates)
            .withColumns(status_cols)
            .drop("via", "far", "before")
        )

    return hop


def build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Build the path of each (``id``, ``parent``) row: the node, then its distinct ancestors.

    Returns ``id``, ``path``, ``reaches_root`` and ``is_circular``.
    """
    paths = aggregate_ancestors(
        nodes.withColumn("value", array("id")),
        lambda prefix, suffix, steps: array_union(prefix, suffix),
        cycles="settle",
        is_complete=array_contains,
    )
    return paths.selectExpr(
        "id",
        "value AS path",
        "next IS NULL AS reaches_root",
        "next IS NOT NULL AND array_contains(value, next) AS is_circular",
    )


def find_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Find the (``id``, ``parent``) rows that are unreachable from any root.

    Returns ``id``, ``defect`` ('orphan', 'cycle', 'below_orphan' or 'below_cycle') and ``cause_id``
    (the orphan's id, or the minimum id in the cycle).
    """
    paths = aggregate_ancestors(
        nodes.withColumn("value", col("id")),
        lambda prefix, suffix, steps: least(prefix, suffix),
        cycles="lap",
    )
    orphan_defects = paths.where("NOT open AND next IS NOT NULL").selectExpr(
        "id", "if(last = id, 'orphan', 'below_orphan') AS defect", "last AS cause_id"
    )
    # All open paths have the same length, so their next pointers cover every node of every cycle.
    open_paths = paths.where("open")
    cycle_nodes = open_paths.join(open_paths.selectExpr("next AS id").distinct(), "id")
    cycle_defects = (
        inner_join(
            open_paths,
            cycle_nodes.selectExpr("id AS next", "value AS cause_id"),
            "next",
        )
        .join(cycle_nodes.selectExpr("id", "'cycle' AS defect"), "id", "left")
        .selectExpr("id", "coalesce(defect, 'below_cycle') AS defect", "cause_id")
    )
    return orphan_defects.unionByName(cycle_defects)


def inherit_down_tree(nodes: DataFrame, values: DataFrame) -> DataFrame:
    """Propagate (``id``, ``value``) rows down a forest of (``id``, ``parent``) rows.

    A node keeps its own values. If it has none, or any is null, it also inherits all of its
    parent's values, or null at a root. Returns the distinct (``id``, ``value``) pairs of the nodes
    reachable from a root.
    """
    node_flags = values.groupBy("id").agg(
        expr("bool_or(value IS NOT NULL) AS gives"),
        expr("bool_or(value IS NULL) AS inherits"),
    )
    initial_state = expr(
        "named_struct('givers', if(gives, array(id), array()), 'inherits', nvl(inherits, true))"
    )

    def combine(prefix: Column, suffix: Column, steps: Column) -> Column:
        merged = suffix.withField(
            "givers", array_union(prefix["givers"], suffix["givers"])
        )
        return when(prefix["inherits"], merged).otherwise(prefix)

    # Track only source node ids, so the state size is independent of the number of values per node.
    initial_nodes = nodes.join(node_flags, "id", "left").withColumn(
        "value", initial_state
    )
    reachable = aggregate_ancestors(initial_nodes, combine, cycles="abandon").where(
        "next IS NULL"
    )
    resolved_values = inner_join(
        reachable.selectExpr("id", "explode(value.givers) AS giver"),
        values.where("value IS NOT NULL").selectExpr("id AS giver", "value").distinct(),
        "giver",
    )
    inherited_nulls = reachable.where("value.inherits").select("id")
    return union_by_name(resolved_values.drop("giver").distinct(), inherited_nulls)
