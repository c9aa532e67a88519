"""The unit hierarchy: ancestors, structural defects and subtree rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from orgdata.functions.text import empty_if_null, normalize_text
from orgdata.operators.grouping import count_per_key
from orgdata.operators.hierarchy import (
    build_ancestor_paths,
    aggregate_ancestors,
    find_unreachable_nodes,
)
from orgdata.operators.joins import inner_join, lookup
from orgdata.plans.employees import paid_jobs
from orgdata.settings import Settings
from orgdata.sources.tables import Tables

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
_SKETCH_BITS = 14


def unit_nodes(units: DataFrame) -> DataFrame:
    return units.withColumnsRenamed({"unit_id": "id", "parent_id": "parent"})


def unit_lineages(units: DataFrame) -> DataFrame:
    """Return each ``unit_id`` with its ``lineage``: itself, then its ancestors, nearest first."""
    return build_ancestor_paths(unit_nodes(units)).selectExpr(
        "id AS unit_id", "path AS lineage", "reaches_root"
    )


def explode_to_ancestors(df: DataFrame, lineages: DataFrame) -> DataFrame:
    """Explode each row to its unit and all ancestors, dropping rows with an unknown unit.

    ``unit_id`` becomes the ancestor ``distance`` levels up, where 0 is the original unit.
    """
    other_columns = [name for name in df.columns if name != "unit_id"]
    joined = inner_join(df, lineages, "unit_id")
    return joined.select(
        posexplode("lineage").alias("distance", "unit_id"), *other_columns
    )


def with_parent_name(units: DataFrame) -> DataFrame:
    parents = units.selectExpr("unit_id AS parent_id", "name AS parent_name")
    return lookup(units, parents, "parent_id")


def unit_ancestors(units: DataFrame) -> DataFrame:
    """Return the closure table: one row per unit and ancestor, including the unit itself."""
    closure = unit_lineages(units).selectExpr(
        "unit_id",
        "if(reaches_root, size(lineage) - 1, -1) AS root_distance",
        "posexplode(lineage) AS (distance, ancestor_id)",
    )
    return closure.selectExpr(
        "unit_id", "ancestor_id", "distance", "distance = root_distance AS is_root"
    )


def stale_unit_paths(units: DataFrame) -> DataFrame:
    """Return units whose stored path differs from the path rebuilt from parent pointers.

    Only units reachable from a root are checked.
    """
    ancestor_paths = aggregate_ancestors(
        unit_nodes(units).withColumn("value", empty_if_null("name")),
        lambda suffix, prefix, steps: concat(prefix, lit("\\"), suffix),
        cycles="abandon",
    )
    rebuilt = ancestor_paths.where("next IS NULL").selectExpr(
        "id AS unit_id", "value AS rebuilt_path", "int(steps - 1) AS depth"
    )
    joined = units.selectExpr("unit_id", "path AS stored_path").join(rebuilt, "unit_id")
    return joined.where(
        ~normalize_text("stored_path").eqNullSafe(normalize_text("rebuilt_path"))
    )


def unit_tree_defects(tables: Tables) -> DataFrame:
    """Return units unreachable from any root, with the cause and the number of affected jobs."""
    defects = find_unreachable_nodes(unit_nodes(tables.units)).withColumnRenamed(
        "id", "unit_id"
    )
    job_counts = count_per_key(tables.engagements, ["unit_id"], "jobs")
    return defects.join(job_counts, "unit_id", "left").fillna({"jobs": 0})


def unit_headcount_rollup(tables: Tables, settings: Settings) -> DataFrame:
    """Count the units, paid jobs and distinct employees in each unit's subtree."""
    lineages = unit_lineages(tables.units)
    jobs = paid_jobs(tables, settings)
    job_counts = count_per_key(jobs, ["unit_id"], "jobs")
    totals = (
        lineages.join(job_counts, "unit_id", "left")
        .selectExpr(
            "posexplode(lineage) AS (distance, unit_id)", "coalesce(jobs, 0) AS jobs"
        )
        .groupBy("unit_id")
        .agg(
            count("*").alias("subtree_units"),
            expr("sum(if(distance = 0, jobs, 0)) AS own_jobs"),
            F.sum("jobs").alias("subtree_jobs"),
        )
    )
    person_counts = (
        explode_to_ancestors(jobs.select("unit_id", "person_id").dropna(), lineages)
        .groupBy("unit_id")
        .agg(count_distinct("person_id").alias("subtree_persons"))
    )
    return totals.join(person_counts, "unit_id", "left").fillna({"subtree_persons": 0})


def approx_subtree_headcount(tables: Tables) -> DataFrame:
    """Return the job count and approximate distinct person count for each unit's subtree.

    Jobs are read once into a HyperLogLog sketch per unit, so the rollup merges sketches rather
    than individual job rows.
    """
    person_hash = when(col("person_id").isNotNull(), xxhash64("person_id"))
    unit_sketches = tables.engagements.groupBy("unit_id").agg(
        count("*").alias("jobs"),
        hll_sketch_agg(person_hash, _SKETCH_BITS).alias("sketch"),
    )
    return (
        unit_lineages(tables.units)
        .join(unit_sketches, "unit_id", "left")
        .select(explode("lineage").alias("unit_id"), "jobs", "sketch")
        .groupBy("unit_id")
        .agg(
            zeroifnull(F.sum("jobs")).alias("subtree_jobs"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_persons"),
        )
    )
