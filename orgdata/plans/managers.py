"""Manager roles, their ranks and reporting lines through the unit hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from orgdata.functions.text import rank_in_list, starts_with
from orgdata.operators.grouping import count_per_key, first_row_per_key
from orgdata.operators.hierarchy import build_ancestor_paths, aggregate_ancestors
from orgdata.operators.joins import inner_join, lookup, semi_join
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize


def staff_responsibilities(tables: Tables, settings: Settings) -> DataFrame:
    """Return the ``role_id`` of every staff responsibility, including duplicates."""
    is_staff_class = col("class_id") == settings.staff_responsibility_id
    return tables.manager_responsibilities.where(is_staff_class).select("role_id")


def staff_roles(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per manager role that has a staff responsibility."""
    return semi_join(
        tables.manager_roles, staff_responsibilities(tables, settings), "role_id"
    )


def staff_registrations(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per manager role and matching staff responsibility record."""
    return inner_join(
        tables.manager_roles, staff_responsibilities(tables, settings), "role_id"
    )


def managers_with_level(tables: Tables, settings: Settings) -> DataFrame:
    """Return every role with its holder's name and level rank. Unmatched holders are null."""
    holders = tables.persons.selectExpr("person_id AS holder", "*")
    roles = tables.manager_roles.withColumnRenamed("person_id", "holder")
    return lookup(roles, holders, "holder").select(
        "role_id",
        "person_id",
        "first_name",
        "last_name",
        "level_title",
        rank_in_list("level_title", settings.ranked_levels).alias("level_rank"),
    )


def highest_ranked_role(tables: Tables, settings: Settings) -> DataFrame:
    """Return each manager's top-ranked role. Ties prefer a level title, then the lowest role ID."""
    top_role = min_by(
        struct("role_id", "level_title", "level_rank"),
        expr(
            "struct(level_rank IS NULL, int(level_rank), level_title IS NULL, role_id)"
        ),
    )
    return (
        managers_with_level(tables, settings)
        .where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(top_role.alias("best"), count("*").alias("role_count"))
        .select("person_id", "best.*", "role_count")
    )


def build_manager_chains(units: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each ``unit_id`` with its ``line``: the two nearest distinct managers at or above it.

    Two are enough because only the job's own holder is ever skipped. The hierarchy is therefore
    traversed once per unit, and each job needs a single lookup regardless of depth.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("person_id")
    entry = expr(
        "struct(person_id AS manager_id, unit_id AS manager_unit_id, 0L AS distance)"
    )
    direct_managers = (
        roles.select("unit_id", "person_id")
        .dropna()
        .distinct()
        .withColumn("place", row_number().over(unit_window))
        .where("place <= 2")
        .groupBy("unit_id")
        .agg(sort_array(collect_list(entry)).alias("line"))
    )
    nodes = units.join(direct_managers, "unit_id", "left").selectExpr(
        "unit_id AS id", "parent_id AS parent", "coalesce(line, array()) AS value"
    )
    chains = aggregate_ancestors(
        nodes,
        _extend_manager_chain,
        cycles="settle",
        is_complete=lambda chain, next_id: size(chain) == 2,
    )
    return chains.selectExpr("id AS unit_id", "value AS line")


def _extend_manager_chain(near: Column, far: Column, steps: Column) -> Column:
    new_managers = F.filter(
        far, lambda x: ~array_contains(near["manager_id"], x["manager_id"])
    )
    inherited = transform(
        new_managers, lambda x: x.withField("distance", x["distance"] + steps)
    )
    return F.slice(concat(near, inherited), 1, 2)


def nearest_manager_in_chain() -> Column:
    """Return the first entry in ``line`` whose manager is not the row's own ``person_id``."""
    return expr("get(line, if(get(line, 0).manager_id = person_id, 1, 0))")


def with_nearest_manager(jobs: DataFrame, chains: DataFrame) -> DataFrame:
    """Add ``manager_id``, ``manager_unit_id`` and ``distance`` to rows with a person and a unit."""
    joined = lookup(jobs, chains, "unit_id").withColumn(
        "_manager", nearest_manager_in_chain()
    )
    flattened = joined.select(*jobs.columns, "_manager.*")
    return flattened.withColumn("distance", col("distance").cast("int"))


def build_staff_manager_chains(tables: Tables, settings: Settings) -> DataFrame:
    """Build manager chains from the roles that have a staff responsibility."""
    return build_manager_chains(tables.units, staff_roles(tables, settings))


def nearest_manager(tables: Tables, settings: Settings) -> DataFrame:
    """Return the nearest manager at or above each job's unit, excluding the job's holder."""
    jobs = tables.engagements.select("engagement_id", "person_id", "unit_id")
    return with_nearest_manager(jobs, build_staff_manager_chains(tables, settings))


def span_of_control(tables: Tables, settings: Settings) -> DataFrame:
    """Count jobs, persons and units per nearest manager, ranking by headcount within each level."""
    spans = (
        nearest_manager(tables, settings)
        .where("manager_id IS NOT NULL")
        .groupBy("manager_id")
        .agg(
            count("*").alias("jobs"),
            count_distinct("person_id").alias("person_count"),
            count_distinct("unit_id").alias("unit_count"),
            count_if(col("distance") > 0).alias("inherited_jobs"),
        )
    )
    levels = highest_ranked_role(tables, settings).withColumnRenamed(
        "person_id", "manager_id"
    )
    spans = materialize(
        spans.join(levels.select("manager_id", "level_rank"), "manager_id", "left")
    )

    # Rank distinct span sizes to avoid window partition skew: one level may hold most managers,
    # but n jobs allow only about sqrt(2n) distinct sizes.
    span_keys = ["level_rank", "person_count"]
    level_window = Window.partitionBy("level_rank").orderBy(desc("person_count"))
    rank = F.sum("managers").over(level_window) - col("managers") + 1
    ranks = count_per_key(spans, span_keys, "managers").select(
        *span_keys, rank.alias("span_rank")
    )
    return lookup(spans, ranks, span_keys, null_safe=True).select(
        "manager_id",
        "level_rank",
        "jobs",
        "person_count",
        "unit_count",
        "inherited_jobs",
        "span_rank",
    )


def units_without_manager(tables: Tables, settings: Settings) -> DataFrame:
    """Return staffed administrative units that lack a direct manager, with their acting manager."""
    roles = staff_roles(tables, settings)
    acting_managers = (
        build_manager_chains(tables.units, roles)
        .selectExpr("unit_id", "get(line, 0) AS acting")
        .where("acting.distance IS DISTINCT FROM 0")
    )
    vacancies = count_per_key(
        roles.where("person_id IS NULL"), ["unit_id"], "vacant_roles"
    )
    return (
        tables.units.where(starts_with("path", settings.admin_prefix))
        .join(acting_managers, "unit_id")
        .join(count_per_key(tables.engagements, ["unit_id"], "jobs"), "unit_id")
        .join(vacancies, "unit_id", "left")
        .selectExpr(
            "unit_id",
            "jobs",
            "coalesce(vacant_roles, 0) AS vacant_roles",
            "acting.manager_unit_id AS acting_unit_id",
            "acting.manager_id AS acting_manager_id",
            "int(acting.distance) AS distance",
        )
    )


def reporting_chains(tables: Tables, settings: Settings) -> DataFrame:
    """Return each person's full reporting chain and whether it contains a cycle.

    A person reports to the nearest manager of their primary job. Chains are traversed for managers
    only; everyone else reuses their manager's chain.
    """
    primary_jobs = tables.engagements.where("is_primary AND person_id IS NOT NULL")
    primary_jobs = primary_jobs.select("person_id", "engagement_id", "unit_id")
    deduplicated_jobs = first_row_per_key(
        primary_jobs, ["person_id"], ["engagement_id"]
    )
    reporting_edges = materialize(
        with_nearest_manager(
            deduplicated_jobs, build_staff_manager_chains(tables, settings)
        )
        .where("manager_id IS NOT NULL")
        .selectExpr("person_id AS id", "manager_id AS parent")
    )
    managers = (
        reporting_edges.selectExpr("parent AS id")
        .distinct()
        .join(reporting_edges, "id", "left")
    )
    paths = build_ancestor_paths(managers).withColumnRenamed("id", "parent")

    persons = tables.persons.selectExpr("person_id AS id").join(
        reporting_edges, "id", "left"
    )
    chain_length_expr = "coalesce(nullifzero(array_position(path, id)) - 1, size(path))"
    chains = lookup(persons, paths, "parent").selectExpr(
        "id AS person_id",
        f"coalesce(slice(path, 1, {chain_length_expr}), array()) AS chain",
        "coalesce(is_circular, false) AS is_circular",
    )
    return chains.selectExpr(
        "person_id",
        "chain",
        "size(chain) AS levels",
        "try_element_at(chain, -1) AS top_id",
        "is_circular",
    )
