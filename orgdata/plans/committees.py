"""Mappings from administrative units to the staff committees that cover them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    sort_array,
    struct,
)

from orgdata.functions.rules import first_match, holds
from orgdata.functions.text import is_one_of, starts_with
from orgdata.operators.components import connected_components
from orgdata.operators.grouping import count_per_key
from orgdata.operators.hierarchy import inherit_down_tree
from orgdata.operators.joins import (
    fan_out,
    fan_out_by_kind,
    inner_join,
    lookup,
    anti_join,
)
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize


def units_needing_committee(tables: Tables, settings: Settings) -> DataFrame:
    """Return administrative units whose level requires a committee. Null levels are excluded."""
    needs_committee = ~is_one_of("level_title", settings.levels_without_committee)
    units = tables.units.where(
        starts_with("path", settings.admin_prefix) & needs_committee
    )
    return units.select("unit_id", "parent_id", "name", "path")


def with_linked_unit(units: DataFrame, links: DataFrame, output_col: str) -> DataFrame:
    """Add the linked unit's ID as ``output_col``. Links may be stored in either direction.

    Outgoing links take precedence over incoming links. A unit with m outgoing and n incoming links
    produces max(m, 1) * max(n, 1) rows.
    """
    endpoints = links.selectExpr(
        "stack(2, unit_a, 'forward', struct(unit_b AS far_end),"
        " unit_b, 'backward', struct(unit_a AS far_end)) AS (unit_id, kind, value)"
    )
    linked = fan_out_by_kind(units, endpoints, "unit_id", ["forward", "backward"])
    return linked.select(
        *units.columns, coalesce("forward", "backward")["far_end"].alias(output_col)
    )


def select_preferred_links(links: DataFrame) -> DataFrame:
    """Return each unit's outgoing links as (``id``, ``value``), falling back to incoming links."""
    forward = links.selectExpr("unit_a AS id", "unit_b AS value")
    backward = links.selectExpr("unit_b AS id", "unit_a AS value")
    return forward.unionByName(anti_join(backward, forward, "id"))


def distinct_unit_committees(tables: Tables, settings: Settings) -> DataFrame:
    """Return distinct ``unit_committee`` rows, deduplicating links first to limit join fan-out."""
    links = (
        select_preferred_links(tables.unit_links)
        .distinct()
        .toDF("unit_id", "committee_id")
    )
    return fan_out(
        units_needing_committee(tables, settings), materialize(links), "unit_id"
    )


def unit_committee(tables: Tables, settings: Settings) -> DataFrame:
    """Return administrative units with their directly linked committee, or null if unlinked."""
    units = units_needing_committee(tables, settings)
    return with_linked_unit(units, tables.unit_links, "committee_id")


def unit_committee_inherited(tables: Tables, settings: Settings) -> DataFrame:
    """Map each administrative unit to its own committees or those of its nearest linked ancestor.

    If ``unit_committee`` excludes a unit, its entire subtree is excluded here.
    """
    units = units_needing_committee(tables, settings)
    links = select_preferred_links(tables.unit_links)
    inherited = inherit_down_tree(
        units.selectExpr("unit_id AS id", "parent_id AS parent"), links
    )
    enriched = lookup(inherited.toDF("unit_id", "committee_id"), units, "unit_id")
    return enriched.select("unit_id", "name", "parent_id", "committee_id")


def engagement_committees(
    tables: Tables,
    settings: Settings,
    job_columns: Sequence[str] = ("engagement_id", "person_id", "unit_id"),
) -> DataFrame:
    """Join each job to the committees covering it; ``status`` gives the reason if it has none."""
    names = tables.units.selectExpr("unit_id AS committee_id", "name AS committee_name")
    coverage = lookup(
        unit_committee_inherited(tables, settings), names, "committee_id"
    ).selectExpr(
        "unit_id",
        "committee_id",
        "committee_name",
        "if(committee_id IS NULL, 'no_committee', 'covered') AS status",
    )
    jobs = tables.engagements.select(*job_columns)
    joined = fan_out(jobs, materialize(coverage), "unit_id").fillna(
        {"status": "outside_view"}
    )
    return joined.select(*jobs.columns, "committee_id", "committee_name", "status")


def committee_link_check(tables: Tables, settings: Settings) -> DataFrame:
    """Report whether each linked pair connects an administrative unit to a committee."""
    endpoints = sort_array(array("unit_a", "unit_b"))
    pairs = count_per_key(
        tables.unit_links,
        [endpoints[0].alias("low_id"), endpoints[1].alias("high_id")],
        "link_rows",
    )
    tree_flags = struct(
        starts_with("path", settings.admin_prefix).alias("admin"),
        starts_with("path", settings.committee_prefix).alias("committee"),
    )
    for side in ("low", "high"):
        units = tables.units.select(
            col("unit_id").alias(f"{side}_id"), tree_flags.alias(side)
        )
        pairs = lookup(pairs, units, f"{side}_id")
    rules = {
        "unknown_end": expr("low IS NULL OR high IS NULL"),
        "self_link": expr("low_id = high_id"),
        "ok": expr("low.admin AND high.committee OR low.committee AND high.admin"),
    }
    verdict = first_match(rules, otherwise="wrong_trees")
    return pairs.select("low_id", "high_id", "link_rows", verdict.alias("verdict"))


def linked_unit_groups(tables: Tables, settings: Settings) -> DataFrame:
    """Return each linked unit's connected component, with its size and committee count."""
    links = tables.unit_links.selectExpr("unit_a AS a", "unit_b AS b")
    for side in ("a", "b"):
        links = inner_join(links, tables.units.select(col("unit_id").alias(side)), side)
    members = connected_components(links).withColumnRenamed("id", "unit_id")
    is_committee = holds(starts_with("path", settings.committee_prefix))
    groups = (
        members.join(tables.units, "unit_id")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), count_if(is_committee).alias("committees"))
    )
    return lookup(members, groups, "group_id").select("unit_id", *groups.columns)
