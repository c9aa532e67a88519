"""Queries for managers, committees and the unit hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgdata.plans import committees, managers, units
from orgdata.settings import DEMO
from orgdata.sinks.tables import write_table
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import new_work_folder
from orgdata.views import VIEWS


def _build_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    """Build a view that is also available to user SQL under the same name."""
    return VIEWS[view_name](Tables.from_folder(spark, data_dir), DEMO)


def managers_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all manager roles with their holders and level ranks."""
    return _build_view(spark, data_dir, "managers_with_level")


def highest_ranked_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single highest-ranked role for each manager."""
    return _build_view(spark, data_dir, "highest_ranked_role")


def unit_committee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return administrative units with their directly linked staff committee."""
    return _build_view(spark, data_dir, "unit_committee")


def unit_committee_inherited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return administrative units with their own or their nearest linked ancestor's committees."""
    return _build_view(spark, data_dir, "unit_committee_inherited")


def engagement_committees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the intranet extract of all engagements and their staff committees."""
    extract_df = committees.engagement_committees(
        Tables.from_folder(spark, data_dir), DEMO
    )
    return write_table(extract_df, new_work_folder(spark, "engagement-committees"))


def committee_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each unit link connects an administrative unit to a committee."""
    return committees.committee_link_check(Tables.from_folder(spark, data_dir), DEMO)


def linked_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of linked units and committees to reveal committee overlap."""
    return committees.linked_unit_groups(Tables.from_folder(spark, data_dir), DEMO)


def nearest_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest manager at or above each engagement's unit, excluding the employee."""
    return managers.nearest_manager(Tables.from_folder(spark, data_dir), DEMO)


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct reports and rank managers by that count within their level."""
    return managers.span_of_control(Tables.from_folder(spark, data_dir), DEMO)


def units_without_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffed units that have no manager, with the acting manager from an ancestor unit."""
    return managers.units_without_manager(Tables.from_folder(spark, data_dir), DEMO)


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's full reporting chain for escalation, flagging cycles."""
    return managers.reporting_chains(Tables.from_folder(spark, data_dir), DEMO)


def unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's ancestors, for use in subtree filters and rollups."""
    return units.unit_ancestors(Tables.from_folder(spark, data_dir).units)


def stale_unit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose stored path, which tree filters rely on, contradicts the parent pointers."""
    return units.stale_unit_paths(Tables.from_folder(spark, data_dir).units)


def unit_tree_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units unreachable from any root, with the cause. Inherited views drop these units."""
    return units.unit_tree_defects(Tables.from_folder(spark, data_dir))


def unit_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid engagements and distinct employees in each unit's subtree."""
    return units.unit_headcount_rollup(Tables.from_folder(spark, data_dir), DEMO)


def approx_subtree_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people with any engagement in each unit's subtree."""
    return units.approx_subtree_headcount(Tables.from_folder(spark, data_dir))
