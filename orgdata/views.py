"""Registry of named views and reports available to Spark SQL queries and the command line."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from graphlib import TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orgdata.functions.dates import parse_end_date
from orgdata.models.outliers import unusual_registrations
from orgdata.models.staffing import cluster_units_by_staffing
from orgdata.plans import (
    audit,
    changes,
    committees,
    employees,
    managers,
    ownership,
    placement,
    quality,
    reports,
    units,
)
from orgdata.session import transfer_to_session, create_isolated_session
from orgdata.settings import Settings
from orgdata.sources.query_files import ViewDefinition, as_subquery
from orgdata.sources.query_inputs import find_referenced_tables
from orgdata.sources.schemas import SCHEMAS
from orgdata.sources.tables import Tables

VIEWS: dict[str, Callable[[Tables, Settings], DataFrame]] = {
    "employee_directory": employees.employee_directory,
    "employee_directory_nested": employees.build_employee_records,
    "names_in_use": lambda t, _: employees.names_in_use(t.persons),
    "primary_email": employees.primary_email,
    "public_phone_book": employees.public_phone_book,
    "person_overview": lambda t, _: employees.person_overview(t),
    "managers_with_level": managers.managers_with_level,
    "highest_ranked_role": managers.highest_ranked_role,
    "nearest_manager": managers.nearest_manager,
    "span_of_control": managers.span_of_control,
    "units_without_manager": managers.units_without_manager,
    "reporting_chains": managers.reporting_chains,
    "unit_committee": committees.unit_committee,
    "distinct_unit_committees": committees.distinct_unit_committees,
    "unit_committee_inherited": committees.unit_committee_inherited,
    "engagement_committees": committees.engagement_committees,
    "engagements_with_committees": lambda t, s: committees.engagement_committees(
        t, s, t.engagements.columns
    ),
    "committee_link_check": committees.committee_link_check,
    "linked_unit_groups": committees.linked_unit_groups,
    "unit_ancestors": lambda t, _: units.unit_ancestors(t.units),
    "stale_unit_paths": lambda t, _: units.stale_unit_paths(t.units),
    "unit_tree_defects": lambda t, _: units.unit_tree_defects(t),
    "unit_headcount_rollup": units.unit_headcount_rollup,
    "approx_subtree_headcount": lambda t, _: units.approx_subtree_headcount(t),
    "manager_audit": audit.manager_audit,
    "audit_all_broken_rules": audit.find_all_rule_violations,
    "audit_findings_rollup": audit.roll_up_findings,
    "departing_manager_cover": audit.departing_manager_cover,
    "flag_new_findings": lambda t, _: reports.flag_new_findings(t.audit_reports),
    "finding_episodes": lambda t, _: reports.finding_episodes(t.audit_reports),
    "sort_findings_danish": lambda t, _: reports.rank_findings(t.audit_reports),
    "placement_plan": lambda t, s: placement.placement_plan(
        t.accounts, t.directory_objects, s
    ),
    "account_move_conflicts": lambda t, s: placement.find_move_conflicts(
        placement.plan_account_placement(t.accounts, t.directory_objects, s),
        t.directory_objects,
    ),
    "container_scope_counts": lambda t, _: placement.container_scope_counts(
        t.accounts, t.directory_objects
    ),
    "container_name_collisions": lambda t, s: placement.container_name_collisions(
        t.units, s
    ),
    "account_employment_check": ownership.employment_check,
    "dated_engagements": lambda t, _: t.engagements.withColumn(
        "end_day", parse_end_date("end_date")
    ),
    "current_engagements": lambda t, _: changes.get_current_jobs(
        t.engagements, t.engagement_changes
    ),
    "engagement_history": lambda t, _: changes.engagement_history(
        t.engagements, t.engagement_changes
    ),
    "daily_unit_jobs": lambda t, _: changes.daily_unit_jobs(
        t.engagements, t.engagement_changes
    ),
    "approx_feed_delay_quantiles": lambda t, _: changes.feed_delay_quantiles(
        t.engagement_changes
    ),
    "result_profile": lambda t, _: quality.profile_master_tables(t),
    "reference_integrity_report": lambda t, _: quality.find_dangling_foreign_keys(t),
    "primary_job_conflicts": lambda t, _: quality.primary_job_conflicts(t),
    "duplicate_person_groups": quality.duplicate_person_groups,
    "unknown_path_suggestions": lambda t, _: quality.unknown_path_suggestions(t),
    "unit_staffing_clusters": cluster_units_by_staffing,
    "unusual_registrations": lambda t, _: unusual_registrations(t),
}


class ViewScope:
    """An isolated namespace of temporary views.

    The scope uses a separate Spark session with the parent session's configuration, so it cannot
    read or modify temporary views of the parent or of other scopes, even across threads. Its views
    last only as long as the scope. Query results belong to the parent session and outlive it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._outer = spark
        self._own = create_isolated_session(spark)

    def add(self, name: str, df: DataFrame) -> None:
        transfer_to_session(self._own, df).createOrReplaceTempView(name)

    def define(
        self, views: Mapping[str, str], params: Mapping[str, Any] | None = None
    ) -> None:
        """Register SQL views in dependency order. Circular dependencies are not allowed.

        Each definition is a query or a ``CREATE VIEW`` statement, whose name is overridden by its
        key in ``views``. A view that references its own name reads the previous definition.
        """
        definitions = {
            name.lower(): ViewDefinition.of(sql) for name, sql in views.items()
        }
        dependencies = {
            name: _find_dependencies(self._own, view.query, params)
            & (definitions.keys() - {name})
            for name, view in definitions.items()
        }
        for name in TopologicalSorter(dependencies).static_order():
            df = self._resolve(definitions[name].query, params)
            columns = definitions[name].columns
            (df.toDF(*columns) if columns else df).createOrReplaceTempView(f"`{name}`")

    def query(self, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a query, binding each ``:name`` parameter from ``params``."""
        return transfer_to_session(self._outer, self._resolve(sql, params))

    def _resolve(self, sql: str, params: Mapping[str, Any] | None) -> DataFrame:
        return self._own.sql(as_subquery(sql), args=dict(params or {}))


def register_views(
    tables: Tables, settings: Settings, names: Iterable[str]
) -> ViewScope:
    """Return a new scope with the named tables and views registered."""
    scope = ViewScope(tables.spark)
    for name in names:
        scope.add(
            name, VIEWS[name](tables, settings) if name in VIEWS else tables[name]
        )
    return scope


def run_sql(
    tables: Tables,
    settings: Settings,
    sql: str,
    params: Mapping[str, Any] | None = None,
    own_views: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run Spark SQL over the tables and views in a ``ViewScope`` local to this call.

    Each ``:name`` parameter is bound from ``params``. ``own_views`` defines additional views, which
    can use the same parameters. Only referenced tables and built-in views are registered, since
    some run eagerly or fetch a whole table as soon as they are built.
    """
    user_views = {
        name.lower(): view_sql for name, view_sql in (own_views or {}).items()
    }
    dependencies = _find_dependencies(tables.spark, sql, params) - user_views.keys()
    for name, view_sql in user_views.items():
        dependencies |= _find_dependencies(
            tables.spark, ViewDefinition.of(view_sql).query, params
        ) - (user_views.keys() - {name})
    scope = register_views(
        tables, settings, [name for name in (*SCHEMAS, *VIEWS) if name in dependencies]
    )
    scope.define(user_views, params)
    return scope.query(sql, params)


def _find_dependencies(
    spark: SparkSession, sql: str, params: Mapping[str, Any] | None
) -> set[str]:
    return find_referenced_tables(spark, as_subquery(sql), params or {})
