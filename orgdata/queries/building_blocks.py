"""Individual pipeline steps, each run in isolation on full tables.

Use them to debug why a row is included in or missing from a result, and as usage examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from orgdata.functions import dates, dn, text
from orgdata.functions.rules import first_match
from orgdata.jobs.export import ExportSettings, write_formats
from orgdata.operators import grouping, hierarchy, joins, nesting, ordering
from orgdata.plans import (
    audit,
    committees,
    employees,
    managers,
    placement,
    reports,
    units,
)
from orgdata.settings import DEMO
from orgdata.sinks.documents import write_documents
from orgdata.sinks.formats import Csv, Json, Xml
from orgdata.sources import documents
from orgdata.sources.csv_files import read_quoted_csv
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize, new_work_folder
from orgdata.views import run_sql

NUM_LARGEST_UNITS = 10


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias engagement columns to report headers with dots, slashes, '@' and Danish letters."""
    engagements = Tables.from_folder(spark, data_dir).engagements
    projected_df = engagements.select(
        "engagement_id", "job_number", "is_primary", "job_title"
    )
    return projected_df.toDF("uuid", "Tj.nr", "Ansættelse@primær", "Stilling/titel")


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each engagement's job number and end date are blank."""
    flags = [
        text.is_blank(name).alias(f"no_{name}") for name in ("job_number", "end_date")
    ]
    return Tables.from_folder(spark, data_dir).engagements.select(
        "engagement_id", *flags
    )


def preferred_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's display names for the employee directory."""
    return employees.names_in_use(Tables.from_folder(spark, data_dir).persons)


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's full name as shown in the audit report."""
    name = text.full_name("first_name", "last_name").alias("full_name")
    return Tables.from_folder(spark, data_dir).persons.select("person_id", name)


def manager_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's manager flag for the employee directory."""
    tables = Tables.from_folder(spark, data_dir)
    return employees.with_manager_flag(
        tables.persons.select("person_id"), tables.manager_roles
    )


def level_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw level title with its rank and role count."""
    roles = Tables.from_folder(spark, data_dir).manager_roles
    rank = text.rank_in_list("level_title", DEMO.ranked_levels)
    return grouping.count_per_key(roles, ["level_title"], "roles").withColumn(
        "level_rank", rank
    )


def parse_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct end date string with its parsed date and engagement count."""
    engagements = Tables.from_folder(spark, data_dir).engagements
    end_date_counts = grouping.count_per_key(engagements, ["end_date"], "jobs")
    return end_date_counts.withColumn("end_day", dates.parse_end_date("end_date"))


def days_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engagements by days remaining; null means a missing or unparseable end date."""
    days_left = dates.days_until(dates.parse_end_date("end_date"), lit(DEMO.run_time))
    engagements = Tables.from_folder(spark, data_dir).engagements
    return grouping.count_per_key(engagements, [days_left.alias("days_left")], "jobs")


def sanitize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each unit name for use as a container name."""
    container_name = dn.sanitize_name("name").alias("container_name")
    return Tables.from_folder(spark, data_dir).units.select(
        "unit_id", "name", container_name
    )


def path_to_dn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each unit's path to the distinguished name (DN) of its container."""
    container_dn = dn.path_to_dn("path", DEMO.root_dn).alias("dn")
    return Tables.from_folder(spark, data_dir).units.select("unit_id", container_dn)


def parent_dn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DN of each directory object's parent container."""
    objects = Tables.from_folder(spark, data_dir).directory_objects
    return objects.select("dn", dn.parent_dn("dn").alias("parent_dn"))


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person and unit hyperlinks for each manager role."""
    tables = Tables.from_folder(spark, data_dir)
    roles_with_links = reports.with_links(tables.manager_roles, tables, DEMO.host)
    return roles_with_links.select("role_id", "person_link", "unit_link")


def value_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter engagements to those paid monthly or hourly."""
    return employees.paid_jobs(Tables.from_folder(spark, data_dir), DEMO)


def path_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter units to the administrative hierarchy by path prefix."""
    return employees.admin_units(Tables.from_folder(spark, data_dir), DEMO)


def exclude_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administrative units, excluding levels that have no committees."""
    return committees.units_needing_committee(Tables.from_folder(spark, data_dir), DEMO)


def directory_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts found by 'subtree' and 'one_level' searches of the managed root."""
    accounts = Tables.from_folder(spark, data_dir).accounts.select("account_id", "dn")
    subtree_df = placement.search(accounts, DEMO.root_dn).withColumn(
        "scope", lit("subtree")
    )
    one_level_df = placement.search(accounts, DEMO.root_dn, one_level=True)
    return subtree_df.unionByName(one_level_df.withColumn("scope", lit("one_level")))


def first_matching_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rule each primary engagement would violate if its holder were a manager."""
    rule_id = first_match(audit.build_job_rules(DEMO, lit(DEMO.run_time))).alias(
        "rule_id"
    )
    primary_engagements = Tables.from_folder(spark, data_dir).engagements.where(
        "is_primary"
    )
    return primary_engagements.select("engagement_id", rule_id).dropna()


def person_engagement_unit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join engagements to their persons and units."""
    tables = Tables.from_folder(spark, data_dir)
    person_engagements = joins.inner_join(
        tables.engagements, tables.persons, "person_id"
    )
    return joins.inner_join(person_engagements, tables.units, "unit_id").selectExpr(
        "engagement_id",
        "person_id",
        "first_name",
        "last_name",
        "unit_id",
        "name AS unit_name",
    )


def optional_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each engagement's class code and title, leaving nulls for unknown classes."""
    tables = Tables.from_folder(spark, data_dir)
    engagements = tables.engagements.selectExpr(
        "engagement_id", "job_class_id AS class_id"
    )
    return joins.lookup(engagements, tables.classes, "class_id")


def role_holder_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join manager roles to their holders' display names, keeping vacant roles."""
    tables = Tables.from_folder(spark, data_dir)
    roles = tables.manager_roles.select("role_id", "person_id")
    return joins.lookup(roles, employees.names_in_use(tables.persons), "person_id")


def responsibility_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles in scope for the audit, with one row per staff responsibility."""
    return managers.staff_registrations(Tables.from_folder(spark, data_dir), DEMO)


def primary_engagement_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join manager roles to their holders' primary engagements, with nulls if none exist."""
    tables = Tables.from_folder(spark, data_dir)
    role_engagements = audit.Audit(tables, DEMO).with_primary_jobs(tables.manager_roles)
    return role_engagements.select("role_id", "person_id", *audit.JOB_DETAIL_COLUMNS)


def contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's phone/mobile pairs, which fan out engagement rows in the directory."""
    tables = Tables.from_folder(spark, data_dir)
    persons = tables.persons.select("person_id")
    return employees.with_contacts(persons, tables.addresses, DEMO).drop("email")


def parent_unit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit with its parent's name."""
    units_with_parent = units.with_parent_name(
        Tables.from_folder(spark, data_dir).units
    )
    return units_with_parent.select("unit_id", "name", "parent_id", "parent_name")


def parent_role_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each manager role, count the roles its holder has in the parent unit."""
    tables = Tables.from_folder(spark, data_dir)
    roles = audit.with_unit_attributes(tables.manager_roles, tables, DEMO)
    return roles.select("role_id", "parent_id", "parent_roles").fillna(
        {"parent_roles": 0}
    )


def symmetric_link_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all units, including committees, to the units linked in either direction."""
    tables = Tables.from_folder(spark, data_dir)
    all_units = tables.units.select("unit_id")
    return committees.with_linked_unit(all_units, tables.unit_links, "linked_id")


def missing_role_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagements whose holder has no manager role."""
    tables = Tables.from_folder(spark, data_dir)
    engagements = tables.engagements.select("person_id", "engagement_id", "job_title")
    return joins.anti_join(engagements, tables.manager_roles, "person_id")


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with multiple staff manager registrations, along with their counts."""
    return audit.find_multi_manager_units(Tables.from_folder(spark, data_dir), DEMO)


def duplicate_key_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roles, regardless of responsibility, in units with multiple staff managers."""
    tables = Tables.from_folder(spark, data_dir)
    roles = tables.manager_roles.select("unit_id", "role_id", "person_id")
    return joins.semi_join(
        roles, audit.find_multi_manager_units(tables, DEMO), "unit_id"
    )


def inherit_down_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units reachable from a root, filling null level titles from the nearest ancestor."""
    nodes = units.unit_nodes(Tables.from_folder(spark, data_dir).units)
    levels = nodes.selectExpr("id", "level_title AS value")
    return hierarchy.inherit_down_tree(nodes, levels).toDF("unit_id", "level_title")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and their direct committees, dropping duplicates caused by multiple links."""
    return committees.distinct_unit_committees(
        Tables.from_folder(spark, data_dir), DEMO
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one engagement per person, preferring primary ones and breaking ties by lowest ID."""
    engagements = Tables.from_folder(spark, data_dir).engagements.where(
        "person_id IS NOT NULL"
    )
    order_by = [employees.primary_first(col("is_primary")), "engagement_id"]
    return grouping.first_row_per_key(engagements, ["person_id"], order_by)


def collect_distinct_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each role's distinct responsibilities into an array."""
    responsibilities = Tables.from_folder(spark, data_dir).manager_responsibilities
    return nesting.nest_by_prefix(
        responsibilities.toDF("role_id", "responsibilities@class_id"), "role_id"
    )


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units with the most engagements, which are the hot keys in unit joins."""
    engagements = Tables.from_folder(spark, data_dir).engagements.where(
        "unit_id IS NOT NULL"
    )
    engagement_counts = grouping.count_per_key(engagements, ["unit_id"], "jobs")
    return ordering.top_n(
        engagement_counts, [desc("jobs"), "unit_id"], NUM_LARGEST_UNITS
    )


def union_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audit findings per rule."""
    findings = audit.manager_audit(Tables.from_folder(spark, data_dir), DEMO)
    return grouping.count_per_key(findings, ["rule_id"], "findings")


def sort_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the run date's findings by reason and name using Danish collation."""
    report = reports.audit_report(Tables.from_folder(spark, data_dir), DEMO)
    dated_report = report.select(
        lit(DEMO.run_date).alias("run_date"), "reason", "person_link"
    )
    return reports.rank_findings(materialize(dated_report))


def alert_if_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new findings for each archived run that triggered an alert."""
    alerts = reports.filter_runs_with_new_findings(
        Tables.from_folder(spark, data_dir).audit_reports
    )
    return alerts.groupBy("run_date").agg(
        count("*").alias("findings"), count_if("is_new").alias("new_findings")
    )


def _get_findings_for_rule(
    spark: SparkSession, data_dir: str, rule_id: int
) -> DataFrame:
    findings = audit.manager_audit(Tables.from_folder(spark, data_dir), DEMO)
    return findings.where(col("rule_id") == rule_id)


def audit_no_active_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacant roles and roles whose holder has no primary engagement with a job number."""
    return _get_findings_for_rule(spark, data_dir, audit.NO_JOB)


def audit_wrong_engagement_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because the holder's primary engagement is not paid monthly."""
    return _get_findings_for_rule(spark, data_dir, audit.WRONG_JOB_TYPE)


def audit_engagement_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because the holder's primary engagement ends in the warning period."""
    return _get_findings_for_rule(spark, data_dir, audit.JOB_ENDING)


def audit_retired_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because their unit is retired."""
    return _get_findings_for_rule(spark, data_dir, audit.RETIRED_UNIT)


def audit_manages_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because the holder also manages the parent unit."""
    return _get_findings_for_rule(spark, data_dir, audit.MANAGES_PARENT)


def audit_manager_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because their manager type is missing or unexpected."""
    return _get_findings_for_rule(spark, data_dir, audit.WRONG_MANAGER_TYPE)


def audit_missing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles reported because their level is missing."""
    return _get_findings_for_rule(spark, data_dir, audit.NO_LEVEL)


def apply_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory entry's DN and class after creates and moves, but before cleanup."""
    tables = Tables.from_folder(spark, data_dir)
    objects = tables.directory_objects
    placement_plan = materialize(
        placement.plan_account_placement(tables.accounts, objects, DEMO)
    )
    new_containers = placement.find_missing_containers(placement_plan, objects, DEMO)
    return (
        objects.select("dn", "object_class")
        .union(new_containers.select("dn", lit(placement.CONTAINER_CLASS)))
        .union(placement_plan.select("final_dn", lit("account")))
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manager roles per committee and rank using SQL over registered views and tables."""
    sql = """
        SELECT committee_id, level_rank, count(*) AS roles
        FROM managers_with_level
        JOIN manager_roles USING (role_id)
        JOIN unit_committee_inherited USING (unit_id)
        GROUP BY committee_id, level_rank
    """
    return run_sql(Tables.from_folder(spark, data_dir), DEMO, sql)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the addresses as CSV, including multiline values, and read the files back."""
    addresses = Tables.from_folder(spark, data_dir).addresses
    path = new_work_folder(spark, "csv")
    write_documents(addresses, path, Csv())
    return read_quoted_csv(spark, path, addresses.schema)


def json_export_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each role's responsibilities as nested JSON and read the files back."""
    roles = collect_distinct_children(spark, data_dir)
    path = new_work_folder(spark, "json")
    write_documents(roles, path, Json())
    return documents.read_json_objects(spark, path, roles.schema).select("record.*")


def xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the units as XML with custom root and row tags and read the files back."""
    all_units = Tables.from_folder(spark, data_dir).units
    path = new_work_folder(spark, "xml")
    xml_format = Xml(root_tag="Units", row_tag="Unit")
    write_documents(all_units, path, xml_format)
    return documents.read_xml_elements(
        spark, path, all_units.columns, xml_format
    ).select("record.*")


def encoded_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export persons sorted by name as CSV with a BOM and return the records with positions."""
    persons = Tables.from_folder(spark, data_dir).persons
    path = new_work_folder(spark, "csv")
    write_documents(
        persons, path, Csv(bom=True), ["last_name", "first_name", "person_id"]
    )
    return documents.with_position(read_quoted_csv(spark, path, persons.schema))


def multi_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the managers view as CSV, JSON and XML and return the role IDs read from each."""
    roles = materialize(
        managers.managers_with_level(Tables.from_folder(spark, data_dir), DEMO)
    )
    output_dir = new_work_folder(spark, "managers")
    settings = ExportSettings(nest_json=False)
    write_formats(roles, output_dir, settings, ["role_id"])
    csv_df = read_quoted_csv(spark, f"{output_dir}/csv", roles.schema)
    json_df = documents.read_json_objects(spark, f"{output_dir}/json", roles.schema)
    xml_df = documents.read_xml_elements(
        spark, f"{output_dir}/xml", roles.columns, settings.xml
    )
    return (
        csv_df.selectExpr("'csv' AS format", "role_id")
        .union(json_df.selectExpr("'json'", "record.role_id"))
        .union(xml_df.selectExpr("'xml'", "record.role_id"))
    )
