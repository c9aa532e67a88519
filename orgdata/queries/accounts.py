"""Queries for account placement and directory reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from orgdata.functions.dn import first_component, sanitize_name
from orgdata.jobs.reconcile import (
    CHANGE_FILE,
    Reconciliation,
    run_change_file,
    run_placement_from_jobs,
    run_reconcile,
)
from orgdata.plans import ownership, placement
from orgdata.settings import DEMO
from orgdata.sources.documents import read_ldif
from orgdata.sources.schemas import string_schema
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import new_work_folder


def account_target_dn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account's organisation path to the DN of its target container."""
    accounts = placement.with_targets(
        Tables.from_folder(spark, data_dir).accounts, DEMO
    )
    clean_path = sanitize_name("org_path").alias("clean_path")
    return accounts.select("account_id", clean_path, "target_dn", "parent_dn")


def placement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned action and any destination for each account under the root."""
    tables = Tables.from_folder(spark, data_dir)
    plan = placement.placement_plan(tables.accounts, tables.directory_objects, DEMO)
    return plan.select(*placement.PLAN_COLUMNS)


def missing_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containers, including ancestors, to create before accounts can move."""
    tables = Tables.from_folder(spark, data_dir)
    plan = placement.placement_plan(tables.accounts, tables.directory_objects, DEMO)
    return placement.find_missing_containers(plan, tables.directory_objects, DEMO)


def prune_empty_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containers that pruning would remove from the directory snapshot."""
    tables = Tables.from_folder(spark, data_dir)
    return placement.find_empty_containers(
        tables.accounts, tables.directory_objects, DEMO
    )


def container_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each container's one-level and subtree search scopes."""
    tables = Tables.from_folder(spark, data_dir)
    return placement.container_scope_counts(tables.accounts, tables.directory_objects)


def container_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose sanitized paths map to the same container."""
    return placement.container_name_collisions(
        Tables.from_folder(spark, data_dir).units, DEMO
    )


def account_move_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned moves that the directory would reject because of a duplicate DN."""
    tables = Tables.from_folder(spark, data_dir)
    plan = placement.plan_account_placement(
        tables.accounts, tables.directory_objects, DEMO
    )
    return placement.find_move_conflicts(plan, tables.directory_objects)


def account_employment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accounts against staff data for missing owners, former employees and stale paths."""
    return ownership.employment_check(Tables.from_folder(spark, data_dir), DEMO)


def account_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation job and return the outcome for every account and object."""
    output_dir = new_work_folder(spark, "reconcile")
    return run_reconcile(
        Tables.from_folder(spark, data_dir), DEMO, output_dir
    ).outcomes()


def directory_change_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the directory's changes as one LDIF file, and return the records parsed from it."""
    output_dir = new_work_folder(spark, "change-file")
    run_change_file(Tables.from_folder(spark, data_dir), DEMO, output_dir)
    values = col("values")
    return read_ldif(spark, f"{output_dir}/{CHANGE_FILE}").select(
        "position",
        values["changetype"].alias("change_type"),
        lower(values["dn"]).alias("dn"),
        first_component(values["dn"]).alias("rdn"),
        values["displayname"].alias("display_name"),
        lower(values["newsuperior"]).alias("new_superior"),
    )


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run reconciliation counts: accounts per action, moves, creations and removals."""
    return Reconciliation.plan(Tables.from_folder(spark, data_dir), DEMO).summary()


def single_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reconciliation for the first account needing a new container and return the changes."""
    tables = Tables.from_folder(spark, data_dir)
    plan = placement.placement_plan(tables.accounts, tables.directory_objects, DEMO)
    account = plan.where("action = 'create_and_move'").orderBy("account_id").first()
    if account is None:
        return spark.createDataFrame(
            [], string_schema(["kind", "account_id", "dn", "outcome"])
        )
    output_dir = new_work_folder(spark, "reconcile-one")
    result = run_reconcile(tables, DEMO, output_dir, account.login, account.account_id)
    return result.outcomes().where(col("outcome") != "kept")


def placement_from_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves from staff data, with each account's path taken from its owner's job."""
    output_dir = new_work_folder(spark, "placement-from-jobs")
    plan = run_placement_from_jobs(
        Tables.from_folder(spark, data_dir), DEMO, output_dir
    )
    return plan.select(
        "account_id", "org_path", "path_changed", "action", "destination_dn"
    )
