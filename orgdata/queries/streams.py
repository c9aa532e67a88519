"""Streaming queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgdata.settings import DEMO
from orgdata.sources.tables import Tables, read_table_stream
from orgdata.storage.scratch import new_work_folder
from orgdata.streaming import accounts, alerts, engagements, timelines


def stream_engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream and return the latest state of each changed engagement."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    return engagements.keep_job_states(changes_df, new_work_folder(spark, "job-states"))


def stream_unit_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engagement changes per unit and day, including late-arriving changes."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    return engagements.keep_change_counts(
        changes_df, new_work_folder(spark, "change-counts")
    )


def stream_employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the nested employee directory as engagement changes arrive."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    tables = Tables.from_folder(spark, data_dir)
    work_dir = new_work_folder(spark, "live-directory")
    return engagements.keep_employee_directory(changes_df, tables, DEMO, work_dir)


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize changes by person, so that each person is exported once per session."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    return timelines.keep_edit_sessions(
        changes_df, new_work_folder(spark, "edit-sessions")
    )


def stream_leaver_rehires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deleted engagement to the person's next new engagement within a week, if any."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    return timelines.keep_leaver_rehires(changes_df, new_work_folder(spark, "rehires"))


def stream_manager_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for changes to managers' primary engagements that violate an audit rule."""
    changes_df = read_table_stream(spark, data_dir, "engagement_changes")
    tables = Tables.from_folder(spark, data_dir)
    work_dir = new_work_folder(spark, "job-alerts")
    return alerts.keep_manager_job_alerts(changes_df, tables, DEMO, work_dir)


def stream_audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full audit report to the outbox whenever it contains a new person."""
    reports_df = read_table_stream(spark, data_dir, "audit_reports")
    return alerts.keep_report_outbox(
        reports_df, new_work_folder(spark, "report-outbox")
    )


def stream_account_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return move orders for incoming accounts and one create order per missing container."""
    accounts_df = read_table_stream(spark, data_dir, "accounts")
    directory_objects_df = Tables.from_folder(spark, data_dir).directory_objects
    work_dir = new_work_folder(spark, "placement-orders")
    orders_df = accounts.keep_placement_orders(
        accounts_df, directory_objects_df, DEMO, work_dir
    )
    return orders_df.select("order_type", "subject", "destination_dn")
