"""Queries for the manager audit, its daily jobs and its report history."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orgdata.jobs import audit as audit_jobs
from orgdata.plans import audit, reports
from orgdata.plans.audit import JOB_DETAIL_COLUMNS, ROLE_ID_COLUMNS, Audit
from orgdata.settings import DEMO
from orgdata.sinks.html import render_report_row
from orgdata.sources.csv_files import read_quoted_csv
from orgdata.sources.documents import with_position
from orgdata.sources.schemas import REPORT_COLUMNS, string_schema
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize, new_work_folder

REPLAY_WEEKS = 6


def audit_role_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff-responsible manager roles with the first of the seven rules each violates."""
    findings = Audit(Tables.from_folder(spark, data_dir), DEMO).role_findings()
    return findings.select(*ROLE_ID_COLUMNS, "engagement_id", "rule_id", "days_left")


def audit_title_without_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagements with a managerial title whose holder has no manager role."""
    findings = Audit(Tables.from_folder(spark, data_dir), DEMO).titles_without_role()
    return findings.select(
        "engagement_id",
        "person_id",
        "job_number",
        "end_date",
        "class_code",
        "class_title",
    )


def audit_multiple_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff-responsible manager roles in units that have more than one."""
    findings = Audit(Tables.from_folder(spark, data_dir), DEMO).several_managers()
    return findings.select(*ROLE_ID_COLUMNS, *JOB_DETAIL_COLUMNS, "registrations")


def manager_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for all nine rules, each with its message."""
    return audit.manager_audit(Tables.from_folder(spark, data_dir), DEMO)


def audit_all_broken_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations per role, since the report shows only the first."""
    return audit.find_all_rule_violations(Tables.from_folder(spark, data_dir), DEMO)


def audit_findings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finding counts per rule through the unit hierarchy to give each area its totals."""
    return audit.roll_up_findings(Tables.from_folder(spark, data_dir), DEMO)


def departing_manager_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagements whose manager's employment is ending, with the fallback manager."""
    return audit.departing_manager_cover(Tables.from_folder(spark, data_dir), DEMO)


def manager_audit_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted CSV report and return its records with their positions in the files."""
    path = new_work_folder(spark, "audit-report")
    audit_jobs.run_report(Tables.from_folder(spark, data_dir), DEMO, path)
    report = read_quoted_csv(spark, path, string_schema(REPORT_COLUMNS))
    return with_position(report).select("position", *REPORT_COLUMNS)


def manager_audit_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily audit, using the latest archived report as the initial baseline."""
    tables = Tables.from_folder(spark, data_dir)
    work_dir = new_work_folder(spark, "daily-audit")
    return audit_jobs.run_daily_audit(tables, DEMO, work_dir, tables.audit_reports)


def audit_notice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each finding to the nearest manager, overriding two of the message templates."""
    templates = {
        audit.JOB_ENDING: "Ends in {days_left} days; successor needed",
        audit.SEVERAL_MANAGERS: "Several managers",
    }
    tables = Tables.from_folder(spark, data_dir)
    work_dir = new_work_folder(spark, "audit-notices")
    return audit_jobs.run_notices(tables, replace(DEMO, messages=templates), work_dir)


def html_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run date's findings as HTML pages and return the rendered table rows."""
    tables = Tables.from_folder(spark, data_dir)
    baseline = audit_jobs.last_report_before(tables.audit_reports, DEMO.run_date)
    flagged_report = materialize(
        reports.flag_new(reports.audit_report(tables, DEMO), baseline)
    )
    audit_jobs.write_html_report(
        flagged_report, new_work_folder(spark, "html-report"), DEMO
    )
    return flagged_report.select(
        "rule_id", "is_new", render_report_row().alias("row_html")
    )


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly audit runs, each using the engagement data known as of its run time."""
    run_times = [DEMO.run_time + timedelta(weeks=week) for week in range(REPLAY_WEEKS)]
    work_dir = new_work_folder(spark, "audit-replay")
    findings = audit_jobs.replay_audit(
        Tables.from_folder(spark, data_dir), DEMO, work_dir, run_times
    )
    return findings.select(
        "run_date", "rule_id", "role_id", "person_id", "engagement_id", "is_new"
    )


def snapshot_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll over the baseline snapshot for each day the archive spans and return the run log."""
    archive = Tables.from_folder(spark, data_dir).audit_reports
    return audit_jobs.roll_over_daily(archive, new_work_folder(spark, "rollover"))


def flag_new_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each archived finding was new in its run."""
    return reports.flag_new_findings(Tables.from_folder(spark, data_dir).audit_reports)


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's consecutive report appearances to show duration and recurrence."""
    return reports.finding_episodes(Tables.from_folder(spark, data_dir).audit_reports)


def sort_findings_danish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archived findings within each run using Danish collation."""
    ranked_findings = reports.rank_findings(
        Tables.from_folder(spark, data_dir).audit_reports
    )
    return ranked_findings.select("run_date", "reason", "person_link", "sort_rank")
