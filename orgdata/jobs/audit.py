"""Daily manager audit: report, compare with the previous run, alert, and save the new baseline.

Alerts are written as HTML pages to an outbox folder, one subfolder per day; no email is sent. The
baseline is always updated last, so retrying an interrupted run alerts again in the same subfolder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit, when

from orgdata.functions.dates import utc_day
from orgdata.functions.markup import escape_link
from orgdata.functions.text import null_if_empty
from orgdata.jobs.steps import step
from orgdata.operators.joins import flag_match
from orgdata.plans.audit import Audit
from orgdata.plans.changes import get_jobs_as_of
from orgdata.plans.notices import audit_notices
from orgdata.plans.reports import (
    audit_report,
    build_daily_run_log,
    flag_new,
    report_order,
)
from orgdata.settings import Settings, as_utc
from orgdata.sinks.documents import write_documents
from orgdata.sinks.formats import Csv
from orgdata.sinks.html import HtmlReport
from orgdata.sinks.tables import check_no_unexpected_files
from orgdata.sources.csv_files import read_report
from orgdata.sources.schemas import REPORT_COLUMNS, SCHEMAS
from orgdata.sources.tables import Tables
from orgdata.storage.files import Location
from orgdata.storage.replacement import ReplaceableFolder
from orgdata.storage.scratch import materialize, materialize_with_metrics
from orgdata.storage.state import RunArchive

RUN_LOG_SCHEMA = "run_date date, findings bigint, new_findings bigint, resolved_persons bigint, alerted boolean"


def write_csv_report(report: DataFrame, path: str, settings: Settings) -> None:
    """Write the five report columns as CSV, sorted by reason and name."""
    csv = Csv(headers=settings.report_headers)
    write_documents(report.select(*REPORT_COLUMNS), path, csv, report_order())


def write_html_report(findings: DataFrame, path: str, settings: Settings) -> None:
    """Write findings as HTML pages, sorted by reason and name, with new names highlighted."""
    write_documents(findings, path, HtmlReport(settings), report_order())


def run_report(tables: Tables, settings: Settings, path: str) -> None:
    """Run the audit checks and write the CSV report (the first phase of the daily audit)."""
    with step("audit"):
        report = materialize(audit_report(tables, settings).select(*REPORT_COLUMNS))
    with step("write report"):
        write_csv_report(report, path, settings)


def run_alert(
    spark: SparkSession,
    settings: Settings,
    current_path: str,
    previous_path: str,
    outbox: str,
    *,
    code_page: str | None = None,
) -> DataFrame:
    """Compare two CSV reports, alert, and update the baseline (the daily audit's second phase).

    Both reports are fully read, validated and materialized up front, so a truncated or malformed
    report triggers no alert and leaves the baseline unchanged. A report that is not UTF-8 is
    treated as malformed unless it is encoded in the single-byte ``code_page``.

    The previous report is replaced only after the new one is fully written. If it is a single
    file, it is replaced by a folder of the same name. Returns the alerted findings: all current
    findings if any are new, otherwise an empty DataFrame.
    """
    baseline_folder = ReplaceableFolder(spark, previous_path)
    with step("check reports"):
        report = read_report(spark, current_path, short_ok=False, code_page=code_page)
        if Location(spark, previous_path).is_folder():
            check_no_unexpected_files(spark, previous_path)
        baseline = read_report(
            spark, previous_path, missing_ok=True, short_ok=False, code_page=code_page
        )
    with step("compare reports"):
        findings, should_alert = _check_new_findings(flag_new(report, baseline))
    if should_alert:
        with step("write alert"):
            links = {
                f"{entity}_html": escape_link(f"{entity}_link")
                for entity in ("person", "unit")
            }
            write_html_report(
                findings.withColumns(links), f"{outbox}/{settings.run_date}", settings
            )
    with step("roll over"), baseline_folder.draft() as staging_path:
        write_csv_report(findings, staging_path, settings)
    return findings.where(lit(should_alert))


def run_daily_audit(
    tables: Tables,
    settings: Settings,
    folder: str,
    historical_reports: DataFrame | None = None,
) -> DataFrame:
    """Run the full audit, writing ``report``, ``outbox`` and ``baselines`` under ``folder``.

    If no earlier run is stored, the latest prior report in ``historical_reports`` is the baseline.
    A rerun compares against the preceding run rather than its own output. Returns the findings.
    """
    run_date = settings.run_date
    baselines = report_archive(tables.spark, folder)
    with step("audit"):
        if historical_reports is None or baselines.last_run_before(run_date):
            baseline = baselines.read_run_before(run_date)
        else:
            baseline = last_report_before(historical_reports, run_date)
        findings, should_alert = _check_new_findings(
            flag_new(audit_report(tables, settings), baseline)
        )
    with step("write report"):
        write_csv_report(findings, f"{folder}/report", settings)
    # Avoid duplicate alerts: a completed run's alert may have been sent and removed from the outbox.
    alert_days = set(baselines.notes.get("alert_days", []))
    if should_alert and run_date.isoformat() not in alert_days:
        with step("write alert"):
            write_html_report(findings, f"{folder}/outbox/{run_date}", settings)
        alert_days.add(run_date.isoformat())
    with step("store baseline"):
        new_baseline = findings.withColumn("run_date", lit(run_date))
        baselines.record(new_baseline, [run_date], alert_days=sorted(alert_days))
    report_cols = [null_if_empty(name).alias(name) for name in REPORT_COLUMNS]
    return findings.select(
        "rule_id", *report_cols, "is_new", lit(should_alert).alias("alerted")
    )


def run_notices(tables: Tables, settings: Settings, folder: str) -> DataFrame:
    """Route findings to managers, write the notices to the ``outbox`` table and return them.

    A rerun overwrites only the notices for its own run date.
    """
    run_date = settings.run_date
    with step("address findings"):
        notices = audit_notices(tables, settings).withColumn("run_date", lit(run_date))
    outbox = RunArchive(tables.spark, f"{folder}/outbox", notices.schema)
    with step("write notices"):
        outbox.record(notices, [run_date])
    return outbox.read([run_date]).drop("run_date")


def report_archive(spark: SparkSession, folder: str) -> RunArchive:
    return RunArchive(spark, f"{folder}/baselines", SCHEMAS["audit_reports"])


def last_report_before(reports: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows with the latest ``run_date`` before ``cutoff_date``, if there are any."""
    run_date = col("run_date")
    (latest_date,) = reports.where(run_date < cutoff_date).agg(F.max(run_date)).first()
    return reports.where(run_date == latest_date)


def _check_new_findings(findings: DataFrame) -> tuple[DataFrame, bool]:
    findings, metrics = materialize_with_metrics(findings, new=count_if("is_new"))
    return findings, metrics["new"] > 0


def roll_over_daily(
    reports: DataFrame, folder: str, reprocess_from: date | None = None
) -> DataFrame:
    """Process each calendar day of ``reports`` as a run: compare, log and save it as a baseline.

    Handles all days after the last completed one, or from ``reprocess_from``, in a single pass.
    A day is complete once it is in the run log, which is written last. Returns the full log.
    """
    spark = reports.sparkSession
    baselines = report_archive(spark, folder)
    run_log = RunArchive(spark, f"{folder}/runs", RUN_LOG_SCHEMA)
    start, end = reports.agg(F.min("run_date"), F.max("run_date")).first()
    if run_log.run_dates:
        start = min(
            run_log.run_dates[-1] + timedelta(days=1), reprocess_from or date.max
        )
    if end is None or start > end:
        return run_log.read()

    run_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    pending = reports.where(col("run_date").between(start, end))
    with step("store baselines"):
        baselines.record(pending, run_dates)
    with step("log runs"):
        calendar = spark.range(len(run_dates)).select(
            date_add(lit(start), col("id").cast("int")).alias("run_date")
        )
        pending_with_baseline = pending.unionByName(baselines.read_run_before(start))
        run_log.record(build_daily_run_log(pending_with_baseline, calendar), run_dates)
    return run_log.read()


def replay_audit(
    tables: Tables, settings: Settings, folder: str, run_times: Sequence[datetime]
) -> DataFrame:
    """Backfill the audit in a single pass, using the job changes received as of each run time.

    Findings are stored by run date, overwriting existing ones for those dates. Returns them with
    an ``is_new`` flag, true if the previous stored run has no finding for the same person.
    """
    run_times = sorted(map(as_utc, run_times))
    run_dates = [run_time.date() for run_time in run_times]
    if not run_dates or len(set(run_dates)) < len(run_dates):
        raise ValueError("give at least one run time, and at most one per day")

    with step("rebuild jobs"):
        base_jobs = Audit.relevant_jobs(tables.engagements, tables, settings)
        jobs = get_jobs_as_of(base_jobs, tables.engagement_changes, run_times)
        jobs = materialize(Audit.relevant_jobs(jobs, tables, settings))
    findings = Audit(tables, settings, run_times, jobs).findings()
    findings = findings.withColumn("run_date", utc_day("run_time")).drop("run_time")
    archive = RunArchive(tables.spark, f"{folder}/findings", findings.schema)
    with step("store findings"):
        archive.record(findings, run_dates)

    next_runs = {
        prev_day: day for day in run_dates if (prev_day := archive.last_run_before(day))
    }
    next_run = lit(None).cast("date")
    for prev_day, day in next_runs.items():
        next_run = when(col("run_date") == prev_day, day).otherwise(next_run)
    previous = archive.read(next_runs).withColumn("run_date", next_run)
    join_keys = ["run_date", "person_id"]
    flagged = flag_match(
        archive.read(run_dates), previous, join_keys, "seen", null_safe=True
    )
    return flagged.withColumn("is_new", ~col("seen")).drop("seen")
