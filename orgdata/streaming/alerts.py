"""Streaming jobs that populate outbox tables from audit reports and job changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orgdata.functions.rules import first_match
from orgdata.operators.joins import inner_join
from orgdata.plans.audit import JOB_ENDING, NO_JOB, WRONG_JOB_TYPE, build_job_rules
from orgdata.plans.changes import is_delete
from orgdata.plans.managers import staff_roles
from orgdata.plans.reports import filter_runs_with_new_findings
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize
from orgdata.storage.state import AppendTable, RunArchive
from orgdata.streaming.batches import (
    append_once,
    process_available_batches,
    deduplicate_stream,
)

JOB_ALERT_SCHEMA = (
    "change_id bigint, role_id string, person_id string, unit_id string, "
    "changed_at timestamp, alert string"
)


def keep_report_outbox(reports: DataFrame, folder: str) -> DataFrame:
    """Append an entire run to the outbox if it lists a person absent from the previous run.

    Runs must arrive complete and in date order; a batch may contain several. Returns the outbox.
    """
    spark = reports.sparkSession
    outbox_schema = reports.withColumn("is_new", lit(True)).schema
    outbox = AppendTable(spark, f"{folder}/outbox", outbox_schema)
    baselines = RunArchive(spark, f"{folder}/baselines", reports.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs = materialize(batch_df, spark)
        min_date, max_date = runs.agg(F.min("run_date"), F.max("run_date")).first()
        if max_date is None:
            return
        append_once(
            outbox,
            filter_runs_with_new_findings(runs, baselines.read_run_before(min_date)),
            batch_id,
        )
        baselines.record(
            runs.where(col("run_date") == max_date), [max_date], batch=batch_id
        )

    process_available_batches(reports, folder, baselines, process_batch)
    return outbox.read()


def keep_manager_job_alerts(
    changes: DataFrame, tables: Tables, settings: Settings, folder: str
) -> DataFrame:
    """Alert once per change and role when a manager's primary job is deleted or violates a rule.

    Returns the outbox. Later changes never retract an alert.
    """
    rules = build_job_rules(settings, "changed_at")
    alert_type = first_match(
        {
            "job_deleted": is_delete(),
            "no_job_number": rules[NO_JOB],
            "wrong_type": rules[WRONG_JOB_TYPE],
            "ending": rules[JOB_ENDING],
        }
    )
    # Filter first so that only rule violations are kept in the deduplication state.
    violations = deduplicate_stream(
        changes.where("is_primary")
        .select("change_id", "person_id", "changed_at", alert_type.alias("alert"))
        .dropna()
    )
    roles = staff_roles(tables, settings).select("role_id", "person_id", "unit_id")
    outbox = AppendTable(tables.spark, f"{folder}/outbox", JOB_ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution, so join outside the stream.
        alerts = inner_join(materialize(batch_df, tables.spark), roles, "person_id")
        outbox.append(alerts, batch=batch_id)

    process_available_batches(violations, folder, outbox, process_batch, mode="update")
    return outbox.read()
