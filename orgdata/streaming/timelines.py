"""Sessionization and rehire detection over each person's change history.

A late change can alter results of any age, which Spark's session windows and stream-stream joins
do not support. Changes are therefore stored in a log, and each batch recomputes only the affected
time range for the affected persons.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from orgdata.functions.dates import micros_between, time_bucket
from orgdata.operators.joins import inner_join
from orgdata.operators.ordering import OrderedGroups
from orgdata.plans.changes import is_delete, is_insert
from orgdata.storage.scratch import materialize, materialize_with_metrics
from orgdata.storage.state import AppendTable, KeyedTable
from orgdata.streaming.batches import append_once, process_available_batches

SESSION_GAP = timedelta(minutes=30)
REHIRE_WINDOW = timedelta(hours=168)

SESSION_SCHEMA = (
    "person_id string, first_change_at timestamp, last_change_at timestamp, "
    "changes bigint, jobs bigint"
)
REHIRE_SCHEMA = (
    "change_id bigint, person_id string, engagement_id string, changed_at timestamp, "
    "next_engagement_id string, next_unit_id string, next_changed_at timestamp"
)


def edit_sessions(changes: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each person's changes. Inactivity longer than ``gap`` starts a new session.

    Changes in the same ``gap``-sized time bucket always share a session, so the window that finds
    session boundaries processes one row per bucket, however many changes a person has.
    """
    bucketed = changes.distinct().withColumn(
        "slot", time_bucket("changed_at", _to_micros(gap))
    )
    person_window = Window.partitionBy("person_id").orderBy("slot")
    idle_micros = micros_between(lag("last").over(person_window), "first")
    sessions = (
        bucketed.groupBy("person_id", "slot")
        .agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
        .withColumn("starts", idle_micros > _to_micros(gap))
        .select(
            "person_id", "slot", count_if("starts").over(person_window).alias("session")
        )
    )
    return (
        inner_join(bucketed, sessions, ["person_id", "slot"])
        .groupBy("person_id", "session")
        .agg(
            F.min("changed_at").alias("first_change_at"),
            F.max("changed_at").alias("last_change_at"),
            count("*").alias("changes"),
            count_distinct("engagement_id").alias("jobs"),
        )
        .drop("session")
    )


def leaver_rehires(changes: DataFrame, max_gap: timedelta = REHIRE_WINDOW) -> DataFrame:
    """Return each delete with the person's next insert of another job within ``max_gap``, if any.

    The match is the next insert or, if that restores the same job, the first later insert of a
    different job. Both are found by lookahead, which avoids joining deletes to inserts.
    """
    events = changes.where(is_insert() | is_delete()).distinct()
    hire = when(is_insert(), struct("engagement_id", "unit_id", "changed_at"))
    next_job_differs = col("next_hire.engagement_id") != col("engagement_id")
    timeline = (
        OrderedGroups.of(
            events, ["person_id"], ["changed_at", is_insert(), "change_id"]
        )
        .scan(next_value={"next_hire": hire})
        .scan(
            next_value={
                "next_switch": when(is_insert() & next_job_differs, col("next_hire"))
            }
        )
    )
    other_job = when(next_job_differs, col("next_hire")).otherwise(col("next_switch"))
    gap_micros = micros_between("changed_at", other_job["changed_at"])
    return (
        timeline.rows.where(is_delete())
        .withColumn("rehire", when(gap_micros <= _to_micros(max_gap), other_job))
        .selectExpr(
            "change_id",
            "person_id",
            "engagement_id",
            "changed_at",
            "rehire.engagement_id AS next_engagement_id",
            "rehire.unit_id AS next_unit_id",
            "rehire.changed_at AS next_changed_at",
        )
    )


def keep_edit_sessions(
    changes: DataFrame, folder: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Maintain an ``edit_sessions`` table from a stream. A late change may merge two sessions."""
    spark = changes.sparkSession
    events = changes.select(
        "change_id", "person_id", "engagement_id", "changed_at"
    ).dropna()
    log = AppendTable(spark, f"{folder}/log", events.schema)
    table = KeyedTable(
        spark, f"{folder}/table", SESSION_SCHEMA, ["person_id", "first_change_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(log, batch_df, batch_id)
        if not table.version:
            table.upsert(edit_sessions(log.read(), gap), batch=batch_id)
            return
        batch_ranges = _get_time_ranges(log.read_last_append(), gap)
        overlaps = "unix_micros(last_change_at) >= since AND unix_micros(first_change_at) <= until"
        stale_sessions = materialize(
            inner_join(table.read(), batch_ranges, "person_id").where(overlaps)
        )
        session_ranges = stale_sessions.selectExpr(
            "person_id", "unix_micros(first_change_at)", "unix_micros(last_change_at)"
        )
        relevant_events = _filter_log_by_time_range(
            log, batch_ranges.union(session_ranges)
        ).select(*events.columns)
        table.upsert(
            edit_sessions(relevant_events, gap),
            replacing=stale_sessions,
            batch=batch_id,
        )

    process_available_batches(events, folder, table, process_batch)
    return table.read()


def keep_leaver_rehires(
    changes: DataFrame, folder: str, max_gap: timedelta = REHIRE_WINDOW
) -> DataFrame:
    """Maintain a ``leaver_rehires`` table from a stream. Late inserts correct earlier matches."""
    spark = changes.sparkSession
    events = changes.where(
        col("person_id").isNotNull() & (is_insert() | is_delete())
    ).select(
        "change_id",
        "change_type",
        "changed_at",
        "person_id",
        "engagement_id",
        "unit_id",
    )
    log = AppendTable(spark, f"{folder}/log", events.schema)
    table = KeyedTable(spark, f"{folder}/table", REHIRE_SCHEMA, ["change_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(log, batch_df, batch_id)
        relevant_events = log.read()
        if table.version:
            # Skip deletes after the batch's last change: they are unaffected, and their matching
            # inserts may fall outside the time range.
            is_affected = unix_micros("changed_at") <= col("until") - _to_micros(
                max_gap
            )
            events_in_range = _filter_log_by_time_range(
                log, _get_time_ranges(log.read_last_append(), max_gap)
            )
            relevant_events = events_in_range.where(is_insert() | is_affected).select(
                *events.columns
            )
        table.upsert(leaver_rehires(relevant_events, max_gap), batch=batch_id)

    process_available_batches(events, folder, table, process_batch)
    return table.read()


def _get_time_ranges(changes: DataFrame, margin: timedelta) -> DataFrame:
    """Return each person's range of change times, padded by ``margin``, in epoch microseconds."""
    changed_at_micros = unix_micros("changed_at")
    return changes.groupBy("person_id").agg(
        (F.min(changed_at_micros) - _to_micros(margin)).alias("since"),
        (F.max(changed_at_micros) + _to_micros(margin)).alias("until"),
    )


def _filter_log_by_time_range(log: AppendTable, time_ranges: DataFrame) -> DataFrame:
    """Return each person's logged changes between their earliest ``since`` and latest ``until``."""
    bounds = time_ranges.groupBy("person_id").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    bounds, metrics = materialize_with_metrics(bounds, since=F.min("since"))
    # A literal lower bound enables predicate pushdown, so the scan skips older log data.
    recent_events = log.read().where(
        col("changed_at") >= timestamp_micros(lit(metrics["since"]))
    )
    in_range = unix_micros("changed_at").between(col("since"), col("until"))
    return inner_join(recent_events, bounds, "person_id").where(in_range)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
