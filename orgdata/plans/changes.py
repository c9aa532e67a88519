"""Current state, version history and daily metrics derived from the job change feed.

Changes are applied in event-time order, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    max_by,
    octet_length,
    percentile_approx,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from orgdata.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from orgdata.operators.grouping import last_row_per_key
from orgdata.operators.joins import lookup
from orgdata.operators.ordering import OrderedGroups
from orgdata.operators.sets import union_by_name
from orgdata.operators.sifting import key_hash, split_by_key_hash
from orgdata.plans.audit import cross_join_run_times
from orgdata.sources.schemas import JOB_COLUMNS
from orgdata.storage.scratch import materialize

CHANGE_ORDER = ("changed_at", "change_id")
STATE_COLUMNS = (*JOB_COLUMNS, "change_id", "changed_at", "is_deleted")

# The percentile rank error is at most 1 / accuracy of a day's change count.
_QUANTILE_ACCURACY = 10_000


def is_delete() -> Column:
    return col("change_type") == "delete"


def is_insert() -> Column:
    return col("change_type") == "insert"


def get_latest_states(changes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest state of each changed job. Also supports streaming DataFrames.

    Deleted jobs keep an ``is_deleted`` tombstone, so an older, late-arriving change cannot restore
    them.
    """
    states = changes.withColumn("is_deleted", is_delete()).select(
        *group_cols, *STATE_COLUMNS
    )
    return last_row_per_key(states, [*group_cols, "engagement_id"], CHANGE_ORDER)


def filter_newer_states(
    states: DataFrame, stored: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Keep states newer than the job's stored one, if any, with ``extra_cols`` from ``stored``."""
    order = struct(*CHANGE_ORDER)
    existing = stored.select("engagement_id", order.alias("_stored"), *extra_cols)
    is_newer = col("_stored").isNull() | (order > col("_stored"))
    return (
        states.join(existing, "engagement_id", "left").where(is_newer).drop("_stored")
    )


def upsert_states(
    jobs: DataFrame, states: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``states`` into ``jobs``. Unchanged jobs become states with a null ``change_id``."""
    unchanged = jobs.join(states, [*group_cols, "engagement_id"], "left_anti")
    return union_by_name(states, unchanged.withColumn("is_deleted", lit(False)))


def drop_deleted_jobs(states: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return states.where("NOT is_deleted").select(*group_cols, *JOB_COLUMNS)


def get_current_jobs(engagements: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the job table with all changes applied. Most unchanged jobs avoid the shuffle."""
    candidates, unchanged = split_jobs_by_change(engagements, changes)
    merged = drop_deleted_jobs(upsert_states(candidates, get_latest_states(changes)))
    return union_by_name(merged, unchanged).select(*JOB_COLUMNS)


def split_jobs_by_change(
    engagements: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split jobs by key hash into possibly changed and definitely unchanged."""
    job_key_hash = key_hash("engagement_id")
    return split_by_key_hash(engagements, job_key_hash, changes.select(job_key_hash))


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``change_type`` and state of each job that differs between two snapshots.

    Comparison is exact and null-safe. Deleted jobs keep their last values. Jobs with matching
    digests are filtered out first, so both snapshots are read twice and should be materialized.
    """
    job_key_hash = key_hash("engagement_id")
    digests = union_by_name(
        before.select(job_key_hash, _job_digest(), lit(-1).alias("sign")),
        after.select(job_key_hash, _job_digest(), lit(1).alias("sign")),
    )
    net_counts = digests.groupBy("key_hash", "digest").agg(
        F.sum("sign").alias("balance")
    )
    changed_hashes = materialize(net_counts.where("balance != 0").select("key_hash"))
    old, new = (
        split_by_key_hash(jobs, job_key_hash, changed_hashes)[0].select(
            "engagement_id", struct(*JOB_COLUMNS).alias(name)
        )
        for name, jobs in {"old": before, "new": after}.items()
    )
    changed = old.join(new, "engagement_id", "full").where("old IS DISTINCT FROM new")
    return changed.selectExpr(
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change_type",
        "coalesce(new, old) AS job",
    ).select("change_type", "job.*")


def _job_digest() -> Column:
    """Hash a job to 128 bits of SHA-256. Values are length-prefixed for an unambiguous encoding."""
    values = [col(name).cast("string") for name in JOB_COLUMNS]
    encoded = [concat_ws(":", octet_length(value), value) for value in values]
    return unhex(substring(sha2(concat_ws(",", *encoded), 256), 1, 32)).alias("digest")


def get_jobs_as_of(
    engagements: DataFrame, changes: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return a job snapshot per ``run_time``, applying only the changes received before it."""
    group_cols = ["run_time"]
    received = cross_join_run_times(changes, run_times).where("received_at < run_time")
    states = upsert_states(
        cross_join_run_times(engagements, run_times),
        get_latest_states(received, group_cols),
        group_cols,
    )
    return drop_deleted_jobs(states, group_cols)


def engagement_history(engagements: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 job history, with each version valid from its change until the next.

    A delete closes the current version without creating a new one.
    """
    events = changes.drop("received_at").distinct()
    timeline = OrderedGroups.of(events, ["engagement_id"], CHANGE_ORDER).scan(
        total_before={"earlier_versions": (~is_delete()).cast("long")},
        next_value={"valid_to": col("changed_at")},
    )
    stored = engagements.selectExpr("engagement_id", "1 AS stored_versions")
    changed = lookup(timeline.rows.where(~is_delete()), stored, "engagement_id")
    later_versions = changed.selectExpr(
        *JOB_COLUMNS,
        "int(zeroifnull(stored_versions) + earlier_versions + 1) AS version",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
    )
    first_changes = changes.groupBy("engagement_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    first_versions = engagements.join(first_changes, "engagement_id", "left")
    return union_by_name(later_versions, first_versions.withColumn("version", lit(1)))


def daily_unit_jobs(engagements: DataFrame, changes: DataFrame) -> DataFrame:
    """Return arrivals, departures and the running job count for each unit and day with movement.

    Changes are first reduced to one per job and day, so window partitions hold at most one row
    per day.
    """
    unit_after_change = when(~is_delete(), col("unit_id"))
    end_of_day = changes.groupBy(
        "engagement_id", utc_day("changed_at").alias("change_day")
    ).agg(max_by(unit_after_change, struct(*CHANGE_ORDER)).alias("now_in"))
    job_window = Window.partitionBy("engagement_id").orderBy("change_day")
    previous_unit = when(row_number().over(job_window) == 1, col("unit_id")).otherwise(
        lag("now_in").over(job_window)
    )
    moves = (
        end_of_day.join(
            engagements.select("engagement_id", "unit_id"), "engagement_id", "left"
        )
        .withColumn("was_in", previous_unit)
        .where("now_in IS DISTINCT FROM was_in")
        .selectExpr(
            "change_day",
            "stack(2, now_in, 1, 0, was_in, 0, 1) AS (unit_id, came, went)",
        )
    )
    # Seed the running total with the stored jobs as arrivals on a null day, which sorts first.
    baseline = engagements.selectExpr("unit_id", "1 AS came", "0 AS went")
    unit_window = Window.partitionBy("unit_id").orderBy("change_day")
    return (
        union_by_name(moves, baseline)
        .where("unit_id IS NOT NULL")
        .groupBy("unit_id", "change_day")
        .agg(F.sum("came").alias("arrivals"), F.sum("went").alias("departures"))
        .withColumn("jobs", F.sum(expr("arrivals - departures")).over(unit_window))
        .where("change_day IS NOT NULL")
    )


def feed_delay_quantiles(changes: DataFrame) -> DataFrame:
    """Return the daily maximum and approximate percentiles of ingestion delay, in seconds."""
    delay = micros_between("changed_at", "received_at") / MICROS_PER_SECOND
    return (
        changes.select("change_id", "changed_at", "received_at")
        .distinct()
        .groupBy(utc_day("changed_at").alias("change_day"))
        .agg(
            count("*").alias("changes"),
            F.max(delay).alias("max_delay"),
            percentile_approx(delay, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99")
    )
