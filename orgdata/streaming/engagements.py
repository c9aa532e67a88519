"""Incremental updates of job states, change counts and the directory from the job change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode

from orgdata.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from orgdata.plans.changes import (
    upsert_states,
    is_delete,
    is_insert,
    get_latest_states,
    drop_deleted_jobs,
    filter_newer_states,
)
from orgdata.plans.employees import (
    assemble_records,
    build_job_entries,
    build_directory_units,
    build_person_details,
    update_records,
)
from orgdata.settings import Settings
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import materialize
from orgdata.storage.state import KeyedTable
from orgdata.streaming.batches import process_available_batches, deduplicate_stream


def keep_job_states(changes: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest state of each job in the feed, with soft deletes via ``is_deleted``."""
    states = get_latest_states(changes)
    table = KeyedTable(
        changes.sparkSession, f"{folder}/table", states.schema, ["engagement_id"]
    )

    def process_batch(changed_states: DataFrame, batch_id: int) -> None:
        table.upsert(changed_states, batch=batch_id)

    process_available_batches(states, folder, table, process_batch, mode="update")
    return table.read()


def keep_change_counts(changes: DataFrame, folder: str) -> DataFrame:
    """Count distinct changes per UTC day and unit. Late changes count toward their event date."""
    spark = changes.sparkSession
    keys = ["change_day", "unit_id"]
    conditions = {
        "inserts": is_insert(),
        "updates": ~is_insert() & ~is_delete(),
        "deletes": is_delete(),
        "late_changes": micros_between("changed_at", "received_at") > MICROS_PER_HOUR,
    }
    flags = [
        condition.cast("long").alias(name) for name, condition in conditions.items()
    ]
    flagged = changes.select(
        "change_id", utc_day("changed_at").alias(keys[0]), "unit_id", *flags
    )
    table = KeyedTable(spark, f"{folder}/table", flagged.drop("change_id").schema, keys)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in conditions])

    def process_batch(new_changes: DataFrame, batch_id: int) -> None:
        counts = sum_counts(new_changes)
        if table.version:
            batch_counts = materialize(counts, spark)
            counts = sum_counts(
                batch_counts.unionByName(table.read_matching(batch_counts))
            )
        table.upsert(counts, batch=batch_id)

    process_available_batches(
        deduplicate_stream(flagged), folder, table, process_batch, mode="update"
    )
    return table.read()


def keep_employee_directory(
    changes: DataFrame, tables: Tables, settings: Settings, folder: str
) -> DataFrame:
    """Maintain the nested employee directory, rebuilding only the records affected by each batch.

    The first run loads all jobs and person details into keyed tables, and each batch looks up only
    its own keys there. The other tables are assumed to be static while the folder is in use.
    """
    spark = tables.spark
    units = materialize(build_directory_units(tables, settings))

    def get_or_create_table(name: str, key: str, initial_df: DataFrame) -> KeyedTable:
        table = KeyedTable(spark, f"{folder}/{name}", initial_df.schema, [key])
        if not table.version:
            table.upsert(initial_df)
        return table

    empty_states = spark.read.schema(get_latest_states(changes).schema).parquet()
    jobs = get_or_create_table(
        "all_jobs", "engagement_id", upsert_states(tables.engagements, empty_states)
    )
    details = get_or_create_table(
        "details", "person_id", build_person_details(tables, settings)
    )
    initial_records = assemble_records(
        details.read(), build_job_entries(tables.engagements, units, settings)
    )
    directory = get_or_create_table("directory", "person_id", initial_records)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_states = materialize(get_latest_states(batch_df), spark, compact=True)
        # A job can be reassigned, so its previous holder is affected too.
        previous_holder = col("person_id").alias("earlier_holder")
        newer_states = filter_newer_states(
            incoming_states, jobs.read_covering(incoming_states), previous_holder
        )
        newer_states = materialize(newer_states, compact=True)
        holder = explode(array("person_id", "earlier_holder")).alias("person_id")
        person_jobs = newer_states.select(holder, "engagement_id").dropna(
            subset="person_id"
        )
        job_ids = collect_set("engagement_id").alias("job_ids")
        affected_persons = materialize(
            person_jobs.groupBy("person_id").agg(job_ids), compact=True
        )

        records = update_records(
            directory.read_covering(affected_persons),
            details.read_covering(affected_persons),
            affected_persons,
            build_job_entries(drop_deleted_jobs(newer_states), units, settings),
        )
        # Commit the jobs last: until then, a replayed batch yields the same states and records.
        directory.upsert(records, replacing=affected_persons)
        jobs.upsert(newer_states, batch=batch_id)

    process_available_batches(changes, folder, jobs, process_batch)
    return directory.read()
