"""Jobs that maintain the job table: merging the change feed and validating end dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, unix_micros, xxhash64

from orgdata.functions.dates import utc_day
from orgdata.jobs.steps import step
from orgdata.plans.changes import (
    CHANGE_ORDER,
    upsert_states,
    get_latest_states,
    filter_newer_states,
)
from orgdata.plans.quality import validate_end_dates
from orgdata.settings import Settings
from orgdata.sinks.tables import write_table
from orgdata.sources.schemas import JOB_COLUMNS
from orgdata.sources.tables import Tables
from orgdata.storage.files import Location
from orgdata.storage.scratch import materialize
from orgdata.storage.state import AppendTable, KeyedTable

_FILE_CHECKSUMS_SCHEMA = (
    "file string, delivery date, changes bigint, checksum decimal(38, 0)"
)


def merge_deliveries(
    tables: Tables, path: str, through: date | None = None
) -> DataFrame:
    """Merge feed deliveries up to and including ``through`` into the job table at ``path``.

    A delivery is the set of changes received on one UTC day. Its fingerprint is committed with its
    rows, so a restart resumes after it and a modified delivery is merged again regardless of age.
    The first run bootstraps from the job snapshot; later runs upsert only the jobs in new or
    modified deliveries. These are detected by scanning the feed's IDs and timestamps or, if the
    feed is a directory, only its new or modified files. Returns the non-deleted jobs.
    """
    within_cutoff = col("delivery") <= through if through else lit(True)
    changes_df = tables.engagement_changes.withColumn(
        "delivery", _delivery_date()
    ).where(within_cutoff)
    table = KeyedTable(
        tables.spark, path, get_latest_states(changes_df).schema, ["engagement_id"]
    )

    merged_fingerprints = table.notes.get("deliveries", {})
    fingerprints = _collect_delivery_fingerprints(
        _compute_feed_checksums(tables, f"{path}/files").where(within_cutoff)
    )
    pending = {
        day: fingerprint
        for day, fingerprint in fingerprints
        if merged_fingerprints.get(str(day)) != fingerprint
    }
    if pending or not table.version:
        # The merge is idempotent, so reprocessing a delivery is safe.
        states_df = get_latest_states(
            changes_df.where(_is_in_deliveries(pending))
            if table.version
            else changes_df
        )
        with step("merge deliveries"):
            if table.version:
                states_df = materialize(states_df)
                upserts_df = filter_newer_states(
                    states_df, table.read_matching(states_df)
                )
            else:
                upserts_df = upsert_states(tables.engagements, states_df)
            new_fingerprints = {
                str(day): fingerprint for day, fingerprint in pending.items()
            }
            table.upsert(upserts_df, deliveries=merged_fingerprints | new_fingerprints)
    current_df = table.read().where("NOT is_deleted")
    return current_df.selectExpr(*JOB_COLUMNS, "change_id AS last_change_id")


def _delivery_date() -> Column:
    return utc_day("received_at").alias("delivery")


def _collect_delivery_fingerprints(
    checksums_df: DataFrame,
) -> list[tuple[date | None, str]]:
    """Collect each delivery's fingerprint: its row count and an order-independent checksum."""
    fingerprint = concat_ws(":", F.sum("changes"), F.sum("checksum"))
    return checksums_df.groupBy("delivery").agg(fingerprint).collect()


def _compute_feed_checksums(tables: Tables, cache_path: str) -> DataFrame:
    """Compute row counts and checksums by delivery, cached per file if the feed is a directory."""
    spark = tables.spark
    feed_df = tables.engagement_changes
    checksum = F.sum(xxhash64("engagement_id", *CHANGE_ORDER).cast("decimal(38, 0)"))
    agg_exprs = [count("*").alias("changes"), checksum.alias("checksum")]
    feed_path = tables.paths.get("engagement_changes")
    if not feed_path or not Location(spark, feed_path).is_folder():
        return feed_df.groupBy(_delivery_date()).agg(*agg_exprs)

    file_path = col("_metadata.file_path")
    modified_at = unix_micros("_metadata.file_modification_time")
    file_version = concat_ws(" ", file_path, "_metadata.file_size", modified_at).alias(
        "file"
    )
    listing_df = spark.read.load(feed_path, "binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(file_path.alias("name"), file_version)
    cache = AppendTable(spark, cache_path, _FILE_CHECKSUMS_SCHEMA)
    # Safe to collect: these are a subset of the paths the driver already holds to plan a scan.
    if uncached_paths := [
        row.name for row in files_df.join(cache.read(), "file", "left_anti").collect()
    ]:
        cache.append(
            feed_df.where(file_path.isin(uncached_paths))
            .groupBy(file_version, _delivery_date())
            .agg(*agg_exprs)
        )
    return cache.read().distinct().join(files_df, "file", "left_semi")


def _is_in_deliveries(delivery_dates: Collection[date | None]) -> Column:
    """Build a filter for the given deliveries. None matches changes with a null ``received_at``."""
    matches_date = col("delivery").isin(*delivery_dates)
    if None in delivery_dates:
        return matches_date | col("delivery").isNull()
    # A lower bound on the stored column can be pushed down to the scan to skip older files.
    return matches_date & (
        col("received_at") >= datetime.combine(min(delivery_dates), time.min, UTC)
    )


def check_end_dates(
    tables: Tables, settings: Settings, quarantine: str, *, strict: bool = False
) -> DataFrame:
    """Validate every job's end date and write the malformed ones to the ``quarantine`` table.

    With ``strict``, a malformed date raises an error after the quarantine table is written.
    """
    validated_df = validate_end_dates(tables.engagements, settings)
    with step("quarantine malformed dates"):
        malformed_df = validated_df.where("status = 'malformed'").select(
            "engagement_id", "end_date"
        )
        malformed_df = write_table(malformed_df, quarantine)
    if strict and (example := malformed_df.first()):
        raise ValueError(
            f"job {example.engagement_id} has the malformed end date {example.end_date!r}; "
            f"all such jobs are listed in {quarantine}"
        )
    return validated_df
