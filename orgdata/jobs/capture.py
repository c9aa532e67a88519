"""Change data capture (CDC) from successive snapshots of a source that stores only current jobs.

Each snapshot is diffed against the baseline, and the changes are published to the feed as a new
partition with a single rename. The baseline is then updated from the feed, not from the snapshot.
If a run fails between these steps, the next run first applies the published changes, regardless of
which snapshot it is given, so no change is lost, duplicated or renumbered.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from orgdata.jobs.steps import step
from orgdata.operators.ordering import OrderedGroups
from orgdata.operators.sifting import key_hash, split_by_key_hash
from orgdata.plans.changes import get_current_jobs, is_delete, diff_snapshots
from orgdata.settings import as_utc
from orgdata.sources.naming import Naming
from orgdata.sources.schemas import SCHEMAS
from orgdata.sources.tables import Tables, table_path
from orgdata.storage.files import Location
from orgdata.storage.scratch import materialize, short_lived_scratch
from orgdata.storage.state import KeyedTable

FEED = "engagement_changes"

_PARTITION_PREFIX = "snapshot="


def read_snapshot(
    spark: SparkSession, path: str, naming: Naming = Naming()
) -> DataFrame:
    """Read a Parquet job snapshot. Raise if it is missing or incomplete, to avoid mass deletes."""
    file_names = Location(spark, path).names()
    if "_temporary" in file_names or all(
        name.startswith(("_", ".")) for name in file_names
    ):
        raise FileNotFoundError(f"there is no finished snapshot at {path}")
    return naming.as_declared("engagements", spark.read.parquet(path))


def capture_snapshot(
    tables: Tables, snapshot_df: DataFrame, snapshot_time: datetime, data_dir: str
) -> DataFrame:
    """Append the snapshot's changes to the change feed in ``data_dir`` and return the feed.

    The first snapshot is diffed against ``tables.engagements``, which later runs do not read.
    Recapturing a timestamp is a no-op. Any other timestamp before the latest one is an error, as is
    a snapshot with a null or duplicate ``engagement_id``.
    """
    spark = tables.spark
    partition = f"{_PARTITION_PREFIX}{as_utc(snapshot_time):%Y%m%dT%H%M%S.%fZ}"
    feed_dir = Location(spark, table_path(data_dir, FEED))
    published = feed_dir.names()
    if unexpected := [
        name for name in published if not name.startswith(_PARTITION_PREFIX)
    ]:
        raise FileExistsError(
            f"{feed_dir.path} holds more than captured changes: {unexpected[0]!r}"
        )
    if partition not in published and partition < max(published, default=""):
        raise ValueError(
            f"a snapshot later than {snapshot_time} has been captured already"
        )

    baseline = KeyedTable(
        spark, f"{data_dir}/baseline", SCHEMAS["engagements"], ["engagement_id"]
    )
    _apply_pending_changes(baseline, feed_dir, tables)
    if partition not in published:
        with short_lived_scratch(spark):
            with step("compare snapshot"):
                baseline_df = (
                    baseline.read() if baseline.version else tables.engagements
                )
                changes_df = _diff_snapshot(
                    baseline_df,
                    snapshot_df,
                    snapshot_time,
                    baseline.notes.get("last_id", 0),
                )
            with step("append changes"), Location(
                spark, data_dir
            ).staging_child() as staging:
                changes_df.write.parquet(f"{staging.path}/changes")
                feed_dir.make_folder()
                (staging / "changes").rename(feed_dir / partition)
        _apply_pending_changes(baseline, feed_dir, tables)
    return Tables.from_folder(spark, data_dir)[FEED]


def _diff_snapshot(
    baseline_df: DataFrame,
    snapshot_df: DataFrame,
    snapshot_time: datetime,
    last_id: int,
) -> DataFrame:
    """Return new feed rows with sequential change IDs after ``last_id``, assigned in job ID order."""
    id_hash = key_hash("engagement_id")
    is_suspect = expr("count(*) > 1 OR count(engagement_id) = 0 AS is_suspect")
    candidates_df, _ = split_by_key_hash(
        snapshot_df,
        id_hash,
        snapshot_df.groupBy(id_hash).agg(is_suspect).where("is_suspect"),
    )
    id_counts_df = candidates_df.groupBy("engagement_id").count()
    if invalid_row := id_counts_df.where("count > 1 OR engagement_id IS NULL").first():
        raise ValueError(
            f"the snapshot has a null or repeated engagement_id: {invalid_row[0]!r}"
        )
    timestamp = lit(as_utc(snapshot_time))
    diff_df = materialize(diff_snapshots(baseline_df, snapshot_df), compact=True)
    timestamped_df = diff_df.withColumns(
        {"changed_at": timestamp, "received_at": timestamp}
    )
    ordered_groups = OrderedGroups.of(timestamped_df, ["changed_at"], ["engagement_id"])
    numbered_df = ordered_groups.scan(total_before={"earlier": lit(1)}).rows
    numbered_df = numbered_df.withColumn("change_id", col("earlier") + last_id + 1)
    return numbered_df.select(*SCHEMAS[FEED].names)


def _apply_pending_changes(
    baseline: KeyedTable, feed_dir: Location, tables: Tables
) -> None:
    """Upsert into the baseline any published feed partitions that have not been applied yet."""
    for partition in [
        name for name in feed_dir.names() if name > baseline.notes.get("part", "")
    ]:
        with step("store baseline"):
            changes_df = tables.spark.read.schema(SCHEMAS[FEED]).parquet(
                (feed_dir / partition).path
            )
            upserts_df = changes_df.where(~is_delete())
            baseline.upsert(
                (
                    upserts_df
                    if baseline.version
                    else get_current_jobs(tables.engagements, changes_df)
                ),
                replacing=changes_df,
                part=partition,
                last_id=baseline.notes.get("last_id", 0) + changes_df.count(),
            )
