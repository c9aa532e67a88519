"""Parquet tables that persist job state between runs.

Every write goes to a new folder and becomes visible only once a small commit file references it.
An interrupted job therefore leaves the table unchanged, and readers never see a partial write.
Each table supports one writer at a time. Cleanup of folders that the latest commit no longer
references is left to the storage retention policy.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct
from pyspark.sql.types import StructType

from orgdata.operators.grouping import last_row_per_key
from orgdata.operators.sets import union_by_name
from orgdata.operators.sifting import key_hash, split_by_key_hash
from orgdata.storage.files import Location
from orgdata.storage.scratch import COMPACT_PARQUET

_COMPACTED_SUFFIX = "-merged"
_DELTA_ORDER = ("_version", "_live")


class CommitLog:
    """A log of versioned commits, the latest of which lists the active data folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._commits = Location(spark, f"{path}/commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self._latest = {"version": 0, "folders": [], "notes": {}}
        if commit_files:
            self._latest = json.loads((self._commits / commit_files[-1]).read_text())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest["version"]

    @property
    def folders(self) -> list[str]:
        return self._latest["folders"]

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded by writers, such as the last processed batch ID."""
        return self._latest["notes"]

    def new_folder(self) -> str:
        return f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def path_of(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def commit(self, folders: list[str], metadata: dict[str, Any]) -> None:
        entry = {
            "version": self.version + 1,
            "folders": folders,
            "notes": self.notes | metadata,
        }
        self._commits.publish_text(f"{entry['version']:010d}.json", json.dumps(entry))
        self._latest = entry


class CommittedTable(CommitLog):
    """A Parquet table with a fixed schema, backed by a commit log."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _write(self, df: DataFrame, suffix: str = "") -> str:
        folder = self.new_folder() + suffix
        df.write.options(**COMPACT_PARQUET).parquet(self.path_of(folder))
        return folder

    def _read(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self.path_of, folders))


class AppendTable(CommittedTable):
    """An append-only table, such as an outbox or an event log.

    Every ``merge_every`` appends are compacted into one folder to reduce the number of folders to
    read. Compacted folders are never compacted again.
    """

    merge_every = 32

    def read(self) -> DataFrame:
        return self._read(self.folders)

    def read_last_append(self) -> DataFrame:
        return self._read(self.folders[-1:])

    def append(self, df: DataFrame, **metadata: Any) -> None:
        compacted = [
            folder for folder in self.folders if folder.endswith(_COMPACTED_SUFFIX)
        ]
        recent = self.folders[len(compacted) :]
        if len(recent) >= self.merge_every:
            recent = [self._write(self._read(recent), _COMPACTED_SUFFIX)]
        self.commit(
            [*compacted, *recent, self._write(df.select(*self.schema.names))], metadata
        )


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key, where null is a valid key.

    An upsert writes only the changed rows as a delta, and reads merge the deltas with the latest
    snapshot. The snapshot is hash-partitioned by key into buckets of about ``bucket_bytes``, with
    at least as many buckets as the session has shuffle partitions. Lookups read only the buckets
    for their keys, so the data read per key does not grow with the table.

    Once there are more than ``max_patches`` deltas, they are compacted into one, or into a new
    snapshot if they have reached half its size. Write volume therefore scales with the changes.
    So does shuffle volume: a snapshot larger than ``sift_above_bytes`` is prefiltered by key hash
    before it is joined to keys.
    """

    sift_above_bytes = 1024 * 1024

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_patches: int = 16,
        bucket_bytes: int = 32 * 1024 * 1024,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_patches = max_patches
        self.bucket_bytes = bucket_bytes

    def read(self) -> DataFrame:
        return self._overlay(self._read(self.folders[:1]), self.folders[1:])

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are in ``keys_df``.

        ``keys_df`` is evaluated more than once, so it should be materialized.
        """
        return self._join_on_keys(self.read_covering(keys_df), keys_df, "left_semi")

    def read_covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of ``read_matching``, for callers that join on the keys anyway."""
        snapshot_df = self._read(self._folders_with_keys_of(keys_df))
        if self._is_large():
            snapshot_df, _ = self._sift(snapshot_df, keys_df)
        return self._overlay(snapshot_df, self.folders[1:])

    def upsert(
        self, df: DataFrame, replacing: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Insert or update rows. Keys that are in ``replacing`` but not in ``df`` are deleted."""
        df = df.select(*self.schema.names)
        if not self.folders:
            return self._commit_full_copy(df, metadata)
        snapshot, *deltas = *self.folders, self._write(self._as_patch(df, replacing))
        if len(deltas) > self.max_patches:
            if 2 * self._bytes(deltas) >= self._bytes([snapshot]):
                merged_df = self._overlay(self._read([snapshot]), deltas)
                return self._commit_full_copy(merged_df, metadata)
            deltas = [self._write(self._latest_of(deltas))]
        self.commit([snapshot, *deltas], metadata)

    def _folders_with_keys_of(self, keys_df: DataFrame) -> list[str]:
        """Return the bucket folders for these keys, or the whole snapshot if most are needed."""
        if "buckets" not in self.notes:
            return self.folders[:1]
        buckets = (
            keys_df.select(self._bucket(self.notes["buckets"])).distinct().collect()
        )
        if 4 * len(buckets) > 3 * self.notes["buckets"]:
            return self.folders[:1]
        folders = (
            f"{self.folders[0]}/bucket={bucket}" for (bucket,) in sorted(buckets)
        )
        return [
            name
            for name in folders
            if Location(self.spark, self.path_of(name)).exists()
        ]

    def _commit_full_copy(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        """Write and commit a snapshot.

        Its size is only known after writing, so it is repartitioned and rewritten if it needs more
        than twice the estimated number of buckets.
        """
        num_buckets = self._bucket_count(self.folders)
        folder = self._write_buckets(df, num_buckets)
        if (required := self._bucket_count([folder])) > 2 * num_buckets:
            num_buckets = required
            folder = self._write_buckets(self._read([folder]), required)
        self.commit([folder], {**metadata, "buckets": num_buckets})

    def _bucket_count(self, folders: list[str]) -> int:
        min_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(min_buckets, math.ceil(self._bytes(folders) / self.bucket_bytes))

    def _write_buckets(self, df: DataFrame, num_buckets: int) -> str:
        folder = self.new_folder()
        bucketed_df = df.repartition(num_buckets, *self.keys).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        bucketed_df.write.options(**COMPACT_PARQUET).partitionBy("bucket").parquet(
            self.path_of(folder)
        )
        return folder

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID, matching Spark's hash partitioning so each task writes one bucket.

        Keys are cast to the table's types first, since an int and an equal bigint hash differently.
        """
        return pmod(F.hash(*self._typed_keys()), lit(num_buckets))

    def _typed_keys(self) -> list[Column]:
        return [col(key).try_cast(self.schema[key].dataType) for key in self.keys]

    def _is_large(self) -> bool:
        return self._bytes(self.folders[:1]) > self.sift_above_bytes

    def _sift(self, df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        hash_col = key_hash(*self._typed_keys())
        return split_by_key_hash(df, hash_col, keys_df.select(hash_col))

    def _bytes(self, folders: list[str]) -> int:
        return sum(
            Location(self.spark, self.path_of(folder)).size() for folder in folders
        )

    def _as_patch(self, df: DataFrame, replacing: DataFrame | None) -> DataFrame:
        delta_df = df.withColumn("_live", lit(True))
        if replacing is not None:
            tombstones_df = replacing.select(*self.keys, lit(False).alias("_live"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        return delta_df.withColumn("_version", lit(self.version + 1))

    def _read_patches(self, deltas: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_live", "boolean")
            .add("_version", "integer")
        )
        return self._read(deltas, schema)

    def _latest_of(self, deltas: list[str]) -> DataFrame:
        return last_row_per_key(self._read_patches(deltas), self.keys, _DELTA_ORDER)

    def _overlay(self, snapshot_df: DataFrame, deltas: list[str]) -> DataFrame:
        if not deltas:
            return snapshot_df
        unchanged_df = self._without_keys(snapshot_df, self._read_patches(deltas))
        return unchanged_df.unionByName(
            self._live_rows(deltas).select(*snapshot_df.columns)
        )

    def _live_rows(self, deltas: list[str]) -> DataFrame:
        """Return the latest delta row for each key, excluding deleted keys.

        In large tables, rows that need no deduplication skip the shuffle.
        """
        if not self._is_large():
            return self._latest_of(deltas).where("_live")
        df = self._read_patches(deltas)
        has_duplicates = expr(
            "min(_version) < max(_version) OR count_if(_live) > 1 AS has_rivals"
        )
        hash_col = key_hash(*self.keys)
        duplicates_df, unique_df = split_by_key_hash(
            df, hash_col, df.groupBy(hash_col).agg(has_duplicates).where("has_rivals")
        )
        return union_by_name(
            unique_df, last_row_per_key(duplicates_df, self.keys, _DELTA_ORDER)
        ).where("_live")

    def _without_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with ``keys_df``.

        In large tables, a key-only join finds the hash prefilter's false positives, so full rows
        are shuffled only for those.
        """
        if not self._is_large():
            return self._join_on_keys(df, keys_df, "left_anti")
        candidates_df, unmatched_df = self._sift(df, keys_df)
        false_positives_df = self._join_on_keys(
            candidates_df.select(*self.keys), keys_df, "left_anti"
        )
        recheck_df, _ = self._sift(candidates_df, false_positives_df)
        return union_by_name(
            unmatched_df, self._join_on_keys(recheck_df, keys_df, "left_anti")
        )

    def _join_on_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys)
        return df.join(
            keys_df.select(join_key.alias("_key")), join_key == col("_key"), how
        )


class RunArchive(CommittedTable):
    """An archive of run results by ``run_date``. Empty runs are recorded too."""

    @property
    def run_dates(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.notes.get("runs", {})))

    def last_run_before(self, day: date) -> date | None:
        return max(
            (run_date for run_date in self.run_dates if run_date < day), default=None
        )

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        days_by_folder: dict[str, list[date]] = {}
        for day in self.run_dates if run_dates is None else run_dates:
            days_by_folder.setdefault(self.notes["runs"][day.isoformat()], []).append(
                day
            )
        dfs = [
            self._read([folder]).where(col("run_date").isin(days))
            for folder, days in days_by_folder.items()
        ]
        return union_by_name(*dfs) if dfs else self._read([])

    def read_run_before(self, day: date) -> DataFrame:
        """Read the latest run before ``day``, or return an empty DataFrame if there is none."""
        previous_date = self.last_run_before(day)
        return self.read([previous_date] if previous_date else [])

    def record(self, df: DataFrame, run_dates: Iterable[date], **metadata: Any) -> None:
        """Store the given runs, replacing any existing runs for the same dates."""
        folder = self._write(df.select(*self.schema.names))
        run_folders = self.notes.get("runs", {}) | {
            day.isoformat(): folder for day in run_dates
        }
        self.commit(
            sorted(set(run_folders.values())), {**metadata, "runs": run_folders}
        )
