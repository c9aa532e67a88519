"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orgdata.storage.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

COMPACT_PARQUET = {"compression": "zstd"}

# Readers load a whole row group at a time, so check its size starting from the first row.
_LARGE_ROW_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_scratch_by_application: dict[str, str] = {}
_short_lived_scratch: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which is shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orgdata-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/orgdata-jobs/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that does not outlive the application."""
    return f"{_short_lived_scratch.get() or _application_scratch(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block."""
    with Location(spark, _application_scratch(spark)).staging_child() as folder:
        token = _short_lived_scratch.set(folder.path)
        try:
            yield
        finally:
            _short_lived_scratch.reset(token)


def _application_scratch(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        parent = Location(spark, f"{get_shared_folder(spark)}/orgdata-scratch")
        _scratch_by_application[app_id] = parent.new_temporary_child().path
    return _scratch_by_application[app_id]


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    *,
    bulky: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so the result survives executor loss.

    Uses Parquet rather than an RDD checkpoint, so later steps get column pruning and joins are
    planned with accurate size statistics. The result is read in the ``spark`` session, if given.
    Upstream shuffle files are released immediately. Use ``bulky`` for rows with large values and
    ``compact`` for many rows of IDs, which the default codec compresses poorly.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    options = _LARGE_ROW_PARQUET if bulky else COMPACT_PARQUET if compact else {}
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *, bulky: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect aggregate metrics during the write, without an extra pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(df.observe(observation, *metric_cols), bulky=bulky),
        observation.get,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
