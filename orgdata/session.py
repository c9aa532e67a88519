"""Helpers for creating the tuned default SparkSession and isolated sessions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM lowercases Danish text twice as fast as ICU, which also takes seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike legacy INT96, this encoding has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streams accept arbitrarily late data, so store their state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``options`` and the cluster's SQL config override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the config of ``spark`` but has its own temporary views."""
    new_session = spark.newSession()
    conf_overrides = {
        **(defaults or {}),
        **spark.conf.getAll,
    }.items() - new_session.conf.getAll.items()
    # Unlike conf.set, the constructor also accepts builder options such as the checkpoint directory.
    return SparkSession(
        new_session.sparkContext, new_session._jsparkSession, dict(conf_overrides)
    )


def transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Transfer the plan of ``df`` to ``spark`` through a uniquely named global temporary view."""
    view_name = f"handover_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The no-op filter changes the plan, so the caller's cache
    # is preserved.
    df.where(lit(True)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
