"""Batch queries over the engagement change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgdata.jobs.engagements import merge_deliveries
from orgdata.jobs.export import export_directory_delta
from orgdata.plans import changes
from orgdata.settings import DEMO
from orgdata.sinks.tables import write_table
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import new_work_folder


def engagement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all change feed batches into a stored engagement table and return the table."""
    path = new_work_folder(spark, "job-table")
    return merge_deliveries(Tables.from_folder(spark, data_dir), path)


def engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all engagement versions with their validity periods (SCD Type 2)."""
    tables = Tables.from_folder(spark, data_dir)
    history = changes.engagement_history(tables.engagements, tables.engagement_changes)
    return write_table(history, new_work_folder(spark, "job-history"))


def daily_unit_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily engagement counts per unit, with arrivals and departures."""
    tables = Tables.from_folder(spark, data_dir)
    return changes.daily_unit_jobs(tables.engagements, tables.engagement_changes)


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of change feed latency to help schedule the daily jobs."""
    return changes.feed_delay_quantiles(
        Tables.from_folder(spark, data_dir).engagement_changes
    )


def employee_directory_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return only the directory records affected by the change feed."""
    output_dir = new_work_folder(spark, "directory-delta")
    return export_directory_delta(Tables.from_folder(spark, data_dir), DEMO, output_dir)
