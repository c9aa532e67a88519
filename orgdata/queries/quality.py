"""Data quality checks on the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgdata.jobs.engagements import check_end_dates
from orgdata.plans import quality
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables
from orgdata.storage.scratch import new_work_folder


def result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, row counts and missing values of the eight master tables."""
    return quality.profile_master_tables(Tables.from_folder(spark, data_dir))


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling foreign keys, which the directory drops and the audit shows without a name."""
    return quality.find_dangling_foreign_keys(Tables.from_folder(spark, data_dir))


def engagement_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate engagement end dates, compute the days remaining and quarantine malformed dates."""
    quarantine_dir = new_work_folder(spark, "end-date-quarantine")
    return check_end_dates(Tables.from_folder(spark, data_dir), DEMO, quarantine_dir)


def primary_job_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people without exactly one primary engagement.

    These conflicts cause false positives and duplicates in the audit findings.
    """
    return quality.primary_job_conflicts(Tables.from_folder(spark, data_dir))


def duplicate_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate person records."""
    return quality.duplicate_person_groups(Tables.from_folder(spark, data_dir), DEMO)


def unknown_path_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended unit for unmatched account paths to avoid creating wrong containers."""
    return quality.unknown_path_suggestions(Tables.from_folder(spark, data_dir))
