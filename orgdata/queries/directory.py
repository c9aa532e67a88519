"""Queries for the employee directory and related contact lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgdata.plans import employees
from orgdata.settings import DEMO
from orgdata.sources.tables import Tables

PREVIEW_ROWS = 3


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their paid engagements, units, nearest managers and contact details."""
    return employees.employee_directory(Tables.from_folder(spark, data_dir), DEMO)


def employee_directory_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directory record per person with an array of engagements, primary first."""
    return employees.build_employee_records(Tables.from_folder(spark, data_dir), DEMO)


def employee_directory_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of the flat directory as an export preview."""
    return employees.build_directory_preview(
        Tables.from_folder(spark, data_dir), DEMO, PREVIEW_ROWS
    )


def primary_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one email address per person."""
    return employees.primary_email(Tables.from_folder(spark, data_dir), DEMO)


def public_phone_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a publishable contact list containing only phone numbers marked as public."""
    return employees.public_phone_book(Tables.from_folder(spark, data_dir), DEMO)


def nest_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with three independent arrays nested from ``group@field`` columns."""
    return employees.person_overview(Tables.from_folder(spark, data_dir))
