"""Schemas for all input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOB_COLUMNS = (
    "engagement_id",
    "person_id",
    "unit_id",
    "job_number",
    "is_primary",
    "type_title",
    "end_date",
    "job_class_id",
    "job_title",
)
ACCOUNT_COLUMNS = ("account_id", "login", "dn", "enabled", "org_path")
REPORT_COLUMNS = ("person_link", "unit_link", "job_number", "end_date", "reason")

# Columns not listed here default to StringType.
_COLUMN_TYPES = {
    "is_primary": BooleanType(),
    "enabled": BooleanType(),
    "change_id": LongType(),
    "changed_at": TimestampType(),
    "received_at": TimestampType(),
    "run_date": DateType(),
    "arrival_id": LongType(),
    "arrived_at": TimestampType(),
}


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in names]
    )


MASTER_SCHEMAS = {
    "persons": _schema(
        "person_id", "first_name", "last_name", "preferred_first", "preferred_last"
    ),
    "units": _schema("unit_id", "parent_id", "name", "path", "level_title"),
    "unit_links": _schema("unit_a", "unit_b"),
    "engagements": _schema(*JOB_COLUMNS),
    "manager_roles": _schema(
        "role_id", "person_id", "unit_id", "type_id", "level_id", "level_title"
    ),
    "manager_responsibilities": _schema("role_id", "class_id"),
    "addresses": _schema(
        "person_id", "type_id", "type_title", "visibility_id", "value"
    ),
    "classes": _schema("class_id", "code", "title"),
}

SCHEMAS = {
    **MASTER_SCHEMAS,
    "accounts": _schema(*ACCOUNT_COLUMNS),
    "account_arrivals": _schema("arrival_id", "arrived_at", *ACCOUNT_COLUMNS),
    "directory_objects": _schema("dn", "object_class", "name", "display_name"),
    "engagement_changes": _schema(
        "change_id", "change_type", "changed_at", "received_at", *JOB_COLUMNS
    ),
    "audit_reports": _schema("run_date", *REPORT_COLUMNS),
}
