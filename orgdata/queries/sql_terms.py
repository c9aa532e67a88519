"""DuckDB SQL fragments shared by the query definitions."""

from orgdata.settings import DEMO

RUN_TIME = f"TIMESTAMP '{DEMO.run_time:%Y-%m-%d %H:%M:%S}'"
JOB_COLUMNS = (
    "engagement_id, person_id, unit_id, job_number, is_primary, type_title, end_date, "
    "job_class_id, job_title"
)
IS_PAID = "lower(rtrim(type_title, ' ')) IN ('medarbejder (månedsløn)', 'medarbejder (timeløn)')"
IS_ADMIN = "starts_with(lower(path), 'demo kommune')"
IS_EMAIL = f"type_id = '{DEMO.email_type_id}'"
IS_PHONE = f"type_id = '{DEMO.phone_type_id}'"
IS_MOBILE = "lower(rtrim(type_title, ' ')) = 'mobiltelefon'"

STAFF_REGISTRATIONS = f"""
SELECT r.* FROM manager_roles r JOIN manager_responsibilities USING (role_id)
WHERE class_id = '{DEMO.staff_responsibility_id}'
"""


def normalize_text(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


def blank(expr: str) -> str:
    return f"(coalesce(rtrim({expr}, ' '), '') = '')"


def end_day(expr: str) -> str:
    digits = f"({expr}[1:4] || {expr}[6:7] || right({expr}, 2))"
    return f"""CASE WHEN regexp_full_match({digits}, '[0-9]{{8}}') AND {digits} >= '0001'
        THEN try_strptime({digits}, '%Y%m%d')::DATE END"""


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def with_table_override(table_name: str, replacement_sql: str, query: str) -> str:
    """Wrap ``query`` so that it reads from ``replacement_sql`` instead of ``table_name``."""
    return f"""
    WITH new_{table_name} AS MATERIALIZED ({replacement_sql})
    SELECT * FROM (WITH {table_name} AS (FROM new_{table_name}) SELECT * FROM ({query}))
    """
