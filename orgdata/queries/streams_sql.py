"""DuckDB SQL for the expected final results of ``orgdata.queries.streams``."""

from orgdata.queries.accounts_sql import MISSING_CONTAINERS, PLACEMENT_PLAN
from orgdata.queries.audit_sql import FLAG_NEW_FINDINGS
from orgdata.queries.changes_sql import DIRECTORY_AFTER_CHANGES, LATEST_CHANGES
from orgdata.queries.sql_terms import (
    JOB_COLUMNS,
    STAFF_REGISTRATIONS,
    blank,
    end_day,
    normalize_text,
    to_utc,
)

_CHANGES = "(SELECT DISTINCT * FROM engagement_changes)"

STREAM_ENGAGEMENT_UPSERT = f"""
SELECT {JOB_COLUMNS}, change_id, changed_at, change_type = 'delete' AS is_deleted
FROM ({LATEST_CHANGES})
"""

STREAM_UNIT_CHANGE_COUNTS = f"""
SELECT {to_utc("changed_at")}::DATE AS change_day, unit_id,
    count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type NOT IN ('insert', 'delete')) AS updates,
    count(*) FILTER (change_type = 'delete') AS deletes,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM {_CHANGES} GROUP BY ALL
"""

STREAM_EMPLOYEE_DIRECTORY = DIRECTORY_AFTER_CHANGES

STREAM_EDIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER person + INTERVAL 30 MINUTE AS opens
    FROM {_CHANGES} WHERE person_id IS NOT NULL
    WINDOW person AS (PARTITION BY person_id ORDER BY changed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY person_id ORDER BY changed_at) AS burst
    FROM marked
)
SELECT person_id, min(changed_at) AS first_change_at, max(changed_at) AS last_change_at,
    count(*) AS changes, count(DISTINCT engagement_id) AS jobs
FROM numbered GROUP BY person_id, burst
"""

STREAM_LEAVER_REHIRES = f"""
SELECT d.change_id, d.person_id, d.engagement_id, d.changed_at,
    i.engagement_id AS next_engagement_id, i.unit_id AS next_unit_id,
    i.changed_at AS next_changed_at
FROM {_CHANGES} d
LEFT JOIN {_CHANGES} i
    ON i.change_type = 'insert' AND i.person_id = d.person_id AND i.engagement_id != d.engagement_id
    AND i.changed_at BETWEEN d.changed_at AND d.changed_at + INTERVAL 168 HOUR
WHERE d.change_type = 'delete' AND d.person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.change_id ORDER BY i.changed_at, i.change_id) = 1
"""

STREAM_MANAGER_JOB_ALERTS = f"""
SELECT DISTINCT change_id, role_id, person_id, r.unit_id, changed_at,
    CASE WHEN change_type = 'delete' THEN 'job_deleted'
        WHEN {blank("job_number")} THEN 'no_job_number'
        WHEN {normalize_text("type_title")} != 'medarbejder (månedsløn)' THEN 'wrong_type'
        WHEN {end_day("end_date")} < {to_utc("changed_at")} + INTERVAL 21 DAY THEN 'ending'
    END AS alert
FROM engagement_changes JOIN ({STAFF_REGISTRATIONS}) r USING (person_id)
WHERE is_primary AND alert IS NOT NULL
"""

STREAM_AUDIT_ALERTS = f"""
SELECT * EXCLUDE (is_new_for_unit) FROM ({FLAG_NEW_FINDINGS})
QUALIFY bool_or(is_new) OVER (PARTITION BY run_date)
"""

STREAM_ACCOUNT_PLACEMENT = f"""
SELECT 'move' AS order_type, account_id AS subject, lower(destination_dn) AS destination_dn
FROM ({PLACEMENT_PLAN}) WHERE destination_dn IS NOT NULL
UNION ALL
SELECT 'create', dn, parent_dn FROM ({MISSING_CONTAINERS})
"""
