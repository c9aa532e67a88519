"""DuckDB SQL equivalents of the queries in ``orgdata.queries.changes``."""

from orgdata.queries.directory_sql import EMPLOYEE_DIRECTORY_NESTED
from orgdata.queries.sql_terms import JOB_COLUMNS, to_utc, with_table_override

LATEST_CHANGES = """
FROM engagement_changes
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

ENGAGEMENT_MERGE = f"""
SELECT {JOB_COLUMNS}, change_id AS last_change_id
FROM ({LATEST_CHANGES}) WHERE change_type != 'delete'
UNION ALL
SELECT *, NULL FROM engagements ANTI JOIN engagement_changes USING (engagement_id)
"""

ENGAGEMENT_HISTORY = f"""
WITH events AS (
    SELECT DISTINCT {JOB_COLUMNS}, change_id, changed_at, change_type FROM engagement_changes
    UNION ALL
    SELECT *, NULL, NULL, 'stored' FROM engagements
)
SELECT {JOB_COLUMNS}, (count(*) FILTER (change_type != 'delete') OVER job)::INT AS version,
    change_id, changed_at AS valid_from, lead(changed_at) OVER job AS valid_to
FROM events
WINDOW job AS (PARTITION BY engagement_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type != 'delete'
"""

DAILY_UNIT_JOBS = f"""
WITH dated AS (SELECT *, {to_utc("changed_at")}::DATE AS change_day FROM engagement_changes),
days AS (SELECT change_day AS day FROM dated UNION SELECT change_day - 1 FROM dated),
events AS (
    SELECT engagement_id, if(change_type = 'delete', NULL, unit_id) AS unit_id,
        change_day, changed_at, change_id
    FROM dated
    UNION ALL
    SELECT engagement_id, unit_id, '-infinity'::DATE, NULL, NULL FROM engagements
),
places AS (
    SELECT day, engagement_id, unit_id FROM days JOIN events ON change_day <= day
    QUALIFY unit_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY day, engagement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
)
SELECT unit_id, day AS change_day, count(*) - count(was_there) AS arrivals,
    count(*) - count(is_there) AS departures, count(is_there) AS jobs
FROM (SELECT *, true AS is_there FROM places)
FULL JOIN (SELECT * REPLACE (day + 1 AS day), true AS was_there FROM places)
    USING (day, engagement_id, unit_id)
WHERE day IN (SELECT change_day FROM dated)
GROUP BY ALL HAVING arrivals + departures > 0
"""

DIRECTORY_AFTER_CHANGES = with_table_override(
    "engagements", ENGAGEMENT_MERGE, EMPLOYEE_DIRECTORY_NESTED
)

EMPLOYEE_DIRECTORY_DELTA = f"""
WITH earlier AS ({EMPLOYEE_DIRECTORY_NESTED}), later AS ({DIRECTORY_AFTER_CHANGES})
SELECT if(person_id IN (SELECT person_id FROM earlier), 'changed', 'added') AS change_kind, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME
SELECT 'removed' AS change_kind, person_id FROM earlier ANTI JOIN later USING (person_id)
"""
