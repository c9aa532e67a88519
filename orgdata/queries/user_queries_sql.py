"""DuckDB SQL equivalents of the queries in ``orgdata.queries.user_queries``."""

from orgdata.queries.directory_sql import PRIMARY_EMAIL
from orgdata.queries.organisation_sql import (
    ENGAGEMENT_COMMITTEES,
    MANAGERS_WITH_LEVEL,
    UNIT_COMMITTEE,
)
from orgdata.queries.sql_terms import blank, end_day, normalize_text

SQL_FILE_QUERY = f"""
SELECT DISTINCT role_id, m.person_id, level_rank, name AS unit_name, committee_id
FROM ({MANAGERS_WITH_LEVEL}) m
JOIN manager_roles USING (role_id)
JOIN ({UNIT_COMMITTEE}) USING (unit_id)
WHERE level_rank IN ('1', '2')
"""

PARAMETERIZED_QUERY = f"""
SELECT run_id, engagement_id, person_id, ({end_day("end_date")} - run_time::DATE)::INT AS days_left
FROM engagements JOIN (VALUES
    (1, 'medarbejder (månedsløn)', TIMESTAMP '2024-01-15 08:00:00'),
    (2, 'medarbejder (timeløn)', TIMESTAMP '2024-01-15 00:00:00'),
    (3, 'x'' or ''1''=''1', TIMESTAMP '2024-01-15 08:00:00')
) runs(run_id, job_type, run_time) ON job_type = {normalize_text("type_title")}
WHERE {end_day("end_date")} < run_time + INTERVAL 21 DAY
"""

COMMITTEE_ROSTER_JOB = f"""
SELECT run_id, committee_id, committee_name, person_id,
    if({blank("preferred_first")}, p.first_name, preferred_first).nullif('') AS first_name,
    if({blank("preferred_last")}, p.last_name, preferred_last).nullif('') AS last_name,
    email, jobs, unit_count AS units, has_primary
FROM (
    SELECT run_id, nullif(committee_id, '') AS committee_id,
        nullif(committee_name, '') AS committee_name, c.person_id,
        count(DISTINCT engagement_id) AS jobs, count(DISTINCT c.unit_id) AS unit_count,
        bool_or(is_primary IS TRUE) AS has_primary
    FROM ({ENGAGEMENT_COMMITTEES}) c
    JOIN engagements USING (engagement_id)
    JOIN (VALUES (1, 'medarbejder (månedsløn)'), (2, 'medarbejder (timeløn)')) runs(run_id, wanted)
        ON wanted = {normalize_text("type_title")}
    WHERE status = 'covered'
    GROUP BY ALL
)
JOIN persons p USING (person_id)
LEFT JOIN ({PRIMARY_EMAIL}) USING (person_id)
"""
