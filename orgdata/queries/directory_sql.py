"""DuckDB SQL equivalents of the queries in ``orgdata.queries.directory``."""

from orgdata.queries.organisation_sql import NEAREST_MANAGER
from orgdata.queries.sql_terms import (
    IS_ADMIN,
    IS_EMAIL,
    IS_MOBILE,
    IS_PAID,
    IS_PHONE,
    blank,
)
from orgdata.settings import DEMO

_ROW_ORDER = (
    "is_primary DESC NULLS LAST, engagement_id, phone NULLS FIRST, mobile NULLS FIRST"
)

PRIMARY_EMAIL = f"""
SELECT person_id, min(value) AS email, count(DISTINCT value) AS candidates
FROM addresses WHERE {IS_EMAIL} AND person_id IS NOT NULL AND NOT {blank("value")}
GROUP BY ALL
"""

EMPLOYEE_DIRECTORY = f"""
SELECT person_id,
    if({blank("preferred_first")}, p.first_name, preferred_first) AS first_name,
    if({blank("preferred_last")}, p.last_name, preferred_last) AS last_name,
    EXISTS (
        FROM manager_roles r WHERE r.person_id = p.person_id AND r.level_title IS NOT NULL
    )::INT AS is_manager,
    engagement_id, is_primary, unit_id, name AS unit_name, path AS unit_path, manager_id,
    email, phone, mobile
FROM persons p
JOIN engagements USING (person_id)
JOIN units USING (unit_id)
JOIN (SELECT engagement_id, manager_id FROM ({NEAREST_MANAGER})) USING (engagement_id)
LEFT JOIN ({PRIMARY_EMAIL}) USING (person_id)
LEFT JOIN (
    SELECT person_id, value AS phone FROM addresses
    WHERE {IS_PHONE} AND visibility_id = '{DEMO.internal_visibility_id}'
) USING (person_id)
LEFT JOIN (SELECT person_id, value AS mobile FROM addresses WHERE {IS_MOBILE}) USING (person_id)
WHERE {IS_PAID} AND {IS_ADMIN}
"""

EMPLOYEE_DIRECTORY_NESTED = f"""
WITH flat AS ({EMPLOYEE_DIRECTORY}),
lists AS (
    SELECT person_id, list(
        {{
            engagement_id: nullif(engagement_id, ''), is_primary: is_primary,
            unit_id: nullif(unit_id, ''), unit_name: nullif(unit_name, ''),
            unit_path: nullif(unit_path, ''), manager_id: nullif(manager_id, '')
        }} ORDER BY is_primary DESC NULLS LAST, engagement_id
    ) AS engagements
    FROM (SELECT DISTINCT * EXCLUDE (phone, mobile) FROM flat) GROUP BY person_id
)
SELECT person_id, first_name, last_name, is_manager, email, phone, mobile, engagements
FROM flat JOIN lists USING (person_id)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {_ROW_ORDER}) = 1
"""

EMPLOYEE_DIRECTORY_TOP = f"""
SELECT (row_number() OVER (ORDER BY person_id, {_ROW_ORDER}))::INT AS position, *
FROM ({EMPLOYEE_DIRECTORY}) QUALIFY position <= 3
"""

PUBLIC_PHONE_BOOK = f"""
SELECT person_id, first_name, last_name, engagements[1].unit_name AS unit_name, phones, mobiles
FROM ({EMPLOYEE_DIRECTORY_NESTED}) JOIN (
    SELECT person_id,
        coalesce(list(DISTINCT value ORDER BY value) FILTER ({IS_PHONE}), []) AS phones,
        coalesce(list(DISTINCT value ORDER BY value) FILTER ({IS_MOBILE}), []) AS mobiles
    FROM addresses WHERE visibility_id = '{DEMO.public_visibility_id}' AND NOT {blank("value")}
    GROUP BY person_id
) USING (person_id)
WHERE len(phones) + len(mobiles) > 0
"""


def _nested_list_subquery(
    table: str, first_field: str, second_field: str, second_expr: str
) -> str:
    return f"""coalesce((
        SELECT list({{{first_field}: a, {second_field}: b}} ORDER BY a NULLS FIRST, b NULLS FIRST)
        FROM (
            SELECT DISTINCT nullif({first_field}, '') AS a, {second_expr} AS b
            FROM {table} t WHERE t.person_id = p.person_id
        ) WHERE a IS NOT NULL OR b IS NOT NULL
    ), [])"""


NEST_BY_PREFIX = f"""
SELECT person_id AS uuid, first_name, last_name,
    {_nested_list_subquery("engagements", "unit_id", "is_primary", "is_primary")} AS units,
    {_nested_list_subquery("manager_roles", "unit_id", "level_title", "nullif(level_title, '')")}
        AS managed_units,
    {_nested_list_subquery("addresses", "type_title", "value", "nullif(value, '')")} AS contacts
FROM persons p
"""
