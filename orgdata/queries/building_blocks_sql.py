"""DuckDB SQL equivalents of the queries in ``orgdata.queries.building_blocks``."""

from orgdata.queries import accounts_sql, audit_sql, organisation_sql
from orgdata.queries.exports_sql import xml_text
from orgdata.queries.sql_terms import (
    IS_ADMIN,
    IS_MOBILE,
    IS_PAID,
    IS_PHONE,
    RUN_TIME,
    STAFF_REGISTRATIONS,
    blank,
    end_day,
    normalize_text,
    with_table_override,
)
from orgdata.queries.streams_sql import STREAM_AUDIT_ALERTS
from orgdata.settings import DEMO

PROJECT_ALIAS = """
SELECT engagement_id AS uuid, job_number AS "Tj.nr", is_primary AS "Ansættelse@primær",
    job_title AS "Stilling/titel"
FROM engagements
"""

IS_BLANK = f"""
SELECT engagement_id, {blank("job_number")} AS no_job_number, {blank("end_date")} AS no_end_date
FROM engagements
"""

PREFERRED_NAME = f"""
SELECT person_id, if({blank("preferred_first")}, first_name, preferred_first) AS first_name,
    if({blank("preferred_last")}, last_name, preferred_last) AS last_name
FROM persons
"""

FULL_NAME = (
    "SELECT person_id, concat(first_name, ' ', last_name) AS full_name FROM persons"
)

MANAGER_FLAG = """
SELECT person_id, (count(level_title) > 0)::INT AS is_manager
FROM persons LEFT JOIN manager_roles USING (person_id) GROUP BY ALL
"""

LEVEL_RANK = f"""
SELECT level_title, count(*) AS roles, level_rank
FROM ({organisation_sql.MANAGERS_WITH_LEVEL}) GROUP BY ALL
"""

PARSE_END_DATE = f"""
SELECT end_date, count(*) AS jobs, {end_day("end_date")} AS end_day
FROM engagements GROUP BY end_date
"""

DAYS_UNTIL = f"""
SELECT ({end_day("end_date")} - ({RUN_TIME})::DATE)::INT AS days_left, count(*) AS jobs
FROM engagements GROUP BY ALL
"""

SANITIZE_NAME = f"SELECT unit_id, name, {accounts_sql.sanitize_name('name')} AS container_name FROM units"

PATH_TO_DN = f"SELECT unit_id, {accounts_sql.target_dn('path')} AS dn FROM units"

PARENT_DN = (
    f"SELECT dn, {accounts_sql.parent_dn('dn')} AS parent_dn FROM directory_objects"
)

ENTITY_LINKS = f"""
SELECT role_id, {audit_sql.person_link("person_name")} AS person_link,
    {audit_sql.unit_link("unit_name", "parent_name")} AS unit_link
FROM ({audit_sql.with_names("FROM manager_roles")})
"""

VALUE_LIST_FILTER = f"FROM engagements WHERE {IS_PAID}"

PATH_PREFIX_FILTER = f"""
SELECT unit_id, name AS unit_name, path AS unit_path FROM units WHERE {IS_ADMIN}
"""

DISTINCT_ROWS = f"SELECT DISTINCT * FROM ({organisation_sql.UNIT_COMMITTEE})"

EXCLUDE_LEVELS = f"SELECT DISTINCT * EXCLUDE (committee_id) FROM ({DISTINCT_ROWS})"

DIRECTORY_SCOPE = f"""
SELECT account_id, dn, unnest(if(steps = 1, ['subtree', 'one_level'], ['subtree'])) AS scope
FROM (
    SELECT *, list_position({accounts_sql.ancestors("dn")}, lower({accounts_sql.ROOT})) AS steps
    FROM accounts
)
WHERE steps IS NOT NULL
"""

FIRST_MATCHING_RULE = f"""
SELECT engagement_id,
    CASE WHEN {blank("job_number")} THEN 1
        WHEN {normalize_text("type_title")} != 'medarbejder (månedsløn)' THEN 2
        WHEN {end_day("end_date")} < {RUN_TIME} + INTERVAL 21 DAY THEN 3 END AS rule_id
FROM engagements WHERE is_primary AND rule_id IS NOT NULL
"""

PERSON_ENGAGEMENT_UNIT_JOIN = """
SELECT engagement_id, person_id, first_name, last_name, unit_id, name AS unit_name
FROM engagements JOIN persons USING (person_id) JOIN units USING (unit_id)
"""

OPTIONAL_LOOKUP_JOIN = """
SELECT job_class_id AS class_id, engagement_id, code, title
FROM engagements LEFT JOIN classes c ON c.class_id = job_class_id
"""

ROLE_HOLDER_JOIN = f"""
SELECT person_id, role_id, first_name, last_name
FROM manager_roles LEFT JOIN ({PREFERRED_NAME}) USING (person_id)
"""

RESPONSIBILITY_JOIN = STAFF_REGISTRATIONS

PRIMARY_ENGAGEMENT_JOIN = """
SELECT role_id, person_id, engagement_id, job_number, end_date
FROM manager_roles LEFT JOIN (FROM engagements WHERE is_primary) USING (person_id)
"""

CONTACT_LOOKUP = f"""
SELECT person_id, phone, mobile
FROM persons
LEFT JOIN (
    SELECT person_id, value AS phone FROM addresses
    WHERE {IS_PHONE} AND visibility_id = '{DEMO.internal_visibility_id}'
) USING (person_id)
LEFT JOIN (SELECT person_id, value AS mobile FROM addresses WHERE {IS_MOBILE}) USING (person_id)
"""

PARENT_UNIT_JOIN = """
SELECT u.unit_id, u.name, u.parent_id, up.name AS parent_name
FROM units u LEFT JOIN units up ON up.unit_id = u.parent_id
"""

PARENT_ROLE_JOIN = """
SELECT r.role_id, parent_id, count(above.role_id) AS parent_roles
FROM manager_roles r
LEFT JOIN units USING (unit_id)
LEFT JOIN manager_roles above ON above.person_id = r.person_id AND above.unit_id = parent_id
GROUP BY ALL
"""

SYMMETRIC_LINK_JOIN = """
SELECT unit_id, if(f.unit_a IS NULL, r.unit_a, f.unit_b) AS linked_id
FROM units LEFT JOIN unit_links f ON f.unit_a = unit_id LEFT JOIN unit_links r ON r.unit_b = unit_id
"""

MISSING_ROLE_ANTI_JOIN = """
SELECT person_id, engagement_id, job_title
FROM engagements ANTI JOIN manager_roles USING (person_id)
"""

DUPLICATE_KEY_COUNTS = f"""
SELECT unit_id, count(*) AS registrations
FROM ({STAFF_REGISTRATIONS}) GROUP BY ALL HAVING registrations > 1
"""

DUPLICATE_KEY_SEMI_JOIN = f"""
SELECT unit_id, role_id, person_id
FROM manager_roles SEMI JOIN ({DUPLICATE_KEY_COUNTS}) USING (unit_id)
"""

INHERIT_DOWN_TREE = """
WITH RECURSIVE reached AS (
    SELECT unit_id, level_title FROM units WHERE parent_id IS NULL
    UNION ALL
    SELECT u.unit_id, coalesce(u.level_title, r.level_title)
    FROM reached r JOIN units u ON u.parent_id = r.unit_id
)
FROM reached
"""

FIRST_ROW_PER_KEY = """
SELECT DISTINCT ON (person_id) person_id, * EXCLUDE (person_id)
FROM engagements WHERE person_id IS NOT NULL ORDER BY is_primary DESC NULLS LAST, engagement_id
"""

COLLECT_DISTINCT_CHILDREN = """
SELECT role_id, coalesce(
    list_sort(list(DISTINCT {class_id: class_id}) FILTER (class_id != '')), []
) AS responsibilities
FROM manager_responsibilities GROUP BY role_id
"""

TOP_N = """
SELECT (row_number() OVER (ORDER BY jobs DESC, unit_id))::INT AS position, *
FROM (SELECT unit_id, count(*) AS jobs FROM engagements WHERE unit_id IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

UNION_FINDINGS = f"""
SELECT rule_id, count(*) AS findings FROM ({audit_sql.MANAGER_AUDIT}) GROUP BY ALL
"""

_TODAYS_REPORT = f"""
SELECT ({RUN_TIME})::DATE AS run_date, reason, {audit_sql.person_link("person_name")} AS person_link
FROM ({audit_sql.with_names(audit_sql.MANAGER_AUDIT)})
"""

SORT_FINDINGS = with_table_override(
    "audit_reports", _TODAYS_REPORT, audit_sql.SORT_FINDINGS_DANISH
)

ALERT_IF_NEW = f"""
SELECT run_date, count(*) AS findings, count(*) FILTER (is_new) AS new_findings
FROM ({STREAM_AUDIT_ALERTS}) GROUP BY ALL
"""

AUDIT_NO_ACTIVE_ENGAGEMENT = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 1"
AUDIT_WRONG_ENGAGEMENT_TYPE = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 2"
AUDIT_ENGAGEMENT_ENDING = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 3"
AUDIT_RETIRED_UNIT = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 4"
AUDIT_MANAGES_PARENT = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 5"
AUDIT_MANAGER_TYPE = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 6"
AUDIT_MISSING_LEVEL = f"FROM ({audit_sql.MANAGER_AUDIT}) WHERE rule_id = 7"

APPLY_PLACEMENT = f"""
SELECT dn, object_class FROM directory_objects
UNION ALL SELECT dn, 'organizationalUnit' FROM ({accounts_sql.MISSING_CONTAINERS})
UNION ALL SELECT dn, 'account' FROM ({accounts_sql.moved_accounts(accounts_sql.PLACEMENT_PLAN)})
"""

REGISTER_VIEWS = f"""
SELECT committee_id, level_rank, count(*) AS roles
FROM ({organisation_sql.MANAGERS_WITH_LEVEL})
JOIN manager_roles USING (role_id)
JOIN ({organisation_sql.UNIT_COMMITTEE_INHERITED}) USING (unit_id)
GROUP BY ALL
"""

CSV_EXPORT = "SELECT nullif(COLUMNS(*), '') FROM addresses"

JSON_EXPORT_NESTED = COLLECT_DISTINCT_CHILDREN

XML_EXPORT = f"SELECT {xml_text('COLUMNS(*)')} FROM units"

ENCODED_DOCUMENT_EXPORT = """
SELECT nullif(COLUMNS(*), ''), row_number() OVER (
    ORDER BY p.last_name NULLS FIRST, p.first_name NULLS FIRST, p.person_id
) AS position
FROM persons p
"""

MULTI_FORMAT_EXPORT = (
    "SELECT unnest(['csv', 'json', 'xml']) AS format, role_id FROM manager_roles"
)
