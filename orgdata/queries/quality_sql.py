"""DuckDB SQL equivalents of the queries in ``orgdata.queries.quality``."""

from orgdata.plans.quality import FOREIGN_KEYS
from orgdata.queries.sql_terms import IS_EMAIL, IS_MOBILE, RUN_TIME, blank, end_day
from orgdata.sources.schemas import MASTER_SCHEMAS


def profile_sql(table_name: str, relation: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table_name}' AS table_name, '{column}' AS column_name, {position} AS position,
            count(*) AS row_count, count(*) - count({column}) AS null_count,
            count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS blank_count
        FROM {relation}
        """ for position, column in enumerate(columns, start=1))


RESULT_PROFILE = " UNION ALL ".join(
    profile_sql(table, table, schema.names) for table, schema in MASTER_SCHEMAS.items()
)

REFERENCE_INTEGRITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
        count(*) AS row_count
    FROM {table}
    WHERE NOT {blank(column)}
        AND {column} NOT IN (SELECT {MASTER_SCHEMAS[ref_table].names[0]} FROM {ref_table})
    GROUP BY {column}
    """
    for table, foreign_keys in FOREIGN_KEYS.items()
    for column, ref_table in foreign_keys.items()
)

ENGAGEMENT_END_DATES = f"""
SELECT engagement_id, end_date,
    CASE WHEN {blank("end_date")} THEN 'missing' WHEN end_day IS NULL THEN 'malformed' ELSE 'valid'
    END AS status,
    end_day, (end_day - ({RUN_TIME})::DATE)::INT AS days_left
FROM (SELECT *, {end_day("end_date")} AS end_day FROM engagements)
"""

PRIMARY_JOB_CONFLICTS = """
SELECT person_id, if(bool_or(is_primary), 'several_primary', 'no_primary') AS problem,
    count(*) AS jobs,
    coalesce(list(engagement_id ORDER BY engagement_id) FILTER (is_primary), []) AS primary_ids,
    EXISTS (FROM manager_roles r WHERE r.person_id = e.person_id) AS holds_role
FROM engagements e WHERE person_id IS NOT NULL
GROUP BY person_id HAVING count(*) FILTER (is_primary) != 1
"""

# DuckDB measures edit distance in bytes, so each pair of names is first re-encoded with one ASCII
# byte per code point. This works for names that use fewer than 127 distinct characters.
DUPLICATE_PERSON_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT person_id, 'email' AS kind, lower(trim(value, ' ')) AS contact
    FROM addresses WHERE {IS_EMAIL}
    UNION
    SELECT person_id, 'mobile', regexp_replace(value, '[^0-9]', '', 'g')
    FROM addresses WHERE {IS_MOBILE}
),
named AS (
    SELECT contacts.*, lower(trim(concat(first_name, ' ', last_name), ' ')) AS name
    FROM contacts JOIN persons USING (person_id) WHERE contact != '' AND name != ''
),
pairs AS (
    SELECT x.person_id AS a, y.person_id AS b, string_split(x.name, '') AS a_letters,
        string_split(y.name, '') AS b_letters, list_distinct(a_letters || b_letters) AS alphabet
    FROM named x JOIN named y USING (kind, contact)
    WHERE a != b AND abs(length(x.name) - length(y.name)) <= 2
),
matches AS (
    SELECT a, b FROM pairs WHERE 2 >= levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN a_letters], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN b_letters], '')
    )
),
reach AS (
    SELECT a AS person_id, a AS other FROM matches
    UNION
    SELECT b, other FROM reach JOIN matches ON a = person_id WHERE other < b
)
SELECT person_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY person_id
"""
