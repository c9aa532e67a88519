"""DuckDB SQL equivalents of the queries in ``orgdata.queries.audit``."""

from orgdata.queries.changes_sql import ENGAGEMENT_MERGE
from orgdata.queries.directory_sql import PRIMARY_EMAIL
from orgdata.queries.organisation_sql import NEAREST_MANAGER, UNIT_ANCESTORS
from orgdata.queries.sql_terms import (
    RUN_TIME,
    STAFF_REGISTRATIONS,
    blank,
    end_day,
    normalize_text,
    to_utc,
    with_table_override,
)
from orgdata.settings import DEMO

_RULE_EVALUATIONS = f"""
SELECT r.role_id, r.person_id, r.unit_id, engagement_id,
    ({end_day("end_date")} - ({RUN_TIME})::DATE)::INT AS days_left,
    [
        {blank("job_number")},
        {normalize_text("type_title")} != 'medarbejder (månedsløn)',
        {end_day("end_date")} < {RUN_TIME} + INTERVAL 21 DAY,
        starts_with(lower(path), 'udgåed'),
        above.unit_id != '{DEMO.root_unit_id}',
        r.type_id IS DISTINCT FROM '{DEMO.manager_type_id}',
        {blank("r.level_id")}
    ] AS breaks
FROM ({STAFF_REGISTRATIONS}) r
LEFT JOIN (FROM engagements WHERE is_primary) e ON e.person_id = r.person_id
LEFT JOIN units u ON u.unit_id = r.unit_id
LEFT JOIN manager_roles above ON above.person_id = r.person_id AND above.unit_id = parent_id
"""

AUDIT_ROLE_RULES = f"""
SELECT role_id, person_id, unit_id, engagement_id, list_position(breaks, true) AS rule_id,
    if(list_position(breaks, true) = 3, days_left, NULL) AS days_left
FROM ({_RULE_EVALUATIONS}) WHERE list_contains(breaks, true)
"""

AUDIT_TITLE_WITHOUT_ROLE = f"""
SELECT engagement_id, person_id, job_number, end_date, code AS class_code, title AS class_title
FROM engagements
ANTI JOIN manager_roles USING (person_id)
LEFT JOIN classes ON class_id = job_class_id
WHERE {normalize_text("job_title")} IN ('direktør', 'chef', 'leder')
"""

AUDIT_MULTIPLE_MANAGERS = f"""
SELECT role_id, r.person_id, r.unit_id, engagement_id, job_number, end_date, registrations
FROM (
    SELECT *, count(unit_id) OVER (PARTITION BY unit_id) AS registrations
    FROM ({STAFF_REGISTRATIONS})
) r
LEFT JOIN (FROM engagements WHERE is_primary) e ON e.person_id = r.person_id
WHERE registrations > 1
"""

MANAGER_AUDIT = f"""
SELECT rule_id, role_id, f.person_id, f.unit_id, engagement_id, e.job_number, e.end_date,
    [
        'Personen har ikke et aktivt Engagement',
        'Det primære Engagement er ikke af typen Medarbejder (månedsløn)',
        'Ansættelse ændres om ' || days_left
            || ' dage. Skal vi registrere en anden leder på enheden?',
        'Udgået enhed. Lederregistrering bør fjernes!',
        'Personen også leder af forældreenheden. Lederrolle bør fjernes fra denne enhed.',
        'Ledertype er tom eller har forkert værdi',
        'Lederniveau er ikke udfyldt',
        'Stillingskode: ' || class_code || ' ' || class_title || ' - men ingen lederrolle',
        'Flere ledere på samme enhed'
    ][rule_id] AS reason
FROM (
    FROM ({AUDIT_ROLE_RULES})
    UNION ALL BY NAME SELECT 8 AS rule_id, * FROM ({AUDIT_TITLE_WITHOUT_ROLE})
    UNION ALL BY NAME SELECT 9 AS rule_id, * FROM ({AUDIT_MULTIPLE_MANAGERS})
) f
LEFT JOIN engagements e USING (engagement_id)
"""

AUDIT_ALL_BROKEN_RULES = f"""
SELECT role_id, person_id, unit_id, list(DISTINCT rule_id ORDER BY rule_id)::INT[] AS rule_ids
FROM (
    SELECT role_id, person_id, unit_id, generate_subscripts(breaks, 1) AS rule_id,
        unnest(breaks) AS broken
    FROM ({_RULE_EVALUATIONS})
    UNION ALL
    SELECT role_id, person_id, unit_id, 9, true FROM ({AUDIT_MULTIPLE_MANAGERS})
)
WHERE broken GROUP BY ALL
"""

AUDIT_FINDINGS_ROLLUP = f"""
SELECT ancestor_id AS unit_id, rule_id, count(*) FILTER (distance = 0) AS own_findings,
    count(*) AS subtree_findings, count(DISTINCT f.person_id) AS subtree_persons
FROM ({MANAGER_AUDIT}) f
LEFT JOIN engagements e USING (engagement_id)
JOIN ({UNIT_ANCESTORS}) a ON a.unit_id = if(rule_id = 8, e.unit_id, f.unit_id)
GROUP BY ancestor_id, rule_id
"""

_REMAINING_ROLES = "FROM manager_roles ANTI JOIN leavers ON leaver_id = person_id"

DEPARTING_MANAGER_COVER = f"""
WITH leavers AS (
    SELECT person_id AS leaver_id, min(days_left) AS days_left
    FROM ({AUDIT_ROLE_RULES}) WHERE rule_id = 3 GROUP BY ALL
)
SELECT engagement_id, n.person_id, n.unit_id, leaver_id, days_left,
    c.manager_id AS cover_id, c.distance AS cover_distance
FROM ({NEAREST_MANAGER}) n
JOIN leavers ON leaver_id = n.manager_id
JOIN ({with_table_override("manager_roles", _REMAINING_ROLES, NEAREST_MANAGER)}) c USING (engagement_id)
"""


def link_key(link: str) -> str:
    return f"lower(coalesce({link}, ''))"


def person_link(name: str) -> str:
    return f"""'<!--' || {name} || '--><a href=https://{DEMO.host}/medarbejder/' || person_id
        || '>' || {name} || '</a>'"""


def unit_link(name: str, parent_name: str) -> str:
    return rf"""'<a href=https://{DEMO.host}/organisation/' || unit_id || '#ledere>\..\'
        || {parent_name} || '\' || {name} || '</a>'"""


def with_names(source_sql: str) -> str:
    return f"""
    SELECT f.*, u.name AS unit_name, up.name AS parent_name,
        if(p.person_id IS NULL, NULL, concat(first_name, ' ', last_name)) AS person_name
    FROM ({source_sql}) f
    LEFT JOIN persons p ON p.person_id = f.person_id
    LEFT JOIN units u ON u.unit_id = f.unit_id
    LEFT JOIN units up ON up.unit_id = u.parent_id
    """


def _escape_html(text: str) -> str:
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


_FLAGGED_REPORT = f"""
SELECT *, {link_key("person_link")} NOT IN (
    SELECT {link_key("a.person_link")} FROM audit_reports a
    WHERE run_date = (SELECT max(run_date) FROM audit_reports WHERE run_date < ({RUN_TIME})::DATE)
) AS is_new
FROM (
    SELECT *, {person_link("person_name")} AS person_link,
        {unit_link("unit_name", "parent_name")} AS unit_link
    FROM ({with_names(MANAGER_AUDIT)})
)
"""

REPORT_READBACK_COLUMNS = """nullif(person_link, '') AS person_link, nullif(unit_link, '') AS unit_link,
    nullif(job_number, '') AS job_number, nullif(end_date, '') AS end_date,
    nullif(reason, '') AS reason"""

MANAGER_AUDIT_CSV_JOB = f"""
SELECT row_number() OVER (
    ORDER BY lower(r.reason) NULLS FIRST, lower(r.person_link) NULLS FIRST,
        r.unit_link NULLS FIRST, r.job_number NULLS FIRST, r.end_date NULLS FIRST
) AS position, {REPORT_READBACK_COLUMNS}
FROM ({_FLAGGED_REPORT}) r
"""

MANAGER_AUDIT_DAILY_JOB = f"""
SELECT rule_id, {REPORT_READBACK_COLUMNS}, is_new, bool_or(is_new) OVER () AS alerted
FROM ({_FLAGGED_REPORT})
"""

_FINDINGS_AS_JOBS = (
    "SELECT serial AS engagement_id, person_id, home AS unit_id FROM findings"
)

AUDIT_NOTICE_JOB = f"""
WITH findings AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, person_id, job_number, end_date,
        if(rule_id = 8, job_unit_id, unit_id) AS home,
        {person_link("person_name")} AS person_link,
        {unit_link("unit_name", "parent_name")} AS unit_link,
        CASE rule_id
            WHEN 3 THEN regexp_replace(
                reason, '.* om (-?[0-9]+) dage.*', 'Ends in \\1 days; successor needed'
            )
            WHEN 9 THEN 'Several managers'
            ELSE reason
        END AS wording
    FROM ({with_names(MANAGER_AUDIT)})
    LEFT JOIN (SELECT engagement_id, unit_id AS job_unit_id FROM engagements) USING (engagement_id)
),
records AS (
    SELECT manager_id AS recipient_id, wording, person_link, array_to_string([
        '"' || replace(coalesce(field, ''), '"', '""') || '"'
        FOR field IN [person_link, unit_link, job_number, end_date, wording]
    ], ';') AS record
    FROM findings
    JOIN ({with_table_override("engagements", _FINDINGS_AS_JOBS, NEAREST_MANAGER)}) ON engagement_id = serial
)
SELECT recipient_id, email, position, record
FROM (
    SELECT recipient_id, record, row_number() OVER (
        PARTITION BY recipient_id
        ORDER BY lower(wording) NULLS FIRST, lower(person_link) NULLS FIRST, record
    ) AS position
    FROM records
    UNION ALL
    SELECT DISTINCT recipient_id, '"Navn";"Leder for enheden";"Tj.nr";"Slutdato";"Problem/årsag"', 0
    FROM records
)
LEFT JOIN ({PRIMARY_EMAIL}) ON person_id = recipient_id
"""

HTML_REPORT = f"""
SELECT rule_id, is_new, concat(
    '<tr><td>', if(is_new, '<span style=''background-color: #FFFF00''>', ''),
    {person_link(_escape_html("person_name"))}, if(is_new, '</span>', ''),
    '</td><td>', {unit_link(_escape_html("unit_name"), _escape_html("parent_name"))},
    '</td><td>', {_escape_html("job_number")}, '</td><td>', {_escape_html("end_date")},
    '</td><td>', {_escape_html("reason")}, '</td></tr>'
) AS row_html
FROM ({_FLAGGED_REPORT})
"""


def _audit_in_week(week: int) -> str:
    run_time = f"({RUN_TIME} + INTERVAL {week} WEEK)"
    received_changes = (
        f"FROM engagement_changes WHERE {to_utc('received_at')} < {run_time}"
    )
    engagements = with_table_override(
        "engagement_changes", received_changes, ENGAGEMENT_MERGE
    )
    findings = with_table_override(
        "engagements", engagements, MANAGER_AUDIT.replace(RUN_TIME, run_time)
    )
    return f"SELECT {run_time}::DATE AS run_date, * FROM ({findings})"


AUDIT_REPLAY = f"""
WITH runs AS MATERIALIZED ({" UNION ALL ".join(map(_audit_in_week, range(6)))})
SELECT run_date, rule_id, role_id, person_id, engagement_id, NOT EXISTS (
    FROM runs p WHERE p.run_date = r.run_date - 7 AND p.person_id IS NOT DISTINCT FROM r.person_id
) AS is_new
FROM runs r
"""

SNAPSHOT_ROLLOVER = f"""
WITH listed AS (SELECT run_date AS day, {link_key("person_link")} AS person FROM audit_reports),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS run_date FROM listed
),
baselines AS (SELECT DISTINCT day + 1 AS day, person FROM listed),
fresh AS (FROM listed ANTI JOIN baselines USING (day, person)),
resolved AS (FROM baselines ANTI JOIN listed USING (day, person))
SELECT *, new_findings > 0 AS alerted FROM (
    SELECT run_date, (SELECT count(*) FROM listed WHERE day = run_date) AS findings,
        (SELECT count(*) FROM fresh WHERE day = run_date) AS new_findings,
        (SELECT count(*) FROM resolved WHERE day = run_date) AS resolved_persons
    FROM days
)
"""

_NUMBERED_REPORTS = f"""
SELECT *, dense_rank() OVER (ORDER BY run_date) AS run,
    {link_key("person_link")} AS person_key, {link_key("unit_link")} AS unit_key
FROM audit_reports
"""

FLAG_NEW_FINDINGS = f"""
WITH reports AS ({_NUMBERED_REPORTS})
SELECT * EXCLUDE (run, person_key, unit_key),
    NOT EXISTS (FROM reports p WHERE p.run = r.run - 1 AND p.person_key = r.person_key) AS is_new,
    NOT EXISTS (
        FROM reports p
        WHERE p.run = r.run - 1 AND p.person_key = r.person_key AND p.unit_key = r.unit_key
    ) AS is_new_for_unit
FROM reports r
"""

FINDING_EPISODES = f"""
WITH listed AS (SELECT DISTINCT person_key, run, run_date FROM ({_NUMBERED_REPORTS})),
marked AS (
    SELECT *, run - 1 IS DISTINCT FROM lag(run) OVER (PARTITION BY person_key ORDER BY run) AS opens
    FROM listed WHERE person_key != ''
),
episodes AS (
    SELECT person_key, episode, min(run_date) AS first_date, max(run_date) AS last_date,
        count(*) AS runs
    FROM (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY person_key ORDER BY run))::INT AS episode
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, (coalesce(resolved_on, last_date) - first_date)::INT AS days_open FROM (
    SELECT *, (SELECT min(run_date) FROM listed WHERE run_date > last_date) AS resolved_on
    FROM episodes
)
"""


def _danish_sort_key(text: str) -> str:
    """Build SQL for the first two ICU sort key levels (letters, accents); byte 01 ends a level."""
    return f"regexp_extract(icu_sort_key({text}, 'da'), '^(?:(?:..)*?01){{2}}')"


SORT_FINDINGS_DANISH = f"""
SELECT run_date, reason, person_link, rank() OVER (
    PARTITION BY run_date
    ORDER BY {_danish_sort_key("reason")} NULLS FIRST, {_danish_sort_key("person_link")} NULLS FIRST
) AS sort_rank
FROM audit_reports
"""
