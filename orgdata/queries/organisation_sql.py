"""DuckDB SQL equivalents of the queries in ``orgdata.queries.organisation``."""

from orgdata.queries.sql_terms import (
    IS_ADMIN,
    IS_PAID,
    STAFF_REGISTRATIONS,
    normalize_text,
)

UNIT_ANCESTORS = """
WITH RECURSIVE walk AS (
    SELECT unit_id, unit_id AS ancestor_id, parent_id, [unit_id] AS seen FROM units
    UNION ALL
    SELECT w.unit_id, u.unit_id, u.parent_id, list_append(seen, u.unit_id)
    FROM walk w JOIN units u ON u.unit_id = w.parent_id
    WHERE NOT list_contains(seen, u.unit_id)
)
SELECT unit_id, ancestor_id, (len(seen) - 1)::INT AS distance, parent_id IS NULL AS is_root
FROM walk
"""

MANAGERS_WITH_LEVEL = f"""
SELECT role_id, p.person_id, first_name, last_name, level_title,
    CASE {normalize_text("level_title")} WHEN 'direktør' THEN '1' WHEN 'chef' THEN '2' WHEN 'leder' THEN '3'
    END AS level_rank
FROM manager_roles r LEFT JOIN persons p ON p.person_id = r.person_id
"""

HIGHEST_RANKED_ROLE = f"""
SELECT person_id, role_id, level_title, level_rank,
    count(*) OVER (PARTITION BY person_id) AS role_count
FROM ({MANAGERS_WITH_LEVEL})
WHERE person_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY person_id ORDER BY level_rank NULLS LAST, level_title IS NULL, role_id
)
"""

UNIT_COMMITTEE = f"""
SELECT unit_id, parent_id, name, path,
    CASE WHEN f.unit_a IS NOT NULL THEN f.unit_b ELSE r.unit_a END AS committee_id
FROM units
LEFT JOIN unit_links f ON f.unit_a = unit_id
LEFT JOIN unit_links r ON r.unit_b = unit_id
WHERE {IS_ADMIN} AND {normalize_text("level_title")} NOT IN ('afdelings-niveau', 'ny1-niveau')
"""

UNIT_COMMITTEE_INHERITED = f"""
WITH RECURSIVE direct AS ({UNIT_COMMITTEE}),
reached AS (
    SELECT unit_id, name, parent_id, committee_id FROM direct WHERE parent_id IS NULL
    UNION
    SELECT d.unit_id, d.name, d.parent_id, coalesce(d.committee_id, r.committee_id)
    FROM reached r JOIN direct d ON d.parent_id = r.unit_id
)
FROM reached
"""

ENGAGEMENT_COMMITTEES = f"""
SELECT engagement_id, person_id, e.unit_id, committee_id, c.name AS committee_name,
    CASE WHEN v.unit_id IS NULL THEN 'outside_view'
        WHEN committee_id IS NULL THEN 'no_committee' ELSE 'covered' END AS status
FROM engagements e
LEFT JOIN ({UNIT_COMMITTEE_INHERITED}) v ON v.unit_id = e.unit_id
LEFT JOIN units c ON c.unit_id = committee_id
"""

COMMITTEE_LINK_CHECK = """
WITH pairs AS (
    SELECT if(unit_a IS NULL OR unit_a <= unit_b, unit_a, unit_b) AS low_id,
        if(unit_a IS NULL OR unit_a <= unit_b, unit_b, unit_a) AS high_id, count(*) AS link_rows
    FROM unit_links GROUP BY ALL
)
SELECT pairs.*,
    CASE WHEN l.unit_id IS NULL OR h.unit_id IS NULL THEN 'unknown_end'
        WHEN low_id = high_id THEN 'self_link'
        WHEN l.path ILIKE 'demo kommune%' AND h.path ILIKE 'med-organisation%' THEN 'ok'
        WHEN h.path ILIKE 'demo kommune%' AND l.path ILIKE 'med-organisation%' THEN 'ok'
        ELSE 'wrong_trees' END AS verdict
FROM pairs LEFT JOIN units l ON l.unit_id = low_id LEFT JOIN units h ON h.unit_id = high_id
"""

LINKED_UNIT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT unit_a AS a, unit_b AS b FROM unit_links
    WHERE a != b AND a IN (SELECT unit_id FROM units) AND b IN (SELECT unit_id FROM units)
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT a AS unit_id, a AS other FROM edges
    UNION
    SELECT b, other FROM reach JOIN edges ON a = unit_id WHERE other < b
)
SELECT unit_id, group_id, count(*) OVER same AS group_size,
    count(*) FILTER (path ILIKE 'med-organisation%') OVER same AS committees
FROM (SELECT unit_id, min(other) AS group_id FROM reach GROUP BY ALL) JOIN units USING (unit_id)
WINDOW same AS (PARTITION BY group_id)
"""

NEAREST_MANAGER = f"""
WITH above AS (
    SELECT a.unit_id, r.person_id AS manager_id, ancestor_id AS manager_unit_id, distance
    FROM ({UNIT_ANCESTORS}) a JOIN ({STAFF_REGISTRATIONS}) r ON r.unit_id = ancestor_id
    WHERE r.person_id IS NOT NULL
)
SELECT engagement_id, person_id, e.unit_id, manager_id, manager_unit_id, distance
FROM engagements e
LEFT JOIN above ON above.unit_id = e.unit_id AND manager_id IS DISTINCT FROM person_id
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY distance, manager_id) = 1
"""

SPAN_OF_CONTROL = f"""
SELECT *, rank() OVER (PARTITION BY level_rank ORDER BY person_count DESC) AS span_rank
FROM (
    SELECT manager_id, level_rank, count(*) AS jobs, count(DISTINCT n.person_id) AS person_count,
        count(DISTINCT unit_id) AS unit_count, count(*) FILTER (distance > 0) AS inherited_jobs
    FROM ({NEAREST_MANAGER}) n LEFT JOIN ({HIGHEST_RANKED_ROLE}) h ON h.person_id = manager_id
    WHERE manager_id IS NOT NULL
    GROUP BY ALL
)
"""

UNITS_WITHOUT_MANAGER = f"""
WITH staff AS (SELECT DISTINCT * FROM ({STAFF_REGISTRATIONS})),
acting AS (
    SELECT a.unit_id, ancestor_id AS acting_unit_id, person_id AS acting_manager_id, distance
    FROM ({UNIT_ANCESTORS}) a JOIN staff ON staff.unit_id = ancestor_id AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.unit_id ORDER BY distance, person_id) = 1
)
SELECT unit_id, jobs, (SELECT count(*) FROM staff s WHERE s.unit_id = u.unit_id) AS vacant_roles,
    acting_unit_id, acting_manager_id, distance
FROM units u
JOIN (SELECT unit_id, count(*) AS jobs FROM engagements GROUP BY ALL) USING (unit_id)
ANTI JOIN (FROM staff WHERE person_id IS NOT NULL) USING (unit_id)
LEFT JOIN acting USING (unit_id)
WHERE {IS_ADMIN}
"""

REPORTING_CHAINS = f"""
WITH RECURSIVE bosses AS (
    SELECT person_id, manager_id AS boss FROM ({NEAREST_MANAGER})
    WHERE boss IS NOT NULL AND engagement_id IN (
        SELECT min(engagement_id) FROM engagements WHERE is_primary GROUP BY person_id
    )
),
walk AS (
    SELECT person_id, [person_id] AS seen FROM persons
    UNION ALL
    SELECT w.person_id, list_append(seen, boss)
    FROM walk w JOIN bosses b ON b.person_id = seen[-1] WHERE NOT list_contains(seen, boss)
)
SELECT w.person_id, seen[2:] AS chain, len(chain)::INT AS levels, chain[-1] AS top_id,
    boss IS NOT NULL AS is_circular
FROM walk w LEFT JOIN bosses b ON b.person_id = seen[-1]
WHERE boss IS NULL OR list_contains(seen, boss)
"""

STALE_UNIT_PATHS = rf"""
SELECT u.unit_id, u.path AS stored_path,
    string_agg(coalesce(up.name, ''), '\' ORDER BY distance DESC) AS rebuilt_path,
    max(distance) AS depth
FROM units u JOIN ({UNIT_ANCESTORS}) USING (unit_id) JOIN units up ON up.unit_id = ancestor_id
GROUP BY u.unit_id, u.path
HAVING bool_or(is_root) AND {normalize_text("stored_path")} IS DISTINCT FROM {normalize_text("rebuilt_path")}
"""

UNIT_TREE_DEFECTS = f"""
WITH walks AS (
    SELECT a.*, parent_id FROM ({UNIT_ANCESTORS}) a JOIN units u ON u.unit_id = ancestor_id
),
cyclic AS (SELECT unit_id FROM walks WHERE parent_id = unit_id),
ends AS (
    SELECT unit_id, arg_max(ancestor_id, distance) AS top_id,
        min(ancestor_id) FILTER (ancestor_id IN (FROM cyclic)) AS cycle_id
    FROM walks GROUP BY unit_id HAVING NOT bool_or(is_root)
)
SELECT unit_id,
    CASE WHEN unit_id IN (FROM cyclic) THEN 'cycle' WHEN cycle_id IS NOT NULL THEN 'below_cycle'
        WHEN top_id = unit_id THEN 'orphan' ELSE 'below_orphan' END AS defect,
    coalesce(cycle_id, top_id) AS cause_id,
    (SELECT count(*) FROM engagements e WHERE e.unit_id = ends.unit_id) AS jobs
FROM ends
"""

UNIT_HEADCOUNT_ROLLUP = f"""
SELECT ancestor_id AS unit_id, count(DISTINCT a.unit_id) AS subtree_units,
    count(engagement_id) FILTER (distance = 0) AS own_jobs, count(engagement_id) AS subtree_jobs,
    count(DISTINCT person_id) AS subtree_persons
FROM ({UNIT_ANCESTORS}) a LEFT JOIN engagements e ON e.unit_id = a.unit_id AND {IS_PAID}
GROUP BY ancestor_id
"""
