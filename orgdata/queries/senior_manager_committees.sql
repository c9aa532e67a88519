﻿/* Senior managers (direktører og chefer) and the staff committees of their units.
   An example of a user's query file, saved with a byte order mark as Windows editors do. */
WITH senior AS (
    SELECT m.role_id, m.person_id, m.level_rank AS `Rang på niveau`, r.unit_id
    FROM managers_with_level m
    JOIN manager_roles r USING (role_id)
    WHERE lower(rtrim(m.level_title)) IN ('direktør', 'chef')  -- titles are typed by hand
),
linked AS (
    SELECT unit_id, name AS `Enhed@navn`, committee_id AS `Udvalg.id`
    FROM distinct_unit_committees
)
SELECT
    role_id,
    person_id,
    `Rang på niveau` AS level_rank,
    `Enhed@navn` AS unit_name,
    `Udvalg.id` AS committee_id
FROM senior
JOIN linked USING (unit_id)
