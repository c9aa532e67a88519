-- The people whom each committee covers through jobs of one type. Needs the view covered_jobs.
-- The jobs are dealt by person once, which serves the counts and both joins.
WITH chosen AS (
    SELECT /*+ REPARTITION(person_id) */ *
    FROM covered_jobs
    WHERE lower(rtrim(type_title)) = lower(rtrim(:job_type))
),
members AS (
    SELECT
        committee_id,
        committee_name,
        person_id,
        count(*) AS jobs,
        count(DISTINCT unit_id) AS unit_count,
        count_if(is_primary) > 0 AS has_primary
    FROM chosen
    GROUP BY committee_id, committee_name, person_id
)
SELECT
    committee_id,
    committee_name,
    person_id,
    first_name,
    last_name,
    email,
    jobs,
    unit_count AS units,
    has_primary
FROM members
JOIN names_in_use USING (person_id)
LEFT JOIN primary_email USING (person_id)
