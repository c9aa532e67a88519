-- An example of a user's own view: the jobs that a staff committee covers, with their types.
SELECT
    engagement_id, person_id, unit_id, committee_id, committee_name, status, type_title, is_primary
FROM engagements_with_committees
WHERE status = 'covered'
