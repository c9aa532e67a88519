-- The employee directory under its export headers.
-- In nested JSON, the columns named engagements@... become one list per uuid.
SELECT
    person_id AS uuid,
    first_name,
    last_name,
    is_manager,
    engagement_id AS `engagements@engagement_id`,
    is_primary AS `engagements@is_primary`,
    unit_id AS `engagements@unit_id`,
    unit_name AS `engagements@unit_name`,
    unit_path AS `engagements@unit_path`,
    manager_id AS `engagements@manager_id`,
    email,
    phone,
    mobile
FROM employee_directory
