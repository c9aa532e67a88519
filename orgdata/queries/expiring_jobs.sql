-- The jobs of type :job_type whose end date, at midnight UTC, precedes :run_time plus :days.
WITH run AS (
    SELECT *, convert_timezone(current_timezone(), 'UTC', :run_time) AS utc_run_time
    FROM dated_engagements
)
SELECT engagement_id, person_id, datediff(end_day, date(utc_run_time)) AS days_left
FROM run
WHERE lower(rtrim(type_title)) = lower(rtrim(:job_type))
    AND CAST(end_day AS TIMESTAMP_NTZ) < utc_run_time + make_dt_interval(:days)
