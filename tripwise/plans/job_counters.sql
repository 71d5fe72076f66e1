-- Per job: cameras started, succeeded, rejected, failed and still open.
WITH e AS (
    SELECT DISTINCT ON (job_id, camera_id, event_time, upper(trim(status)), document)
           job_id, camera_id, event_time, event_id, upper(trim(status)) AS status, current_version, document
    FROM job_events
    ORDER BY job_id, camera_id, event_time, upper(trim(status)), document, event_id
),
pc AS (
    SELECT job_id, camera_id,
           bool_or(status = 'IN_PROGRESS') AS started, bool_or(status = 'SUCCEEDED') AS succeeded,
           bool_or(status = 'REJECTED') AS rejected, bool_or(status = 'FAILED') AS failed,
           arg_max(status, {'t': event_time, 'i': event_id}) AS latest
    FROM e GROUP BY job_id, camera_id
)
SELECT job_id, count(*) FILTER (WHERE started) AS started, count(*) FILTER (WHERE succeeded) AS succeeded,
       count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE latest IN ('QUEUED', 'IN_PROGRESS')) AS open
FROM pc GROUP BY job_id
