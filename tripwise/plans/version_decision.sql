-- Per job execution, from its latest event: update, latest, older or not in progress.
WITH e AS (
    SELECT DISTINCT ON (job_id, camera_id, event_time, upper(trim(status)), document)
           job_id, camera_id, event_time, event_id, upper(trim(status)) AS status, current_version, document
    FROM job_events
    ORDER BY job_id, camera_id, event_time, upper(trim(status)), document, event_id
),
l AS (
    SELECT job_id, camera_id,
           arg_max({'status': status, 'cv': current_version, 'doc': document}, {'t': event_time, 'i': event_id}) AS x
    FROM e GROUP BY job_id, camera_id
),
v AS (
    SELECT job_id, camera_id, x.status AS status,
           CASE WHEN json_valid(x.doc) AND json_type(x.doc) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(x.doc, '$.firmware.version') AS DOUBLE) END AS new_version,
           TRY_CAST(trim(x.cv) AS DOUBLE) AS current,
           CASE WHEN json_valid(x.doc) AND json_type(x.doc) = 'OBJECT'
                THEN json_extract_string(x.doc, '$.firmware.url') END AS url
    FROM l
),
u AS (
    SELECT *, nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1), '') AS bucket,
           list_filter(string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/'),
                       lambda p: p <> '') AS parts
    FROM v
)
SELECT job_id, camera_id, status, new_version, current,
       CASE WHEN status <> 'IN_PROGRESS' THEN 'not_in_progress'
            WHEN new_version > current THEN 'update'
            WHEN new_version = current THEN 'latest'
            WHEN new_version < current THEN 'older' END AS decision,
       bucket,
       CASE WHEN len(parts) >= 1 THEN parts[len(parts)] END AS file,
       CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS url_job
FROM u
