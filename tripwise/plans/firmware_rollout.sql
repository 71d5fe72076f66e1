-- Per job and device: latest status, update decision and downloads.
WITH e AS (
    SELECT job_id, camera_id, event_time, event_id, upper(trim(status)) AS status, current_version, document
    FROM job_events
),
s AS (
    SELECT DISTINCT ON (job_id, camera_id) job_id, camera_id, status
    FROM e ORDER BY job_id, camera_id, event_time DESC, event_id DESC
),
p AS (
    SELECT DISTINCT ON (job_id, camera_id) job_id, camera_id, TRY_CAST(trim(current_version) AS DOUBLE) AS current,
           CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(document, '$.firmware.version') AS DOUBLE) END AS offered
    FROM e WHERE status = 'IN_PROGRESS' ORDER BY job_id, camera_id, event_time DESC, event_id DESC
),
d AS (
    SELECT job_id, camera_id, sum(chunk_bytes) AS bytes, max(total_size) AS size, max(chunk_time) AS last_chunk
    FROM (SELECT DISTINCT * FROM ota_chunks) GROUP BY job_id, camera_id, ota_start_time
),
g AS (
    SELECT job_id, camera_id, count(*) AS downloads, count(*) FILTER (bytes >= size) AS complete,
           round(max(CASE WHEN size > 0 THEN bytes::DOUBLE / size END) * 100, 2) AS best_percent,
           min(last_chunk) FILTER (bytes >= size) AS finished_at
    FROM d GROUP BY job_id, camera_id
)
SELECT job_id, camera_id, status,
       CASE WHEN offered > current THEN 'update' WHEN offered = current THEN 'latest'
            WHEN offered < current THEN 'older' END AS decision,
       coalesce(downloads, 0) AS downloads, coalesce(complete, 0) AS complete, best_percent, finished_at,
       coalesce(status = 'SUCCEEDED' AND coalesce(complete, 0) = 0, false) AS unproven
FROM s FULL JOIN g USING (job_id, camera_id) LEFT JOIN p USING (job_id, camera_id)
