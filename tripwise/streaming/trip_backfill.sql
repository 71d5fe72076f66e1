-- Rows and fixes of each trip that got late rows, without and with them.
WITH every AS (
    SELECT camera_id, trip_start, time_stamp, received_at, false AS late,
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix FROM telemetry
    UNION ALL
    SELECT camera_id, trip_start, time_stamp, received_at, true,
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) FROM late_telemetry
),
known AS (
    SELECT * FROM every WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL
),
after AS (
    SELECT DISTINCT ON (camera_id, trip_start, time_stamp) * FROM known
    ORDER BY camera_id, trip_start, time_stamp, received_at DESC, fix DESC
),
before AS (
    SELECT DISTINCT ON (camera_id, trip_start, time_stamp) * FROM known WHERE NOT late
    ORDER BY camera_id, trip_start, time_stamp, received_at DESC, fix DESC
),
b AS (SELECT camera_id, trip_start, count(*) AS n, count(*) FILTER (fix) AS fixes FROM before GROUP BY ALL)
SELECT a.camera_id, a.trip_start, coalesce(any_value(b.n), 0) AS rows_before, count(*) AS rows_after,
       coalesce(any_value(b.fixes), 0) AS fixes_before, count(*) FILTER (a.fix) AS fixes_after,
       min(a.time_stamp) AS start_time, max(a.time_stamp) AS end_time
FROM after a LEFT JOIN b USING (camera_id, trip_start)
WHERE (a.camera_id, a.trip_start) IN (SELECT (camera_id, trip_start) FROM known WHERE late)
GROUP BY a.camera_id, a.trip_start
