-- Trips starting on or after 2019-01-01 (UTC) with distance and first fix.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
)
SELECT camera_id, trip_start,
       max(distance) - min(distance) AS total_distance,
       arg_min_null(location, time_stamp) FILTER (WHERE fix) AS location,
       count(*) AS rows
FROM kept
WHERE trip_start >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
GROUP BY camera_id, trip_start
