-- Rows without a fix per trip.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
)
SELECT camera_id, trip_start, count(*) AS rows,
       count(*) FILTER (WHERE NOT fix) AS lost,
       count(*) FILTER (WHERE NOT fix) = 0 AS full_gps
FROM kept GROUP BY camera_id, trip_start
