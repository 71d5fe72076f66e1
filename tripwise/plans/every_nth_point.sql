-- Every 50th kept row of each trip, numbering from 0.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
n AS (
    SELECT camera_id, trip_start, time_stamp, lat, lon,
           CAST(row_number() OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp) - 1 AS INTEGER) AS row_no
    FROM kept
)
SELECT camera_id, trip_start, row_no, time_stamp, lat, lon FROM n WHERE row_no % 50 = 0
