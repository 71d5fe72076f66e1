-- Last earlier fix carried into rows without a fix.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
f AS (
    SELECT camera_id, trip_start, time_stamp, fix,
           last_value(CASE WHEN fix THEN {'lat': lat, 'lon': lon} END IGNORE NULLS) OVER (
               PARTITION BY camera_id, trip_start ORDER BY time_stamp
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos
    FROM kept
)
SELECT camera_id, trip_start, time_stamp, pos.lat AS lat_filled, pos.lon AS lon_filled,
       (NOT fix AND pos IS NOT NULL) AS filled
FROM f
