-- First/last time and first/last fix of every trip.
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
       min(time_stamp) AS first_time, max(time_stamp) AS last_time,
       arg_min_null(lat, time_stamp) FILTER (WHERE fix) AS first_fix_lat,
       arg_min_null(lon, time_stamp) FILTER (WHERE fix) AS first_fix_lon,
       arg_max_null(lat, time_stamp) FILTER (WHERE fix) AS last_fix_lat,
       arg_max_null(lon, time_stamp) FILTER (WHERE fix) AS last_fix_lon
FROM kept GROUP BY camera_id, trip_start
