-- Fixes per cell of lat/lon rounded half-even to 3 places.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
)
SELECT CAST(round_even(CAST(lat AS DECIMAL(18, 9)), 3) AS DOUBLE) AS cell_lat,
       CAST(round_even(CAST(lon AS DECIMAL(18, 9)), 3) AS DOUBLE) AS cell_lon,
       count(*) AS weight
FROM kept WHERE fix GROUP BY 1, 2
