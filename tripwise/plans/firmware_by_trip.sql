-- Firmware on each trip's earliest row; trips and cameras per firmware.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
t AS (
    SELECT camera_id, trip_start, arg_min_null(version, time_stamp) AS v
    FROM kept GROUP BY camera_id, trip_start
)
SELECT CASE WHEN regexp_matches(v, '^v: [^;]*;') THEN trim(regexp_extract(v, '^v: ([^;]*);', 1)) END AS firmware,
       count(*) AS trips, count(DISTINCT camera_id) AS cameras
FROM t GROUP BY 1
