-- Zero-order Kalman filter of speed per trip (R = 5, Q = 0.1, x0 = 0, P0 = 20).
WITH RECURSIVE kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
s AS (
    SELECT camera_id, trip_start, time_stamp, speed AS z,
           row_number() OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp) AS i
    FROM kept WHERE speed IS NOT NULL
),
f(camera_id, trip_start, i, time_stamp, z, x, p) AS (
    SELECT DISTINCT camera_id, trip_start, 0, NULL::TIMESTAMPTZ, NULL::DOUBLE, 0e0, 20e0 FROM s
    UNION ALL
    SELECT n.camera_id, n.trip_start, n.i, n.time_stamp, n.z,
           f.x + ((f.p + 0.1e0) / ((f.p + 0.1e0) + 5e0)) * (n.z - f.x),
           (1e0 - (f.p + 0.1e0) / ((f.p + 0.1e0) + 5e0)) * (f.p + 0.1e0)
    FROM f f JOIN s n ON n.camera_id = f.camera_id AND n.trip_start = f.trip_start AND n.i = f.i + 1
)
SELECT camera_id, trip_start, time_stamp, x, p FROM f WHERE i > 0
