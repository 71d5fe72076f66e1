-- Constant-velocity Kalman filter of distance per trip (R = 5, Q = 0.1, dt = 1).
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
    SELECT camera_id, trip_start, time_stamp, distance AS z,
           row_number() OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp) AS i
    FROM kept WHERE distance IS NOT NULL
),
f(camera_id, trip_start, i, time_stamp, pos, vel, p00, p01, p11) AS (
    SELECT DISTINCT camera_id, trip_start, 0, NULL::TIMESTAMPTZ, 0e0, 0e0, 100e0, 0e0, 1e0 FROM s
    UNION ALL
    SELECT camera_id, trip_start, i, time_stamp,
           pp + (a00 / (a00 + 5e0)) * (z - pp),
           vel + (a01 / (a00 + 5e0)) * (z - pp),
           (1e0 - a00 / (a00 + 5e0)) * a00,
           (1e0 - a00 / (a00 + 5e0)) * a01,
           a11 - (a01 / (a00 + 5e0)) * a01
    FROM (
        SELECT n.camera_id, n.trip_start, n.i, n.time_stamp, n.z, f.vel,
               f.pos + 1e0 * f.vel AS pp,
               f.p00 + 1e0 * (2e0 * f.p01) + 1e0 * 1e0 * f.p11 + (1e0 / 4e0 * 0.1e0) AS a00,
               f.p01 + 1e0 * f.p11 + (1e0 / 2e0 * 0.1e0) AS a01,
               f.p11 + (1e0 * 0.1e0) AS a11
        FROM f f JOIN s n ON n.camera_id = f.camera_id AND n.trip_start = f.trip_start AND n.i = f.i + 1
    )
)
SELECT camera_id, trip_start, time_stamp, pos, vel, p00 FROM f WHERE i > 0
