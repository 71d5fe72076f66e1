-- Per-axis displacement per step from IMU changes, with running sums.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
imu AS (
    SELECT camera_id, trip_start, time_stamp, speed,
           TRY_CAST(trim(string_split(regexp_replace(ax, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ax, TRY_CAST(trim(string_split(regexp_replace(ay, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ay, TRY_CAST(trim(string_split(regexp_replace(az, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS az,
           TRY_CAST(trim(string_split(regexp_replace(gx, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gx, TRY_CAST(trim(string_split(regexp_replace(gy, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gy, TRY_CAST(trim(string_split(regexp_replace(gz, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gz
    FROM kept
),
d AS (
    SELECT camera_id, trip_start, time_stamp,
           0.5e0 * (ax - lag(ax) OVER w) * dt * dt + v0 * dt + ((gx - lag(gx) OVER w) * ax - lag(ax) OVER w) AS dx,
           0.5e0 * (ay - lag(ay) OVER w) * dt * dt + v0 * dt + ((gy - lag(gy) OVER w) * ay - lag(ay) OVER w) AS dy,
           0.5e0 * (az - lag(az) OVER w) * dt * dt + v0 * dt + ((gz - lag(gz) OVER w) * az - lag(az) OVER w) AS dz
    FROM (SELECT *, (epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER w0)) / 1e6 AS dt,
                 lag(speed) OVER w0 * 0.2777777777777778e0 AS v0
          FROM imu WINDOW w0 AS (PARTITION BY camera_id, trip_start ORDER BY time_stamp))
    WINDOW w AS (PARTITION BY camera_id, trip_start ORDER BY time_stamp)
)
SELECT camera_id, trip_start, time_stamp, dx, dy, dz,
       sum(dx) OVER r AS cx, sum(dy) OVER r AS cy, sum(dz) OVER r AS cz
FROM d
WINDOW r AS (PARTITION BY camera_id, trip_start ORDER BY time_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
