-- Complementary-filter angle per kept row; stale rows carry the last fresh angle.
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
    SELECT camera_id, trip_start, time_stamp, speed, lat, lon, fix,
           TRY_CAST(trim(string_split(regexp_replace(ax, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ax, TRY_CAST(trim(string_split(regexp_replace(ay, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ay, TRY_CAST(trim(string_split(regexp_replace(az, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS az,
           TRY_CAST(trim(string_split(regexp_replace(gx, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gx, TRY_CAST(trim(string_split(regexp_replace(gy, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gy, TRY_CAST(trim(string_split(regexp_replace(gz, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gz
    FROM kept
),
w1 AS (
    SELECT *, (epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER w)) / 1e6 AS dt,
           lag(time_stamp) OVER w IS NULL AS first_row, lag(gx) OVER w AS prev_gx,
           lag(speed) OVER w AS prev_speed
    FROM imu WINDOW w AS (PARTITION BY camera_id, trip_start ORDER BY time_stamp)
),
w2 AS (
    SELECT *, CASE WHEN ay IS NOT NULL AND az IS NOT NULL AND gy IS NOT NULL AND gz IS NOT NULL
                        AND az <> 0 AND gz <> 0 AND (first_row OR (gx IS NOT NULL AND prev_gx IS NOT NULL))
                   THEN 0.95e0 * (atan(gy / gz) + CASE WHEN first_row THEN 0e0 ELSE (gx - prev_gx) * dt END)
                        + 0.050000000000000044e0 * atan(ay / az) END AS fresh_theta
    FROM w1
),
fused AS (
    SELECT *, last_value(fresh_theta IGNORE NULLS) OVER (
                  PARTITION BY camera_id, trip_start ORDER BY time_stamp
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS theta
    FROM w2
)
SELECT camera_id, trip_start, time_stamp, dt, theta, fresh_theta IS NOT NULL AS fresh FROM fused
