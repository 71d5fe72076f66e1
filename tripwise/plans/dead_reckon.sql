-- Positions reckoned in earth-centred coordinates from each trip's first fix on.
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
),
steps AS (
    SELECT *, sum(coalesce(0.5e0 * theta * dt * dt, 0e0) + coalesce((speed - prev_speed) * dt, 0e0)) OVER (
                  PARTITION BY camera_id, trip_start ORDER BY time_stamp
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d_sum
    FROM fused
),
anch AS (
    SELECT *, first_value(CASE WHEN fix THEN {'lat': lat, 'lon': lon, 'd_sum': d_sum} END IGNORE NULLS) OVER (
                  PARTITION BY camera_id, trip_start ORDER BY time_stamp
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
    FROM steps
),
src AS (SELECT *, anchor.lat AS a_lat, anchor.lon AS a_lon, d_sum - anchor.d_sum AS shift FROM anch WHERE anchor IS NOT NULL),
e0 AS (
    SELECT *, 6378137.0 / sqrt(1e0 - 0.0066943799901413165 * sin(radians(a_lat)) * sin(radians(a_lat))) AS n_
    FROM src
),
e1 AS (
    SELECT *, n_ * cos(radians(a_lat)) * cos(radians(a_lon)) + shift AS x,
              n_ * cos(radians(a_lat)) * sin(radians(a_lon)) + shift AS y,
              n_ * (1e0 - 0.0066943799901413165) * sin(radians(a_lat)) + shift AS z
    FROM e0
),
h1 AS (SELECT *, sqrt(x * x + y * y) AS p, 54e0 * 6356752.314245179 * 6356752.314245179 * z * z AS ff FROM e1),
h2 AS (SELECT *, p * p + 0.9933056200098587 * z * z - 1823091254.6094608 AS gg FROM h1),
h3 AS (SELECT *, 4.481472345240445e-05 * ff * p * p / (gg * gg * gg) AS cc FROM h2),
h4 AS (SELECT *, cbrt(1e0 + cc + sqrt(cc * cc + 2e0 * cc)) AS ss FROM h3),
h5 AS (SELECT *, ss + 1e0 + 1e0 / ss AS kk FROM h4),
h6 AS (SELECT *, ff / (3e0 * kk * kk * gg * gg) AS pp FROM h5),
h7 AS (SELECT *, sqrt(1e0 + 2e0 * 4.481472345240445e-05 * pp) AS qq FROM h6),
h8 AS (SELECT *, -(pp * 0.0066943799901413165 * p) / (1e0 + qq)
                 + sqrt(20340315795384.5 * (1e0 + 1e0 / qq) - pp * 0.9933056200098587 * z * z / (qq * (1e0 + qq)) - pp * p * p / 2e0) AS r0
       FROM h7),
h9 AS (SELECT *, sqrt(pow(p - 0.0066943799901413165 * r0, 2) + z * z) AS uu, sqrt(pow(p - 0.0066943799901413165 * r0, 2) + 0.9933056200098587 * z * z) AS vv FROM h8),
geo AS (
    SELECT *, degrees(atan((z + 0.006739496742276434 * (40408299984661.445 * z / (6378137.0 * vv))) / p)) AS r_lat,
              degrees(atan2(y, x)) AS r_lon,
              uu * (1e0 - 40408299984661.445 / (6378137.0 * vv)) AS r_alt
    FROM h9
)
SELECT camera_id, trip_start, time_stamp, r_lat AS lat, r_lon AS lon, r_alt AS alt FROM geo
