-- Per trip: firmware, UTC and local start/end, duration, distance, fixes.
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
    SELECT camera_id, trip_start,
           arg_min_null(version, time_stamp) AS first_version,
           min(time_stamp) AS start_utc, max(time_stamp) AS end_utc,
           max(distance) - min(distance) AS total_distance,
           count(*) FILTER (WHERE fix) AS fixes,
           count(*) FILTER (WHERE NOT fix) AS lost_fixes,
           coalesce(bool_or(event = 'end'), false) AS has_end
    FROM kept GROUP BY camera_id, trip_start
)
SELECT t.camera_id, t.trip_start,
       CASE WHEN regexp_matches(first_version, '^v: [^;]*;')
            THEN trim(regexp_extract(first_version, '^v: ([^;]*);', 1)) END AS firmware,
       coalesce(d.time_zone, 'UTC') AS time_zone,
       start_utc, end_utc,
       timezone(coalesce(d.time_zone, 'UTC'), start_utc) AS start_local,
       timezone(coalesce(d.time_zone, 'UTC'), end_utc) AS end_local,
       (epoch_us(end_utc) - epoch_us(start_utc)) / 1e6 AS duration_s,
       total_distance, fixes, lost_fixes, has_end
FROM t LEFT JOIN devices d ON d.camera_id = t.camera_id
