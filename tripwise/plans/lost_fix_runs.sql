-- Runs of consecutive rows without a fix (gaps and islands).
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
n AS (
    SELECT camera_id, trip_start, time_stamp, fix,
           row_number() OVER w AS rn,
           sum(CASE WHEN fix THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lost_rn
    FROM kept
    WINDOW w AS (PARTITION BY camera_id, trip_start ORDER BY time_stamp)
)
SELECT camera_id, trip_start,
       CAST(min(rn) AS INTEGER) AS first_row, CAST(max(rn) AS INTEGER) AS last_row,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time,
       CAST(count(*) AS INTEGER) AS n_rows
FROM n WHERE NOT fix
GROUP BY camera_id, trip_start, rn - lost_rn
