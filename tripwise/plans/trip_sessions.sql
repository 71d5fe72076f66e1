-- Sessions per camera split where the next row is more than 300 s later (exact repeats once).
WITH r AS (SELECT DISTINCT * FROM telemetry WHERE camera_id IS NOT NULL AND time_stamp IS NOT NULL),
g AS (
    SELECT camera_id, time_stamp,
           CASE WHEN lag(time_stamp) OVER w IS NULL
                  OR epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER w) > 300000000 THEN 1 ELSE 0 END AS new
    FROM r WINDOW w AS (PARTITION BY camera_id ORDER BY time_stamp)
),
s AS (
    SELECT *, sum(new) OVER (PARTITION BY camera_id ORDER BY time_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT camera_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end, count(*) AS rows
FROM s GROUP BY camera_id, sid
