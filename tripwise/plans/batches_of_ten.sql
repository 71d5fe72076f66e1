-- Consecutive batches of ten fixes per trip, short last batch kept.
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
    SELECT camera_id, trip_start, time_stamp, lat, lon,
           CAST(row_number() OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp) - 1 AS INTEGER) AS point_no
    FROM kept WHERE fix
)
SELECT camera_id, trip_start, CAST(point_no // 10 AS INTEGER) AS batch,
       min(point_no) AS first_no, max(point_no) AS last_no, CAST(count(*) AS INTEGER) AS n_points,
       list({'lat': lat, 'lon': lon} ORDER BY point_no) AS points
FROM n GROUP BY camera_id, trip_start, point_no // 10
