-- Per trip: fixes, distinct snapped positions, rows snapped.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
pts AS (
    SELECT camera_id, trip_start, time_stamp, lat, lon,
           CAST((row_number() OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp) - 1) // 10 AS INTEGER) AS batch
    FROM kept WHERE fix
),
cand AS (
    SELECT p.camera_id, p.trip_start, p.time_stamp,
           sqrt(pow(((s.lon1 - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)) + (CASE WHEN (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) = 0 THEN 0e0 ELSE greatest(0e0, least(1e0, -(((s.lon1 - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat1 - p.lat) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) / (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)))) END) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)), 2) + pow(((s.lat1 - p.lat) * 111195.08023353292) + (CASE WHEN (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) = 0 THEN 0e0 ELSE greatest(0e0, least(1e0, -(((s.lon1 - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat1 - p.lat) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) / (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)))) END) * ((s.lat2 - s.lat1) * 111195.08023353292), 2)) AS d, s.segment_id AS id,
           s.lat1 + (CASE WHEN (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) = 0 THEN 0e0 ELSE greatest(0e0, least(1e0, -(((s.lon1 - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat1 - p.lat) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) / (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)))) END) * (s.lat2 - s.lat1) AS la, s.lon1 + (CASE WHEN (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) = 0 THEN 0e0 ELSE greatest(0e0, least(1e0, -(((s.lon1 - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat1 - p.lat) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)) / (((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) * ((s.lon2 - s.lon1) * (cos(radians(p.lat)) * 111195.08023353292)) + ((s.lat2 - s.lat1) * 111195.08023353292) * ((s.lat2 - s.lat1) * 111195.08023353292)))) END) * (s.lon2 - s.lon1) AS lo
    FROM pts p, road_segments s
    WHERE p.lat BETWEEN least(s.lat1, s.lat2) - 0.001 AND greatest(s.lat1, s.lat2) + 0.001
      AND p.lon BETWEEN least(s.lon1, s.lon2) - 0.001 AND greatest(s.lon1, s.lon2) + 0.001
),
best AS (
    SELECT camera_id, trip_start, time_stamp, arg_min({'d': d, 'id': id, 'la': la, 'lo': lo}, {'d': d, 'id': id}) AS b
    FROM cand WHERE d <= 50 GROUP BY ALL
),
snapped AS (
    SELECT p.camera_id, p.trip_start, p.time_stamp, p.batch, b.b.id AS segment_id,
           CAST(round_even(CAST(coalesce(b.b.la, p.lat) AS DECIMAL(18, 12)), 5) AS DOUBLE) AS snapped_lat,
           CAST(round_even(CAST(coalesce(b.b.lo, p.lon) AS DECIMAL(18, 12)), 5) AS DOUBLE) AS snapped_lon,
           b.b IS NOT NULL AS snapped, b.b.d AS dist_m
    FROM pts p LEFT JOIN best b USING (camera_id, trip_start, time_stamp)
)
SELECT camera_id, trip_start, count(*) AS before, count(DISTINCT (snapped_lat, snapped_lon)) AS after,
       count(*) FILTER (WHERE snapped) AS snapped
FROM snapped GROUP BY camera_id, trip_start
