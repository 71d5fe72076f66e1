-- Elevation at each trip's first fix from the nearest segment end point.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
f AS (
    SELECT camera_id, trip_start, arg_min({'lat': lat, 'lon': lon}, time_stamp) AS p
    FROM kept WHERE fix GROUP BY camera_id, trip_start
),
e AS (
    SELECT segment_id, 1 AS e, lat1 AS lat, lon1 AS lon, elev1_m AS elev FROM road_segments
    UNION ALL SELECT segment_id, 2, lat2, lon2, elev2_m FROM road_segments
),
c AS (
    SELECT f.camera_id, f.trip_start, f.p.lat AS lat, f.p.lon AS lon,
           sqrt(pow((e.lon - f.p.lon) * cos(radians(f.p.lat)) * 111195.08023353292, 2) + pow((e.lat - f.p.lat) * 111195.08023353292, 2)) AS d,
           e.segment_id, e.e, e.elev
    FROM f, e
)
SELECT camera_id, trip_start, lat, lon,
       arg_min(elev, {'d': d, 's': segment_id, 'e': e}) AS elevation_m, min(d) AS dist_m
FROM c GROUP BY camera_id, trip_start, lat, lon
