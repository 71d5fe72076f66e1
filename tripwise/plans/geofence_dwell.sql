-- Rows and seconds per trip in the containing zone of smallest priority.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
steps AS (
    SELECT *, coalesce((epoch_us(lead(time_stamp) OVER (PARTITION BY camera_id, trip_start ORDER BY time_stamp))
                        - epoch_us(time_stamp)) / 1e6, 0) AS dt_next
    FROM kept
),
vz AS (
    SELECT * FROM (
        SELECT zone, priority, coalesce(radius_m, 100) AS radius_m,
               CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1] ELSE ring END AS r
        FROM zones)
    WHERE r IS NOT NULL AND len(list_distinct(r)) >= 3
),
hits AS (
    SELECT p.camera_id, p.trip_start, p.time_stamp, p.dt_next,
           arg_min(z.zone, {'p': z.priority, 'z': z.zone}) AS zone
    FROM steps p JOIN vz z ON (NOT list_bool_or(list_transform(range(len(z.r)), lambda i:
            (z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * (p.lon - z.r[i + 1].lon)
              - (z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (p.lat - z.r[i + 1].lat) = 0
            AND p.lat BETWEEN least(z.r[i + 1].lat, z.r[(i + 1) % len(z.r) + 1].lat)
                          AND greatest(z.r[i + 1].lat, z.r[(i + 1) % len(z.r) + 1].lat)
            AND p.lon BETWEEN least(z.r[i + 1].lon, z.r[(i + 1) % len(z.r) + 1].lon)
                          AND greatest(z.r[i + 1].lon, z.r[(i + 1) % len(z.r) + 1].lon)))
       AND len(list_filter(range(len(z.r)), lambda i:
            ((z.r[i + 1].lon > p.lon) <> (z.r[(i + 1) % len(z.r) + 1].lon > p.lon))
            AND p.lat < z.r[i + 1].lat + (z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * (p.lon - z.r[i + 1].lon)
                                         / (z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon))) % 2 = 1)
    WHERE p.fix
    GROUP BY p.camera_id, p.trip_start, p.time_stamp, p.dt_next
)
SELECT camera_id, trip_start, zone, count(*) AS seconds, sum(dt_next) AS dt_seconds
FROM hits GROUP BY camera_id, trip_start, zone
