-- Enter/leave rows per trip and zone: near = inside or within the zone's radius (100 m default).
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
vz AS (
    SELECT * FROM (
        SELECT zone, priority, coalesce(radius_m, 100) AS radius_m,
               CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1] ELSE ring END AS r
        FROM zones)
    WHERE r IS NOT NULL AND len(list_distinct(r)) >= 3
),
near AS (
    SELECT p.camera_id, p.trip_start, p.time_stamp, z.zone,
           ((NOT list_bool_or(list_transform(range(len(z.r)), lambda i:
            (z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * (p.lon - z.r[i + 1].lon)
              - (z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (p.lat - z.r[i + 1].lat) = 0
            AND p.lat BETWEEN least(z.r[i + 1].lat, z.r[(i + 1) % len(z.r) + 1].lat)
                          AND greatest(z.r[i + 1].lat, z.r[(i + 1) % len(z.r) + 1].lat)
            AND p.lon BETWEEN least(z.r[i + 1].lon, z.r[(i + 1) % len(z.r) + 1].lon)
                          AND greatest(z.r[i + 1].lon, z.r[(i + 1) % len(z.r) + 1].lon)))
       AND len(list_filter(range(len(z.r)), lambda i:
            ((z.r[i + 1].lon > p.lon) <> (z.r[(i + 1) % len(z.r) + 1].lon > p.lon))
            AND p.lat < z.r[i + 1].lat + (z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * (p.lon - z.r[i + 1].lon)
                                         / (z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon))) % 2 = 1) OR list_min(list_transform(range(len(z.r)), lambda i: sqrt(
    pow((z.r[i + 1].lon - p.lon) * (cos(radians(p.lat)) * 111195.08023353292)
        + (CASE WHEN pow((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292), 2)
                   + pow((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292, 2) = 0 THEN 0
                ELSE greatest(0, least(1, -(((z.r[i + 1].lon - p.lon) * (cos(radians(p.lat)) * 111195.08023353292))
                                             * ((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292))
                                            + ((z.r[i + 1].lat - p.lat) * 111195.08023353292)
                                             * ((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292))
                      / (pow((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292), 2)
                         + pow((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292, 2)))) END)
          * ((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292)), 2)
  + pow((z.r[i + 1].lat - p.lat) * 111195.08023353292
        + (CASE WHEN pow((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292), 2)
                   + pow((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292, 2) = 0 THEN 0
                ELSE greatest(0, least(1, -(((z.r[i + 1].lon - p.lon) * (cos(radians(p.lat)) * 111195.08023353292))
                                             * ((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292))
                                            + ((z.r[i + 1].lat - p.lat) * 111195.08023353292)
                                             * ((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292))
                      / (pow((z.r[(i + 1) % len(z.r) + 1].lon - z.r[i + 1].lon) * (cos(radians(p.lat)) * 111195.08023353292), 2)
                         + pow((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292, 2)))) END)
          * ((z.r[(i + 1) % len(z.r) + 1].lat - z.r[i + 1].lat) * 111195.08023353292), 2)))) <= z.radius_m) AS is_near
    FROM kept p CROSS JOIN vz z
    WHERE p.fix
),
flagged AS (
    SELECT *, coalesce(lag(is_near) OVER (PARTITION BY camera_id, trip_start, zone ORDER BY time_stamp), false) AS was_near
    FROM near
)
SELECT camera_id, trip_start, zone, time_stamp, CASE WHEN is_near THEN 'enter' ELSE 'leave' END AS kind
FROM flagged WHERE is_near <> was_near
