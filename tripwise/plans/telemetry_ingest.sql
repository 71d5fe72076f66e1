-- Clean de-duplicated trip rows with parsed position, firmware and IMU readings.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
)
SELECT camera_id, trip_start, time_stamp, received_at,
       CASE WHEN location IS NOT NULL AND replace(location, ' ', '') <> '0.0000,0.0000'
                 AND len(string_split(location, ',')) = 2
                 AND TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) IS NOT NULL
                 AND TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) IS NOT NULL
            THEN TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) END AS fix_lat,
       CASE WHEN location IS NOT NULL AND replace(location, ' ', '') <> '0.0000,0.0000'
                 AND len(string_split(location, ',')) = 2
                 AND TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) IS NOT NULL
                 AND TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) IS NOT NULL
            THEN TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) END AS fix_lon,
       fix AS has_fix, speed, heading, distance,
       CASE WHEN regexp_matches(version, '^v: [^;]*;') THEN trim(regexp_extract(version, '^v: ([^;]*);', 1)) END AS firmware,
       TRY_CAST(trim(string_split(regexp_replace(ax, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ax,
       TRY_CAST(trim(string_split(regexp_replace(ay, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS ay,
       TRY_CAST(trim(string_split(regexp_replace(az, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS az,
       TRY_CAST(trim(string_split(regexp_replace(gx, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gx,
       TRY_CAST(trim(string_split(regexp_replace(gy, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gy,
       TRY_CAST(trim(string_split(regexp_replace(gz, '[\[\]()]', '', 'g'), ',')[1]) AS DOUBLE) AS gz
FROM kept
