-- Valid RMC sentences (checksum, field count, status A, position) as fixes.
WITH l AS (
    SELECT camera_id, received_at,
           regexp_extract(line, '^\$([^*]*)\*([0-9A-Fa-f]{2})$', 1) AS body,
           regexp_extract(line, '^\$([^*]*)\*([0-9A-Fa-f]{2})$', 2) AS hh
    FROM nmea_lines
    WHERE regexp_matches(line, '^\$([^*]*)\*([0-9A-Fa-f]{2})$')
),
c AS (
    SELECT camera_id, received_at, string_split('$' || body, ',') AS f,
           list_reduce(list_transform(string_split(body, ''), lambda ch: ascii(ch)), lambda a, b: xor(a, b), 0) AS x,
           CAST(('0x' || hh) AS INTEGER) AS given
    FROM l
),
r AS (
    SELECT camera_id,
           make_timestamp(2000 + CAST(f[10][5:6] AS INTEGER), CAST(f[10][3:4] AS INTEGER), CAST(f[10][1:2] AS INTEGER),
                          CAST(f[2][1:2] AS INTEGER), CAST(f[2][3:4] AS INTEGER), CAST(f[2][5:] AS DOUBLE)) AS fix_time,
           TRY_CAST(f[4] AS DOUBLE) AS vlat, f[5] AS ns, TRY_CAST(f[6] AS DOUBLE) AS vlon, f[7] AS ew,
           TRY_CAST(f[8] AS DOUBLE) AS speed_knots
    FROM c
    WHERE x = given AND f[1] = '$GPRMC' AND len(f) = 13 AND f[3] = 'A' AND f[4] <> '' AND f[6] <> ''
)
SELECT DISTINCT camera_id, fix_time,
       CASE WHEN ns = 'S' THEN -(floor(vlat / 100) + (vlat % 100) / 60) ELSE floor(vlat / 100) + (vlat % 100) / 60 END AS lat,
       CASE WHEN ew = 'W' THEN -(floor(vlon / 100) + (vlon % 100) / 60) ELSE floor(vlon / 100) + (vlon % 100) / 60 END AS lon,
       speed_knots, speed_knots * 1.852e0 AS speed_kmh
FROM r WHERE vlat IS NOT NULL AND vlon IS NOT NULL
