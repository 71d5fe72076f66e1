-- Lost fixes and open trips before and after each change of a camera's firmware, per pair of versions.
WITH kept AS (
    SELECT *, (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM telemetry
    WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp ORDER BY received_at DESC) = 1
),
trips AS (
    SELECT camera_id, trip_start, trim(regexp_extract(arg_min_null(version, time_stamp), '^v: ([^;]*);', 1)) AS firmware,
           count(*) AS n, count(*) FILTER (NOT fix) AS lost, count(*) FILTER (event = 'end') = 0 AS unfinished
    FROM kept GROUP BY ALL
),
known AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY trip_start) AS k,
           lag(firmware) OVER (PARTITION BY camera_id ORDER BY trip_start) AS former
    FROM trips WHERE firmware <> ''
),
updates AS (
    SELECT u.camera_id, u.k, u.former, u.firmware,
           coalesce((SELECT max(k) FROM known e WHERE e.camera_id = u.camera_id AND e.k < u.k AND e.former <> e.firmware), 1) AS low,
           coalesce((SELECT min(k) FROM known e WHERE e.camera_id = u.camera_id AND e.k > u.k AND e.former <> e.firmware), 1000000000) AS high
    FROM known u WHERE former <> firmware
),
sides AS (
    SELECT u.camera_id, u.k, u.former, u.firmware,
           sum(t.lost) FILTER (t.k < u.k) AS lost0, sum(t.n) FILTER (t.k < u.k) AS n0,
           sum(t.lost) FILTER (t.k >= u.k) AS lost1, sum(t.n) FILTER (t.k >= u.k) AS n1,
           count(*) FILTER (t.k < u.k AND unfinished) AS open0, count(*) FILTER (t.k < u.k) AS trips0,
           count(*) FILTER (t.k >= u.k AND unfinished) AS open1, count(*) FILTER (t.k >= u.k) AS trips1
    FROM updates u JOIN known t ON t.camera_id = u.camera_id AND t.k >= u.low AND t.k < u.high
    GROUP BY ALL
)
SELECT former AS from_firmware, firmware AS to_firmware, count(*) AS updates, count(DISTINCT camera_id) AS cameras,
       sum(lost0) / sum(n0) AS lost_before, sum(lost1) / sum(n1) AS lost_after,
       sum(open0) / sum(trips0) AS open_before, sum(open1) / sum(trips1) AS open_after,
       count(*) FILTER (lost1 * n0 < lost0 * n1) AS better, count(*) FILTER (lost1 * n0 > lost0 * n1) AS worse
FROM sides GROUP BY ALL
